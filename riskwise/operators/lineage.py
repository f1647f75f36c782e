"""Recent-transaction ETL steps and table-level lineage extraction.

The three ETL steps are Spark SQL statements over named inputs, so the same
text that runs is the text that is logged; :func:`table_lineage` turns a log
of statements into (input, output) edges with regular expressions (a
documented heuristic, not a SQL parser).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.sources.sinks import store_intermediate

DEFAULT_AS_OF = "2025-01-01 00:00:00"
ETL_TABLES = ["fraud_transactions", "fraud_users", "stage_recent_transactions", "value_tier_facts"]
LINEAGE_LOG_SCHEMA = "step string, output_table string, input_tables string, statement string, logged_at timestamp_ntz"

STAGE_SQL = """
SELECT t.transaction_id, t.user_id, t.amount, t.currency, t.status, t.created_at,
       u.email AS user_email, u.signup_country AS user_country
FROM {fraud_transactions} t
LEFT JOIN {fraud_users} u ON t.user_id = u.user_id
WHERE t.created_at >= CAST(date_sub(to_date(TIMESTAMP_NTZ '__AS_OF__'), 1) AS TIMESTAMP_NTZ)
"""

FACT_SQL = """
SELECT transaction_id, user_id, amount, currency,
       CASE WHEN amount > 1000 THEN 'high_value'
            WHEN amount > 100 THEN 'medium_value'
            ELSE 'low_value' END AS value_tier,
       status, created_at, user_email, user_country,
       TIMESTAMP_NTZ '__AS_OF__' AS _etl_loaded_at
FROM {stage_recent_transactions}
"""

SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS date, user_country, value_tier,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM {value_tier_facts}
GROUP BY CAST(created_at AS DATE), user_country, value_tier
"""


def etl_steps(as_of=DEFAULT_AS_OF) -> list[tuple[str, str, list[str], str]]:
    """(step, output table, input tables, SQL with ``{table}`` placeholders)."""
    stamp = str(as_of)

    def fill(sql: str) -> str:
        return sql.replace("__AS_OF__", stamp).strip()

    return [
        ("stage", "stage_recent_transactions", ["fraud_transactions", "fraud_users"], fill(STAGE_SQL)),
        ("fact", "value_tier_facts", ["stage_recent_transactions"], fill(FACT_SQL)),
        ("summary", "daily_transaction_summary", ["value_tier_facts"], fill(SUMMARY_SQL)),
    ]


def run_step(spark: SparkSession, sql: str, inputs: dict[str, DataFrame]) -> DataFrame:
    """Run one ETL statement with its inputs bound to unique temporary views."""
    import uuid

    names = {}
    for name, df in inputs.items():
        view = f"{name}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        names[name] = view
    result = spark.sql(sql.format(**{n: names.get(n, n) for n in ETL_TABLES}))
    for view in names.values():
        spark.catalog.dropTempView(view)
    return result


def recent_transaction_tables(transactions: DataFrame, users: DataFrame,
                              as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The staged rows, the value-tier fact and the daily summary (lazy)."""
    spark = transactions.sparkSession
    out = {"fraud_transactions": transactions, "fraud_users": users}
    for _, output, _, sql in etl_steps(as_of):
        out[output] = run_step(spark, sql, out)
    return out


def statement_text(output: str, sql: str) -> str:
    """The statement a step stands for, with table names as written."""
    return f"CREATE OR REPLACE TABLE {output} AS\n" + sql.format(**{n: n for n in ETL_TABLES})


INPUT_PATTERN = r"(?i)\b(?:from|join)\s+([a-z_][a-z0-9_.]*)"
OUTPUT_PATTERN = (r"(?i)\b(?:insert\s+(?:into|overwrite)(?:\s+table)?|create\s+(?:or\s+replace\s+)?"
                  r"(?:temp(?:orary)?\s+)?(?:table|view))\s+(?:if\s+not\s+exists\s+)?([a-z_][a-z0-9_.]*)")


def table_lineage(statements: DataFrame, text_col: str = "statement") -> DataFrame:
    """One (input_table, output_table) edge per pair found in each statement.

    Names are lower-cased and de-duplicated per statement; a table that feeds
    itself has an edge too, and NULL statements have none.  The heuristic
    also reports CTE names and ``EXTRACT(x FROM col)`` columns as inputs.
    """
    text = F.col(text_col)
    ins = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(INPUT_PATTERN), 1), F.lower))
    outs = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(OUTPUT_PATTERN), 1), F.lower))
    per = statements.select(F.explode(outs).alias("output_table"), ins.alias("_ins"))
    return per.select(F.explode("_ins").alias("input_table"), "output_table").distinct()


_NAME = r"(?!(?:select|from|where)(?![a-z0-9_.]))([a-z_][a-z0-9_.]*)"
READ_PATTERN = r"(?i)\b(?:from|join)\s+" + _NAME
WRITE_PATTERN = r"(?i)\b(?:insert\s+into|create\s+(?:or\s+replace\s+)?table)\s+(?:if\s+not\s+exists\s+)?+" + _NAME


def table_links(statements: DataFrame, text_col: str = "sql_text") -> DataFrame:
    """Different ``source_table, affected_table`` pairs: a statement reads the one and writes the other."""
    def names(pattern: str) -> Column:
        return F.array_distinct(F.transform(F.regexp_extract_all(text_col, F.lit(pattern), 1), F.lower))

    return (statements.select(names(READ_PATTERN).alias("read"), F.explode(names(WRITE_PATTERN)).alias("affected_table"))
            .select(F.explode("read").alias("source_table"), "affected_table").distinct())


def _further(newest: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs one link beyond the ``newest`` ones that aren't ``known`` yet.

    Names compress so well that small files may hold very many pairs, so both
    joins are told to shuffle: no side is gathered for a broadcast.
    """
    onward = links.select(F.col("source_table").alias("by"), F.col("affected_table").alias("next")).hint("merge")
    return (newest.join(onward, F.col("affected_table") == F.col("by")).select("source_table", F.col("next").alias("affected_table"))
            .distinct().join(known.hint("merge"), ["source_table", "affected_table"], "left_anti"))


def lineage_impact(statements: DataFrame, text_col: str = "sql_text") -> DataFrame:
    """Every table that a change to a table reaches, with the fewest links that lead there.

    Each round extends only the pairs that the round before found, by one
    link, and drops those already known, so circles end.  Rounds are written,
    so that none repeats the ones before it.
    """
    links = store_intermediate(table_links(statements, text_col), "lineage")
    newest = known = links.withColumn("steps", F.lit(1))
    steps = 1
    while not newest.isEmpty():
        steps += 1
        newest = store_intermediate(_further(newest, links, known).withColumn("steps", F.lit(steps)), "lineage")
        known = known.union(newest)
    return known

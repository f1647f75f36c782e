"""Mix documents to target shares per source, language and topic.

Token weights are totalled per (source, language, topic) cell; iterative
proportional fitting then rakes the cells to the wanted marginals, and each
document is drawn with its cell's probability.  Only the table of cells is
touched in a round, so the cost of fitting does not grow with the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import text_id, written

DIMENSIONS = ("source", "lang", "topic")

#: Terms that tell a document's topic; other documents are "general".
TOPICS = {
    "software": ("license", "api_key", "token", "http", "function", "copyright"),
    "commerce": ("price", "order", "offer", "cheap", "shipping"),
    "contact": ("@", "phone", "address"),
}


def token_weight(text: Column) -> Column:
    """Tokens of a text, estimated at four bytes each; NULL has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The topic with most of its terms in the text; ties go to the first named."""
    low = F.lower(F.coalesce(text, F.lit("")))
    scored = [F.struct(reduce(lambda a, b: a + b, [F.contains(low, F.lit(t)).cast("int") for t in terms]).alias("n"),
                       F.lit(-i).alias("rank"), F.lit(name).alias("name"))
              for i, (name, terms) in enumerate((topics or TOPICS).items())]
    none = F.struct(F.lit(0).alias("n"), F.lit(1).alias("rank"), F.lit("general").alias("name"))
    return F.greatest(none, *scored)["name"]


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares that flatten the present ones: ``share ** power``, scaled to 1."""
    now = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    flat = now.select(dimension, F.pow("tokens", F.lit(power)).alias("part"))
    return flat.crossJoin(F.broadcast(flat.agg(F.sum("part").alias("all")))).select(
        dimension, (F.col("part") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], share_kept: float = 0.7,
         rounds: int = 20, tolerance: float = 0.002) -> DataFrame:
    """Add ``probability`` to the cells so that expected tokens meet the targets.

    ``targets`` maps a column of ``cells`` to a table of that column and
    ``share``.  The expected total is ``share_kept`` of all tokens.  No
    probability exceeds 1: what a small cell cannot give, the others make up
    for in the next rounds.  Fitting ends when every marginal is within
    ``tolerance`` of its share, when the marginals no longer get nearer (small
    cells may be unable to give what is wanted), or after ``rounds``.  Values
    without a target get probability 0; NULL is a value like any other.

    Each step starts from a written table: a checkpointed one would carry the
    constraints of all joins before it, which double with every step.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = cells.withColumn("odds", F.lit(float(share_kept)))
    for d, shares in targets.items():
        goal = shares.select(F.col(d).alias("_value"), (F.col("share") * total * share_kept).alias(f"goal_{d}"))
        wanted = wanted.join(goal, F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value")
    state = written(wanted.fillna(0.0, [f"goal_{d}" for d in targets]))
    last = float("inf")
    for _ in range(rounds):
        expected = F.sum(F.col("tokens") * F.least("odds", F.lit(1.0)))
        off = []
        for d in targets:
            sums = state.groupBy(F.col(d).alias("_value")).agg(
                expected.alias("_now"), F.first(f"goal_{d}").alias("_goal"))
            step = sums.select("_value", F.when(F.col("_now") > 0, F.col("_goal") / F.col("_now"))
                               .otherwise(0.0).alias("_step"),
                               (F.abs(F.col("_goal") - F.col("_now")) / max(total, 1)).alias(f"off_{d}"))
            state = (state.drop(f"off_{d}").join(step, F.col(d).eqNullSafe(F.col("_value")), "left")
                     .withColumn("odds", F.col("odds") * F.col("_step")).drop("_value", "_step"))
            state = written(state)
            off.append(F.max(f"off_{d}"))
        worst = state.agg(F.greatest(*off, F.lit(0.0))).first()[0] or 0.0
        if worst <= tolerance or abs(last - worst) <= tolerance / 10:
            break
        last = worst
    return state.select(*cells.columns, F.least("odds", F.lit(1.0)).alias("probability"))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = 0.8,
        share_kept: float = 0.7, seed: int = 17) -> DataFrame:
    """Add ``topic, n_tokens, probability, sampled`` to every document.

    Without ``targets``, sources and languages are flattened by ``power`` and
    topics keep their shares.  The draw depends on the id, the text and
    ``seed`` only, so it repeats on any cluster; identical rows are drawn
    alike.  Columns of the added names are replaced.
    """
    draw = F.pmod(F.xxhash64("doc_id", text_id(F.col("text")), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    tagged = (docs.withColumn("topic", topic_of(F.col("text"))).withColumn("n_tokens", token_weight(F.col("text")))
              .withColumn("_draw", draw))
    cells = written(tagged.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    if targets is None:
        powers = {"source": power, "lang": power, "topic": 1.0}
        targets = {d: tempered_shares(cells, d, p) for d, p in powers.items()}
    odds = rake(cells, targets, share_kept).select(
        *[F.col(d).alias(f"_{d}") for d in DIMENSIONS], F.col("probability").alias("_probability"))
    same = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS])
    return (tagged.join(odds, same, "left")
            .withColumn("probability", F.coalesce("_probability", F.lit(0.0)))
            .withColumn("sampled", F.col("_draw") < F.col("probability"))
            .drop("_draw", "_probability", *[f"_{d}" for d in DIMENSIONS]))

"""Lines that many documents repeat, dropped everywhere but in one document.

Line hashes are range-partitioned with the document id as the second key, so
a line that a third of all documents hold spreads over many ranges; within a
range, rows stream in order of document and position.  Only hashes, ids and
positions are shuffled.  The result is a run-length compressed keep bitmap per
document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import BLANKS, ascii_lower, text_id, written

#: Lines whose keepers are sent to every task; all others are joined by hash.
FREQUENT_LINES = 10_000


def lines_of(text: Column) -> Column:
    """The text cut at line feeds; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    A line's key is the line with A-Z lower-cased, trimmed of ASCII blanks.  A line whose key has at least ``min_length`` code points and occurs in at
    least ``min_documents`` documents is dropped from all of them except the
    one with the largest ``doc_id``, which keeps every copy it has.

    Returns ``doc_id, text_id, n_dropped, kept_runs``: ``kept_runs`` lists the
    runs of kept lines as ``(first, length)``, lines numbered from 0.
    Documents that lose nothing have no row.  Rows that share a ``doc_id``
    count as one document and each keep a bitmap of their own; identical rows
    share one.  Rows without an id count as one document together.
    """
    lines = (
        docs.select("doc_id", text_id(F.col("text")).alias("text_id"),
                    F.posexplode(lines_of(ascii_lower(F.col("text")))).alias("position", "line"))
        .filter(F.length("line") >= min_length)
        .withColumn("key", F.btrim("line", F.lit(BLANKS)))
        .filter(F.length("key") >= min_length)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                "doc_id", "text_id", "position"))
    located = written(
        lines.repartitionByRange("h1", "h2", "doc_id", "text_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "text_id", "position"))
    shared = written(
        located.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
        .select("h1", "h2", "n_documents", "keeper"))
    # rows of the most frequent lines stay where they are, so no task gets all rows of one line
    frequent = shared.orderBy(F.desc("n_documents"), "h1", "h2").limit(FREQUENT_LINES).select(
        "h1", "h2", F.struct("keeper").alias("found"))
    marked = located.join(F.broadcast(frequent), ["h1", "h2"], "left")
    kept_by = marked.filter("found IS NOT NULL").select(*located.columns, "found.keeper").unionByName(
        marked.filter("found IS NULL").drop("found").join(shared.drop("n_documents"), ["h1", "h2"]))
    dropped = (
        kept_by.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_id")
        .agg(F.array_sort(F.collect_set("position")).alias("gone")))
    return dropped.select("doc_id", "text_id", F.size("gone").alias("n_dropped"),
                          _kept_runs(F.col("gone")).alias("kept_runs"))


def _kept_runs(gone: Column) -> Column:
    """Runs between dropped lines; the last one is open (length NULL)."""
    before = F.concat(F.array(F.lit(-1)), gone)
    after = F.concat(gone, F.array(F.lit(None).cast("int")))
    runs = F.zip_with(before, after, lambda b, a: F.struct(
        (b + 1).alias("first"), (a - b - 1).alias("length")))
    return F.filter(runs, lambda r: r["length"].isNull() | (r["length"] > 0))


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every document.

    Columns of the same names are replaced.  A NULL text gives the empty text.
    """
    bitmaps = keep_bitmaps(docs, min_length, min_documents).select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"),
        F.col("n_dropped").alias("_gone"), "kept_runs")
    text = F.coalesce("text", F.lit(""))
    lines = lines_of(F.col("text"))
    kept = F.flatten(F.transform("kept_runs", lambda r: F.slice(
        lines, r["first"] + 1, F.coalesce(r["length"], F.size(lines)))))
    joined = docs.join(
        bitmaps, docs["doc_id"].eqNullSafe(F.col("_doc")) & (text_id(docs["text"]) == F.col("_text")), "left")
    return (joined
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce("_gone", F.lit(0)).cast("long"))
            .withColumn("kept_text", F.when(F.col("kept_runs").isNull(), text).otherwise(F.array_join(kept, "\n")))
            .drop("_doc", "_text", "_gone", "kept_runs"))

"""Find benchmark passages in training documents with a positional index.

Every window of thirteen benchmark words is looked up by its rarest word: the
postings of that word (document, position) are met with the window's words at
their offsets from it.  Words that no document has drop their windows at once.
Only postings of such rarest words leave the scan, each already checked
against its neighbourhood, so the shuffle carries matches and one row per
document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskwise.llm.common import ascii_lower, text_id, written

#: Index entries that go to the executors at once; more are taken in blocks.
BLOCK = 200_000
#: Benchmark words whose counts are looked up by broadcast.
MAX_TERMS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1)
    return F.array_remove(parts, "")


def _small(df: DataFrame, rows: int, bound: int) -> DataFrame:
    return F.broadcast(df) if rows <= bound else df


def rarest_terms(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The index of the benchmark: one row per word that stands for windows.

    ``word`` at position ``at`` of the item is the rarest word of all windows
    that start from ``first`` to ``last``; ``before`` (nearest first) and
    ``after`` are the item's words around it.
    """
    items = written(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                    .filter(F.size("words") > 0).distinct())
    terms = written(items.select(F.explode("words").alias("word")).distinct())
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word"))
              .join(_small(terms, terms.count(), MAX_TERMS), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    width = F.least(F.size("words"), F.lit(window))
    spots = (items.select("item_id", "words", width.alias("width"), F.posexplode("words").alias("at", "word"))
             .join(counts, "word", "left").fillna(0, ["n"])
             .withColumn("start", F.explode(F.sequence(
                 F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)),
                 F.least(F.col("at"), F.size("words") - F.col("width"))))))
    best = (spots.groupBy("item_id", "words", "width", "start")
            .agg(F.min(F.struct("n", "at", "word")).alias("best")).filter("best.n > 0"))
    near = F.lit(window - 1)
    return (best.groupBy("item_id", "words", "width", "best.at", "best.word")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .select("word", "item_id", "width", "at", "first", "last",
                    _before(F.col("words"), F.col("at"), near).alias("before"),
                    F.slice("words", F.col("at") + 2, near).alias("after")))


def _before(words: Column, at: Column, n: Column) -> Column:
    have = F.least(at, n)
    return F.reverse(F.slice(words, at - have + 1, have))


def _agree(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    miss = F.array_position(same, False)
    return F.when(miss > 0, miss - 1).otherwise(F.size(same)).cast("int")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, near_share: float = 0.8) -> DataFrame:
    """Occurrences of benchmark passages, and one bare row per document.

    ``start`` to ``end`` are the document's words, from 0, that equal a run of
    whole windows of ``item_id``.  Where no window matches but at least
    ``near_share`` of the item's words near the rarest one also stand near it
    in the document, in any order, ``near`` is true and the span is NULL.
    The bare rows have no ``item_id``; they carry ``n_words`` of documents
    without a match.  Documents or items without words match nothing.
    """
    index = written(rarest_terms(docs, benchmark, window))
    blocks = max(1, -(-index.count() // BLOCK))
    near = F.lit(window - 1)
    words = (docs.select("doc_id", text_id(F.col("text")).alias("text_id"), words_of(F.col("text")).alias("words"))
             .withColumn("n_words", F.size("words").cast("long"))
             .select("*", F.posexplode_outer("words").alias("position", "word")))

    def matches(block: int) -> DataFrame:
        part = index.filter(F.pmod(F.hash("word"), F.lit(blocks)) == block) if blocks > 1 else index
        part = part.withColumnRenamed("word", "term")
        return (words.join(F.broadcast(part), F.col("word") == F.col("term"), "left")
                .filter(F.col("term").isNotNull() | (F.coalesce("position", F.lit(0)) == 0))
                .withColumn("left_words", _before(F.col("words"), F.col("position"), near))
                .withColumn("right_words", F.slice("words", F.col("position") + 2, near))
                .drop("words", "word"))

    hits = reduce(DataFrame.unionByName, [matches(b) for b in range(blocks)])
    low = F.greatest("first", F.col("at") - _agree(F.col("before"), F.col("left_words")))
    high = F.least("last", F.col("at") + _agree(F.col("after"), F.col("right_words")) - F.col("width") + 1)
    around = F.array_distinct(F.concat("before", "after"))
    met = F.size(F.array_intersect(around, F.concat("left_words", "right_words")))
    found = F.col("low") <= F.col("high")
    return (hits.withColumn("low", low).withColumn("high", high)
            .withColumn("near", F.coalesce(~found & (met >= near_share * F.size(around)), F.lit(False)))
            .select("doc_id", "text_id", "n_words",
                    F.when(found | F.col("near"), F.col("item_id")).alias("item_id"), "near",
                    F.when(found, F.col("position") - F.col("at") + F.col("low")).alias("start"),
                    F.when(found, F.col("position") - F.col("at") + F.col("high") + F.col("width") - 1).alias("end")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Benchmark contamination of every document.

    Returns ``doc_id, text_id, n_words, n_hit, n_items, items, n_near_items,
    contaminated``.  A word inside any matching window is hit once, however
    many windows cover it; a document is contaminated when at least one word in
    ``share`` is hit.  Identical rows give one result row; rows that share an
    id but not a text give one each.
    """
    key = ["doc_id", "text_id"]
    seen = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest(F.col("start") - 1, F.coalesce(F.max("end").over(seen), F.lit(-1)))
    exact = F.col("start").isNotNull()
    return (find_passages(docs, benchmark, window)
            .withColumn("new", F.when(exact, F.greatest(new, F.lit(0))))
            .groupBy(*key)
            .agg(F.max("n_words").alias("n_words"),
                 F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
                 F.collect_set(F.when(exact, F.col("item_id"))).alias("items"),
                 F.collect_set(F.when(F.col("near"), F.col("item_id"))).alias("near_items"))
            .select(*key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    F.size(F.array_except("near_items", "items")).cast("long").alias("n_near_items"),
                    ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage of weight, columns unchanged."""
    bad = contamination(docs, benchmark).filter("contaminated").select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("_doc"))
                     & (text_id(docs["text"]) == F.col("_text")), "left_anti")

"""Each corpus operator applied to a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.llm import (decontaminate, line_dedup, manifest, mixing, page_text, phrases, quality_classifier,
                          quality_rules, repeated_spans, secret_scan, similar_sets, token_counts, token_files)
from riskwise.llm.common import ascii_lower, read
from riskwise.llm.labelled import held_out
from riskwise.session import checkpoint_root


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark passages cover, and the items they come from."""
    found = decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated", "n_near_items")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses because three or more documents share them."""
    kept = line_dedup.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of each document for a flatter mix of sources and languages."""
    mixed = mixing.mix(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether rules and boosted trees keep it."""
    docs = read(spark, data_dir, "documents")
    trees = quality_rules.train(docs, read(spark, data_dir, "labels"))
    return quality_rules.judge(docs, trees)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a classifier that never saw the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = quality_classifier.train(docs, read(spark, data_dir, "labels"))
    return quality_classifier.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the class of documents that it links to."""
    return similar_sets.similar_documents(read(spark, data_dir, "documents"))


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from written blocks."""
    return indexed_tokens(spark, read(spark, data_dir, "documents"))


def indexed_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to a new shared folder and index them."""
    path = f"{checkpoint_root(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, vocabulary_file("byte_bpe_50k.json"))
    return token_files.token_index(spark, path)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(read(spark, data_dir, "pages"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, as counts, a digest of the patterns' matches and all spans."""
    docs = read(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    names = F.array(*map(F.lit, secret_scan.KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, proof and root of each document in the corpus's Merkle manifest.

    To show that proofs catch changes, ``folded_root`` is worked out from a
    document whose letters were lower-cased, for about a third of them.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    now = F.when(tampered, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    leaves = read(spark, data_dir, "documents").select(
        "doc_id", "lang", manifest.leaf_hash([*fields, "text"]).alias("leaf"), manifest.leaf_hash([*fields, now]).alias("now"))
    proven = manifest.with_proofs(leaves, "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(manifest.siblings(F.col("proof")), ""), 256).alias("proof_sha256"),
        manifest.folded_root(F.col("now"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document loses because they lie in passages that occur more than once."""
    left = repeated_spans.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

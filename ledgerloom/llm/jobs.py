"""Corpus jobs over a folder of input tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, decontaminate, exact_dedup, jaccard_join, lexical_search, line_dedup, pii, quality_model, secret_scan, suffix_tree, toxicity

#: A document is contaminated when at least one word in so many is part of a benchmark passage.
CONTAMINATED_SHARE = 20
VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_machine(docs: DataFrame, labels: DataFrame) -> toxicity.Machine:
    """Train on the labelled documents that are not held out."""
    return toxicity.train(toxicity.training_rows(docs, labels, ~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(docs, toxicity_machine(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: how many of each base kind, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_spans(F.filter("secrets", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages per document, and whether they make up a twentieth of its words."""
    hits = decontaminate.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def fluent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it is kept."""
    good = read(spark, folder, "labels").where("quality = 1")
    return quality_model.keep_fluent(read(spark, folder, "documents"), good, held_out())


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in SURROGATE_KEY or a new one."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return pii.replace_personal_data(read(spark, folder, "documents"), hashlib.blake2b(key, digest_size=32).digest())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of near-equal sets of five-word shingles."""
    return jaccard_join.jaccard_components(read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines, the lines that repeat earlier ones, and the documents those are in."""
    docs = read(spark, folder, "documents")
    removed = line_dedup.repeated_lines(docs)
    found = removed.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("line_no", "keep_id", "keep_line_no"))).alias("repeated"),
    )
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("bigint").alias("n_lines"))
    joined = lines.join(found, "doc_id", "left")
    repeated = F.coalesce("repeated", F.array().cast("array<struct<line_no:int,keep_id:bigint,keep_line_no:int>>"))
    return joined.select("doc_id", "n_lines", F.size(repeated).cast("bigint").alias("n_repeated"), repeated.alias("repeated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents"))


def vocabulary_path() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    encoded = bpe.encode_documents(read(spark, folder, "documents"), vocabulary_path(), digests=True)
    return encoded.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a suffix tree grown from all but a seventh of them."""
    docs = read(spark, folder, "documents")
    left_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = suffix_tree.score_texts(docs, docs.where(~F.coalesce(left_out, F.lit(False))))
    return scored.select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

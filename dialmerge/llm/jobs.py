"""One function per corpus job: (spark, tables_dir) -> DataFrame over the parquet tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.llm import contamination, language, licenses, mixing, neighbours, packing, pseudonyms, quality, records, resampling, simhash, toxicity
from dialmerge.llm.common import cut_lineage, in_fold, table
from dialmerge.session import scratch_dir

GOOD_FROM = 0.7
TOXIC_FROM = 0.3


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned on four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    profiles = language.fit_profiles(docs.where(~in_fold("doc_id", 5, 0)), "text", "lang", "doc_id")
    return language.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def _known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that classifiers may learn from: those of three quarters of the documents."""
    return table(spark, tables_dir, "labels").where(~in_fold("doc_id", 4, 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is one of good quality."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _known_labels(spark, tables_dir), "text", "quality", "doc_id")
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _known_labels(spark, tables_dir), "text", "toxic", "doc_id")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus into record files and read every document's ids back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = records.write_records(table(spark, tables_dir, "documents"), scratch_dir(spark, "token-records"), tokenizer)
    return records.read_records(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that a document shares with a benchmark text: which, where and how closely."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_overlaps(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("overlaps")).withColumnRenamed("item", "item_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = cut_lineage(docs)
    weights = mixing.cycling_weights(docs, "source")
    mixed = mixing.mix_sources(docs, "doc_id", "source", "size", weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    The secret is the session setting spark.dialmerge.pseudonym.secret;
    without it each run draws its own, and values stay linked within the run.
    """
    secret = spark.conf.get("spark.dialmerge.pseudonym.secret", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents"), secret)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice that a document carries."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"), "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", 20)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those likest the benchmark texts first: weights, scores and ranks of all."""
    ranked = resampling.rank_by_importance(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 4,096 tokens; where every piece of a document lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

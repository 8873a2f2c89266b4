"""From raw documents to token records: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  run()
saves every stage's result as Parquet in the shared checkpoint folder and
reads it again for the next, so a lost executor repeats one stage at most.

Empty tables pass through every stage.  Columns beside those of the documents
table are carried along up to the last stage, whatever their names.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm import contamination, language, mixing, records, simhash
from dialmerge.llm.common import table
from dialmerge.session import scratch_dir


COLUMNS = ("doc_id", "text", "lang", "source")  # those that the stages use


def keeps_columns(stage):
    """Put columns that a stage doesn't use under other names meanwhile, so that no working column replaces one."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {c: c if c in COLUMNS else f"_own{i}" for i, c in enumerate(docs.columns)}
        aside = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
        return stage(spark, aside, tables_dir).select(*(F.col(n).alias(c) for c, n in names.items()))
    return run_stage


@keeps_columns
def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: NULL texts and texts without a letter."""
    profiles = language.fit_profiles(docs, "text", "lang", "doc_id")
    found = language.identify_language(docs.select("*", F.col("text").alias("_text")), profiles, "_text")
    unknown = F.col("lang_pred") == language.UNKNOWN
    return found.where(~unknown).select(*docs.columns) if profiles else docs.where(F.col("text").rlike(r"\p{L}"))


@keeps_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies.

    Repeated rows are copies too.  Different texts under one doc_id are different
    documents.  A document without doc_id goes by a hash of its text.
    """
    text_hash = F.xxhash64("text")
    keyed = docs.withColumn("_key", F.struct(F.coalesce("doc_id", text_hash).alias("id"), text_hash.alias("text")))
    groups = simhash.near_duplicates(keyed, "_key")
    first = groups.where(F.col("_key") == F.col("component")).select("_key").distinct()
    place = F.row_number().over(Window.partitionBy("_key").orderBy(F.to_json(F.struct(*(c for c in docs.columns if c != "text")))))
    return keyed.join(first, "_key", "left_semi").withColumn("_place", place).where("_place = 1").select(*docs.columns)


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    found = contamination.find_overlaps(docs, table(spark, tables_dir, "benchmark"))
    return found.where(F.size("overlaps") == 0).select(*docs.columns)


@keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weights 1, 2 and 3 in turn; a document taken twice becomes two rows."""
    sized = docs.withColumn("_words", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized, "doc_id", "source", "_words", mixing.cycling_weights(docs, "source"))
    return mixed.where("copies > 0").select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as record files and return their index."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return records.write_records(docs, scratch_dir(spark, "corpus-tokens"), tokenizer)


STAGES = [
    ("language", keep_identified),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source weights", mix_to_weights),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the index of the token records."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

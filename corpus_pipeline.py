"""From raw documents to packed training sequences, in five stages.

Every stage is written and read again before the next, so a lost executor or a stopped run costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, packing, quality, secrets, simhash
from marketlens.llm.batches import keyed, row_key, stored, without_rows
from marketlens.llm.queries import read


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Each row is judged by its own text."""
    keys = docs.select("doc_id", row_key().alias("row_key")).distinct()
    labels = read(spark, folder, "labels").join(keys, "doc_id").drop("doc_id").withColumnRenamed("row_key", "doc_id")
    scores = quality.score_quality(keyed(docs), labels)
    return without_rows(docs, scores.where("score < 0.5").select(F.col("doc_id").alias("row_key")).distinct())


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets within the texts."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

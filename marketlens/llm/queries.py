"""One runnable job per corpus operator, with production settings.

Each takes a session and the folder that holds the tables ``documents``, ``labels``, ``benchmark`` and
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination, language_model, mixing, packing, periodic_runs, pseudonyms, quality, secrets, sharding, simhash,
    substring_dedup, vector_codes, vector_search)
from marketlens.llm.batches import stored

SHARDS = tuple(f"shard-{n:03d}" for n in range(256))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """True for the share of documents kept out of training: those whose id's CRC-32 leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, edited or not."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and how many values were.

    The key is ``spark.marketlens.pseudonymKey``. Where that is unset, each run makes up a key and forgets it, so
    its pseudonyms are linked with each other only and nobody can reverse them.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    key = spark.conf.get("spark.marketlens.pseudonymKey", None) or os.urandom(32).hex()
    return pseudonyms.pseudonymize(docs, key, found_col="n_replaced")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier document already has."""
    return substring_dedup.remove_repeated_passages(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 4096 tokens."""
    return packing.packed_documents(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    scored = quality.score_quality(read(spark, folder, "documents"),
                                   read(spark, folder, "labels").where(~held_out(3, 1)))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those that need no linking."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*secrets.BASE)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE]
    return secrets.scan_secrets(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read(spark, folder, "documents")
    scored = language_model.score_texts(docs, docs.where(~held_out(7, 2)))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read(spark, folder, "documents"), SHARDS).select("doc_id", "shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_distance=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return vector_search.nearest_neighbours(read(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Stretches that repeat with a fixed period in every document: how many, the strongest, and digests.

    The strongest has the most periods; ties go to the earliest, then to the shortest period.
    """
    found = periodic_runs.periodic_runs(docs)
    # Quotients of word counts differ by more than a double's rounding in texts of up to 50 million words.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix as large as the corpus, its sources weighing 5, 2, 1 in turn."""
    counted = mixing.count_words(read(spark, folder, "documents"))
    weights = dict(zip(mixing.source_sizes(counted), itertools.cycle((5, 2, 1))))
    return mixing.mix_sources(counted, weights)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes of sixteen, with its error, its label's error and a digest of the codebooks."""
    vectors = read(spark, folder, "embeddings")
    codebooks, coded = vector_codes.compress_vectors(vectors)
    coded = stored(coded, "vector-codes")
    per_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    own = coded.withColumnRenamed("label", "own")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return own.join(per_label, own["own"].eqNullSafe(per_label["label"])).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))

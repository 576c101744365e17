"""The operators over a folder of tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    conversation_repair,
    decontamination,
    exact_dedup,
    language_id,
    licence_scan,
    nearest_neighbours,
    personal_data,
    quality_model,
    sharding,
    simhash_dedup,
    source_mix,
    target_resampling,
    token_store,
)
from clickweave.llm.common import in_fold, read_documents
from clickweave.session import stage

SHARDS = 16
GOOD_SCORE = 0.3
QUERY_SHARE = 100


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that are near a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_leaks(read_documents(spark, data_dir), benchmark)


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return source_mix.mix_sources(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    docs = read_documents(spark, data_dir)
    return personal_data.find_personal_data(docs, personal_data.learn_field(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with its text stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash_dedup.near_duplicates(read_documents(spark, data_dir))


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licence_scan.find_licences(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, with equal numbers of documents."""
    sharded = sharding.shard_documents(read_documents(spark, data_dir), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the stored corpus."""
    return token_store.store_tokens(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a fifth of the labels is held out."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality_model.learn_quality(docs, labels.where(~in_fold(5, 0)))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return quality_model.score_quality(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", good.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of the labels is held out."""
    docs = read_documents(spark, data_dir)
    profiles = language_id.learn_profiles(docs.where(~in_fold(4, 2)))
    return language_id.identify(docs, profiles).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document's words resemble the benchmark's, and the tenth of
    the documents that is drawn by it."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return target_resampling.resample_to_target(read_documents(spark, data_dir), benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))


def conversation_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation, and a digest of its repaired turns."""
    repairs = stage(conversation_repair.find_repairs(rows), "repairs")
    digests = conversation_repair.conversation_digests(conversation_repair.repaired_turns(rows, repairs))
    of = digests.select(F.col("conv_id").alias("of"), "sha256")
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return repairs.join(of, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *repairs.columns, digest.alias("repaired_sha256")
    )

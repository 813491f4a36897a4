"""The corpus pipeline: filter, deduplicate, decontaminate and encode the documents table.

Each stage takes (spark, docs, data_dir) and works on everything that the stage before it kept.
All stages but the last return the columns of documents; the last adds token_ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import byte_bpe, decontamination, near_duplicates, quality, toxicity
from adyield.llm.jobs import tokenizer_file
from adyield.session import cut_lineage, work_dir
from adyield.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least KEEP_SCORE."""
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= quality.KEEP_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train_severity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.severity("text", model)["toxic"] == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    keyed = _with_keys(docs)
    return _without(keyed, near_duplicates.near_duplicate_groups(_by_key(keyed)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = _with_keys(docs)
    return _without(keyed, decontamination.contaminated_documents(_by_key(keyed), read_table(spark, data_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids, which replace a column of that name."""
    return docs.withColumn("token_ids", byte_bpe.encode("text", tokenizer_file()))


def _with_keys(docs: DataFrame) -> DataFrame:
    """docs with _key: the doc_id, or a number of its own from 2**62 up for each row that has none."""
    keyed = docs.withColumn("_key", F.col("doc_id"))
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return keyed
    # Written down, because these numbers depend on the order in which rows are read.
    nameless = cut_lineage(nameless.withColumn("_key", F.lit(1 << 62) + F.monotonically_increasing_id()))
    return keyed.where("doc_id is not null").unionByName(nameless)


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents less the rows whose _key is a doc_id of rejected."""
    keys = rejected.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(keys, "_key", "left_anti").drop("_key")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to documents; each result is written in the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus jobs over a folder of Parquet tables: documents, labels, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import byte_bpe, decontamination, katz_corpus, licenses, merkle, near_duplicates, ngram_join, quality, sharding, topk, toxicity, vector_codes
from adyield.llm.sampling import fold
from adyield.session import cut_lineage
from adyield.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8


def tokenizer_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train_quality_model(docs, labels.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality.quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with few edits, and where."""
    return decontamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", topk.whole_number_vector("embedding").alias("vector"))
    return topk.exact_top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document by a model that never saw the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_severity_model(docs, labels.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity.severity("text", model).alias("_s")).select("doc_id", "held_out", "_s.*")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    ranks = tokenizer_file()
    tokens = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return tokens.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("raw")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("raw", 256).alias("decoded_sha256"),
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words_per_shingle=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place in its shard."""
    placed = sharding.shard_by_size(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", licenses.scan_licenses("text").alias("_found"))
    return found.select("doc_id", *(F.col(f"_found.{c}") for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of three-word runs trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("training", fold("doc_id", 10) != 0)
    return katz_corpus.score_corpus(docs, order=3).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents by language, tried on rows of which every seventh was tampered with."""
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda n_chars: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered"))
    proven = merkle.merkle_manifest(rows, "leaf", "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda entry: F.substring(entry, 2, 64)), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("tampered", "leaf"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with their errors and those of all vectors of the same label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", topk.whole_number_vector("embedding").alias("vector"))
    coded, books = vector_codes.compress_vectors(vectors)
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    coded = cut_lineage(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.alias("v").join(labels.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error",
        F.sha2(F.lit(",".join(map(str, books.entries.ravel().tolist()))), 256).alias("codebooks_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of five words."""
    return ngram_join.jaccard_groups(read_table(spark, data_dir, "documents"))

"""Ready-made jobs: each takes ``(spark, data_dir)`` and runs one operator over a whole table.

``data_dir`` holds Parquet tables named ``documents``, ``labels`` and ``embeddings``. Token ids come
from a byte-level BPE file in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.alignment import align_tokens, count_links
from shardloom.llm.embeddings import near_duplicate_vectors
from shardloom.llm.lines import remove_shared_lines
from shardloom.llm.mixing import mix_sources
from shardloom.llm.ngram_join import near_duplicate_groups
from shardloom.llm.packing import pack_documents, sequence_pieces
from shardloom.llm.quality import learn_quality, score_quality
from shardloom.llm.secret_scan import learn_secrets, scan_secrets
from shardloom.llm.sharding import shard_by_bytes
from shardloom.llm.token_files import token_digests, write_token_files
from shardloom.tables import load

SHARDS = 24
GOOD_SCORE = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 3, 1, 2 in turn."""
    mixed = mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "picks")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1024 ids."""
    return sequence_pieces(pack_documents(load(spark, data_dir, "documents"), tokenizer_file()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels of about four fifths of the ids.

    Documents with ``held_out`` set take no part in the learning, so they measure its accuracy.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs.where(~held_out), load(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as binary token files and checks what the files hold."""
    return token_digests(spark, write_token_files(load(spark, data_dir, "documents"), tokenizer_file()))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, learn_secrets(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_rule = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links are."""
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(load(spark, data_dir, "documents"), tokenizer_file(), piece_file)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with the checksum of each text as placed."""
    placed = shard_by_bytes(load(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"),
    )


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_shared_lines(load(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of vectors with a cosine of at least 0.9 that each embedding belongs to."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which ``run`` stores as Parquet
and hands to the next one. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.jobs import GOOD_SCORE, tokenizer_file
from shardloom.llm.lines import remove_shared_lines
from shardloom.llm.mixing import deal_mix
from shardloom.llm.ngram_join import without_near_duplicates
from shardloom.llm.packing import pack_documents, sequence_pieces
from shardloom.llm.quality import learn_quality, score_quality
from shardloom.llm.storage import written
from shardloom.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; its labels come from ``labels``."""
    model = learn_quality(docs.select("doc_id", "text"), load(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).drop("score")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that many sources share, and documents that consisted of nothing else."""
    cleaned = remove_shared_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).drop("removed_lines").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words, and shuffles them."""
    return deal_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all texts into sequences of 1024 token ids and lists their pieces."""
    return sequence_pieces(pack_documents(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + "-".join(name.lower().split()))
    return docs

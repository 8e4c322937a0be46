"""From raw documents to token files for training.

Each stage takes (spark, docs, source_dir) and returns what it keeps; its
result is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm import decontaminate, mixing, quality, simhash, tokens
from haunts.llm.names import free_name
from haunts.session import Workspace


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels.where(~quality.held_out()))
    score = free_name(docs, "_score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= quality.GOOD_FROM).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows with a null doc_id can't be told apart and stay. Rows that share a
    doc_id are one document and stay or go together.
    """
    groups = simhash.simhash_groups(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the documents in an order that holds each source at its target weight throughout.

    The order is that of the files' names and of the rows within each file.
    """
    place = free_name(docs, "position")
    mixed = mixing.mix_sources(docs, into=place)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(n, place).sortWithinPartitions(place).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files in the order of ``docs``' files and list the documents in them.

    Documents that don't come from files are written in order of doc_id.
    """
    if docs.inputFiles():
        file = docs.metadataColumn("_metadata")
        order = [file["file_name"], file["row_index"]]
    else:
        order = ["doc_id"]
    return tokens.token_files(docs, tokens.default_tokenizer(), order)


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("mixing sources to target weights", mix_by_weight),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = Workspace(spark, "corpus")
    docs, before = spark.read.parquet(f"{source_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(stage(spark, docs, source_dir), f"stage-{number}")
        if before:
            work.drop(before)
        before = f"stage-{number}"
    return docs

"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents.parquet`. Each stage takes the session, the previous
stage's output, and that directory. Every stage except the last preserves the document schema.
Stages whose output still has to be evaluated in Python lower the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.frames import materialize_step, unnest_rows, use_small_batches
from siftwell.llm.language import drop_rejected, fit_language_model
from siftwell.llm.line_dedup import drop_duplicate_lines
from siftwell.llm.near_dedup import drop_near_duplicates
from siftwell.llm.packing import pack_documents
from siftwell.llm.recipe import (
    PACKING_CONFIG,
    build_mix_plan,
    read_table,
    load_vocabulary,
)
from siftwell.session import build_session
from siftwell.sources.scratch import temporary_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the language labels and drop documents with no letters or no close match."""
    use_small_batches(spark)
    return drop_rejected(docs, fit_language_model(docs))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of each long line shared by five or more documents. Emptied rows are kept."""
    cleaned = drop_duplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    return unnest_rows(
        cleaned, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similar on five-word shingles), keeping each group's lowest ID."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target into shuffled shards. Oversampled rows are repeated."""
    return build_mix_plan(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences."""
    use_small_batches(spark)
    return pack_documents(docs, load_vocabulary(), PACKING_CONFIG)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training sequences, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for _, stage in upstream_stages:
            docs = materialize_step(stage(spark, docs, sf_dir), temp_dir)
        return materialize_step(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

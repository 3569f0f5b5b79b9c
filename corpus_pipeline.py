"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
Every stage except the last preserves its input columns, regardless of their names. Long texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from txlake.llm.decontamination import drop_contaminated, find_contamination
from txlake.llm.near_duplicates import keep_one_per_group, find_near_duplicate_groups
from txlake.llm.packing import assemble_sequences, pack_pieces
from txlake.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    train_quality_model,
    tokenize_into_pieces,
)
from txlake.llm.scratch import ScratchSpace, stored
from txlake.llm.substring_dedup import remove_repeated_passages
from txlake.llm.tables import read_table
from txlake.llm.task_memory import limit_arrow_batch_size
from txlake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below the threshold.

    If there are no labels, all documents are kept. Null and empty texts are kept unless the labels mark such texts
    as low quality. Duplicate rows are kept or dropped together.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and empty texts never count as duplicates and are kept. Rows are also deduplicated by ``doc_id``,
    with null ids treated as equal.
    """
    with limit_arrow_batch_size(spark):
        deduplicated_df = keep_one_per_group(docs, find_near_duplicate_groups(docs))
    has_duplicate_ids = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return (
        deduplicated_df.dropDuplicates(["doc_id"])
        if has_duplicate_ids
        else deduplicated_df
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and update ``n_chars``.

    Documents whose words are all removed, as happens with duplicate rows, are dropped. Null, empty and short texts
    are left unchanged.
    """
    with limit_arrow_batch_size(spark):
        cleaned_df = remove_repeated_passages(
            docs.select("doc_id", "text", struct("*").alias("given"))
        )
    is_modified = col("n_removed") > 0
    columns = {name: col("given")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining_df = cleaned_df.where(~is_modified | (col("n_removed") < col("n_words")))
    return remaining_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and return each piece with its token ``ids`` and position in a sequence.

    Use ``assemble_sequences`` to concatenate the pieces. Every row is packed, including duplicates, and a null or
    empty text produces a single token.
    """
    with limit_arrow_batch_size(spark):
        return pack_pieces(tokenize_into_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "corpus")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()

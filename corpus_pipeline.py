"""Pipeline that builds a sharded training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. Text is never truncated, null text is treated as empty, and empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUTS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from deedworks.llm import reports
from deedworks.llm.corpus import read_table
from deedworks.llm.decontamination import drop_contaminated
from deedworks.llm.quality_classifier import filter_by_quality_score
from deedworks.llm.sharding import write_shards
from deedworks.llm.simhash import drop_near_duplicates
from deedworks.session import build_session
from deedworks.sources.files import create_session_folder
from deedworks.sources.scratch import releasing_working_tables, get_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which scores each row on its text only."""
    model = reports.train_quality_with_holdout(
        docs, read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, reports.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Identical rows count as duplicates, null ids sort last, and texts with no words form one group.
    """
    return drop_near_duplicates(docs, reports.SHINGLE_WORDS, reports.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Each row is evaluated on its text only. Documents with no words are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, reports.QUOTE_WORDS, reports.MIN_QUOTED_PERCENT
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the planned source mix, emitting each zero, one or two times.

    Null is treated as a separate source, and duplicate rows are kept or dropped together.
    """
    return reports.plan_production_mix(docs).apply(docs, reports.BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``slot`` and ``shard``, replacing any existing columns with those names."""
    return reports.shard_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory.

    Each stage's output is deleted once the next stage finishes, and the final output at exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    cleanup_input = None
    for _, stage in STAGES:
        stage_dir, cleanup_output = create_session_folder(
            spark, get_checkpoint_dir(spark)
        )
        with releasing_working_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/documents.parquet")
        if cleanup_input:
            cleanup_input()
        docs = read_table(spark, stage_dir, "documents")
        cleanup_input = cleanup_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Build a sharded training corpus.")
    parser.add_argument(
        "inputs", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    shard_summary = write_shards(run(build_session(), args.inputs), args.output)
    shard_summary.orderBy("shard").show(reports.N_SHARDS)


if __name__ == "__main__":
    main()

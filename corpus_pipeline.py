"""Prepare a training corpus: judge, deduplicate, decontaminate, mask and mix documents.

Each stage reads what the stage before it kept, as written Parquet, and returns
the columns of ``documents``; the last one adds ``copies``, how often a document
enters the mix. Labels and benchmark items come from the same folder.

    spark-submit corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.llm import decontamination, jaccard_join, quality_rules, secret_scans, source_mixing
from shiftmetrics.llm.queries import table
from shiftmetrics.llm.staging import staged


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or match a learned rule."""
    return quality_rules.good_documents(docs, table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its word 5-grams."""
    return jaccard_join.one_of_each(docs, ngram=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, or a whole short one that is no common phrase."""
    return decontamination.decontaminated(docs, table(spark, data_dir, "benchmark"), decontamination.MIN_EVIDENCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask; every document stays."""
    return secret_scans.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights."""
    return source_mixing.taken_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])

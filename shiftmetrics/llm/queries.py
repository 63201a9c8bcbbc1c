"""Jobs over the landed ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each job applies one operator of this package, with production parameters, to its
whole table and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.llm import (decontamination, exact_dedup, jaccard_join, language_id, license_scans, lm_scoring,
                              quality_rules, secret_scans, source_mixing, substring_dedup, url_filters)

# Rules as host/path with what they do to a page.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Whether a document is in the fold kept for testing; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents outside the test fold."""
    scores = lm_scoring.scored(table(spark, data_dir, "documents"), ~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document enter a mix of sources weighted 1, 2 and 3 in turn."""
    return source_mixing.mixed(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return substring_dedup.without_repeats(table(spark, data_dir, "documents")).drop("kept_text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether rules learned from labels keep it."""
    docs = table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, table(spark, data_dir, "labels")))
    return quality_rules.judged(docs, rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that every document gives away, and the words concerned."""
    return decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the test fold."""
    docs = table(spark, data_dir, "documents")
    learned = language_id.language_dictionaries(docs.where(~held_out(4)))
    return language_id.identified(docs, learned).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "confident")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block every page."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return url_filters.url_verdicts(table(spark, data_dir, "pages"), rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and character spans."""
    return secret_scans.secret_spans(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose word sequences are 85 percent the same as another's."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scans.license_matches(table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose text equals another's but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(spark, f"{data_dir.rstrip('/')}/documents.parquet")

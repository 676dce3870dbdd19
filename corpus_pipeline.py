"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to Parquet before the next stage reads it. Columns outside the ``documents``
schema are dropped. Empty input produces empty output at every stage, and long texts are never
truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from nightledger.llm.decontamination import decontaminate
from nightledger.llm.expressions import WORD_PATTERN
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.line_templates import drop_recurring_lines
from nightledger.llm.mixing import mix_sources
from nightledger.llm.quality import filter_by_quality
from nightledger.llm.tables import read_table, materialize_low_footprint
from nightledger.session import run_with_scratch_cleanup, delete_materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a row-level quality rule, including null and empty texts."""
    return filter_by_quality(docs.select(*COLUMNS))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their earliest document, and drop documents this leaves
    without words. ``n_chars`` is recomputed for shortened texts; other rows are unchanged.
    """
    is_unchanged = col("n_dropped_lines") == 0
    return (
        drop_recurring_lines(docs.select(*COLUMNS))
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on
    five-word shingles). Rows with a null id or no words never match and are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with ``benchmark``. Rows are
    evaluated independently, and rows with no words are kept."""
    return decontaminate(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its temperature weight, and add each row's position in
    the mix. Rows with no words are dropped; null is treated as its own source."""
    return mix_sources(docs.select(*COLUMNS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Once a stage is written, its scratch tables and the previous stage's output are deleted, so the
    shared folder holds at most two copies of the corpus plus one stage's scratch tables.
    """
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = _run_and_materialize_stage(stage, docs, sf_dir)
        if previous is not raw_docs:
            delete_materialized(previous)
    return docs


def _run_and_materialize_stage(stage: Stage, docs: DataFrame, sf_dir: str) -> DataFrame:
    return run_with_scratch_cleanup(
        lambda: materialize_low_footprint(stage(docs.sparkSession, docs, sf_dir))
    )

"""Watermarks for incremental loads: track each source's progress and select newer rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from nightledger.functions.times import INITIAL_WATERMARK, moment
from nightledger.model import BANK_DIMENSIONS, Dimension

_WATERMARK_KEY = ["schema_name", "table_name"]


def changed_at() -> Column:
    """Return a source row's last-modified time: ``update_dt``, falling back to ``create_dt``."""
    return coalesce("update_dt", "create_dt")


def read_watermarks(watermarks: DataFrame) -> dict[Dimension, datetime]:
    """Collect the three bank table watermarks to the driver, so any source can filter by them."""
    sources = {(dim.source_schema, dim.source_table): dim for dim in BANK_DIMENSIONS}
    is_bank = concat_ws("/", *_WATERMARK_KEY).isin(
        ["/".join(source) for source in sources]
    )
    stored = {
        (row[0], row[1]): row.max_update_dt
        for row in watermarks.filter(is_bank).collect()
    }
    return {
        dimension: stored.get(source, INITIAL_WATERMARK)
        for source, dimension in sources.items()
    }


def stored_watermark(watermarks: DataFrame, dimension: Dimension) -> Column:
    """Return a source's stored watermark as a scalar subquery, null if it has none."""
    schema, table = map(col, _WATERMARK_KEY)
    matching = watermarks.filter(
        (schema == dimension.source_schema) & (table == dimension.source_table)
    )
    return matching.agg(F.max("max_update_dt")).scalar()


def changed_since(watermark: datetime) -> Column:
    """Express ``changed_at() > watermark`` on raw columns for pushdown to Parquet and databases."""
    updated = col("update_dt")
    created = col("create_dt")
    return (updated > moment(watermark)) | (
        updated.isNull() & (created > moment(watermark))
    )


def watermark_from_rows(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute a candidate watermark: the latest staged ``update_dt``, null if there is none."""
    return staged.agg(*_watermark_row(dimension, F.max("update_dt")))


def watermark_from_file(
    spark: SparkSession, dimension: Dimension, file_date: date
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *_watermark_row(dimension, moment(file_date))
    )


def upsert_watermarks(watermarks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Update stored watermarks with non-null candidates and insert a row for each new source."""
    updates = candidates.withColumnRenamed("max_update_dt", "candidate")
    watermark = coalesce(
        F.max("candidate"), F.max("max_update_dt"), moment(INITIAL_WATERMARK)
    )
    return (
        watermarks.unionByName(updates, allowMissingColumns=True)
        .groupBy(_WATERMARK_KEY)
        .agg(watermark.alias("max_update_dt"))
    )


def _watermark_row(dimension: Dimension, watermark: Column) -> list[Column]:
    return [
        lit(dimension.source_schema).alias("schema_name"),
        lit(dimension.source_table).alias("table_name"),
        watermark.alias("max_update_dt"),
    ]

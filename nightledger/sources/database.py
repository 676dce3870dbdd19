"""JDBC reader for the operational tables in the bank's database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nightledger.model import SCHEMAS, Dimension


def read_source_table(
    spark: SparkSession,
    url: str,
    dimension: Dimension,
    connections: int = 8,
    **options: str,
) -> DataFrame:
    """Read a dimension's source table over JDBC, for use with ``Warehouse.attach``.

    The read is range-partitioned on ``create_dt`` across connections, and the watermark filter is
    pushed down to the database. ``options`` are Spark's JDBC options, such as ``user``.
    """
    table = f"{dimension.source_schema}.{dimension.source_table}"
    options = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"} | options

    def read_jdbc(**extra_options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**options, **extra_options).load()

    bounds = read_jdbc(
        query=f"SELECT MIN(create_dt) AS lo, MAX(create_dt) AS hi FROM {table}"
    ).first()
    partition_options = {
        "partitionColumn": "create_dt",
        "lowerBound": str(bounds[0]),
        "upperBound": str(bounds[1]),
        "numPartitions": str(connections),
    }
    df = read_jdbc(dbtable=table, **(partition_options if bounds[0] else {}))
    fields = StructType.fromDDL(SCHEMAS[dimension.source]).fields
    typed_cols = (
        col(field.name).cast(field.dataType).alias(field.name) for field in fields
    )
    return df.select(*typed_cols)

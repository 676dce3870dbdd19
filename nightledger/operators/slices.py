"""Split hot keys into time slices to distribute ordered processing of a key across many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from nightledger.functions.times import epoch_seconds, moment
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize


class HotKeyThreshold(NamedTuple):
    """Spark config key and default value for the minimum row count of a hot key."""

    setting: str
    default: int


HOT_OPERATIONS_THRESHOLD = HotKeyThreshold("spark.nightledger.hotKeyOperations", 20_000)
HOT_VERSIONS_THRESHOLD = HotKeyThreshold("spark.nightledger.hotKeyVersions", 500)

SLICE_COLUMN = "_slice"
DEFAULT_SLICE_ID = 0

# Broadcast slice boundaries for up to this many keys (a few MB). Above that, use a shuffle join.
_MAX_BROADCAST_KEYS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_PERCENTILE_STEPS = 20
_TAIL_MARGINS = (0.1, 1.0)
_NUM_SEGMENTS = _PERCENTILE_STEPS + 2 * len(_TAIL_MARGINS)
# Must divide the number of segments evenly.
_STRIDE = 4
# Maximum ratio of a slice's size to its planned size before it is considered skewed.
_MAX_GROWTH_FACTOR = 30
# Null timestamps sort before any valid epoch second.
_NULL_TIME_SENTINEL = -(10**11)
_BOUNDARY_COLUMNS = ("_knots", "_per_segment")


@dataclass(frozen=True)
class TimeSlices:
    """Time slice boundaries for the hot keys of a table.

    A hot key with n rows gets about sqrt(n) slices, which keeps both the slice size and the slice
    count small. Percentiles divide its time range into segments, shorter where rows are dense, and
    each segment is split evenly. Slices are numbered from 1 in time order; all other keys use the
    single slice ``DEFAULT_SLICE_ID``. Boundaries are estimated from a sample, but only affect
    partitioning: every row is processed, and results are the same for any boundaries.

    ``piled_up`` indicates timestamp skew: a key has more rows in one second than a slice should hold.
    """

    cuts: DataFrame | None = None
    piled_up: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, time_col: str, threshold: HotKeyThreshold
    ) -> TimeSlices:
        """Detect hot keys and compute their slice boundaries."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(threshold.setting, str(threshold.default)))
        key_times = df.select(key, time_col).toDF("_hot_key", "time").dropna()
        boundaries = materialize(_compute_slice_boundaries(key_times, min_rows))
        num_keys, has_skew = (
            boundaries.coalesce(1).agg(count("*"), bool_or("piles_up")).first()
        )
        if not num_keys:
            return cls()
        boundaries = boundaries.drop("piles_up")
        return cls(
            broadcast(boundaries) if num_keys <= _MAX_BROADCAST_KEYS else boundaries,
            has_skew,
        )

    @property
    def any_hot(self) -> bool:
        return self.cuts is not None

    def assign(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        """Add the slice ID to each row."""
        if not self.any_hot:
            return df.withColumn(SLICE_COLUMN, lit(DEFAULT_SLICE_ID))
        return _with_slice_id(self._with_cuts(df, key), time_col, SLICE_COLUMN).drop(
            *_BOUNDARY_COLUMNS
        )

    def assign_in_order(
        self, df: DataFrame, key: str, order_cols: Sequence[str]
    ) -> DataFrame:
        """Like ``assign``, for rows ordered by a timestamp and tiebreaker columns, nulls last.

        With timestamp skew, range-partition by key and all ordering columns instead, at the cost
        of a shuffle.
        """
        sliced = self.assign(df, key, order_cols[0])
        if not self.piled_up:
            return sliced
        range_partitioned = sliced.repartitionByRange(
            key, *map(asc_nulls_last, order_cols)
        )
        slice_id = when(col(SLICE_COLUMN) != DEFAULT_SLICE_ID, spark_partition_id() + 1)
        return range_partitioned.withColumn(
            SLICE_COLUMN, slice_id.otherwise(DEFAULT_SLICE_ID)
        )

    def spread(
        self, periods: DataFrame, key: str, start_col: str, end_col: str
    ) -> DataFrame:
        """Replicate each period to every slice it overlaps, with ends in other slices unbounded."""
        if not self.any_hot:
            return periods.withColumn(SLICE_COLUMN, lit(DEFAULT_SLICE_ID))
        sliced = _with_slice_id(self._with_cuts(periods, key), start_col, "_first")
        sliced = _with_slice_id(sliced, end_col, "_last").drop(*_BOUNDARY_COLUMNS)
        slice_id = col(SLICE_COLUMN)
        first_slice = col("_first")
        last_slice = col("_last")
        bounds = {
            start_col: when(slice_id == first_slice, col(start_col)).otherwise(
                moment(datetime.min)
            ),
            end_col: when(slice_id == last_slice, col(end_col)).otherwise(
                moment(datetime.max)
            ),
        }
        exploded = sliced.withColumn(
            SLICE_COLUMN, explode(sequence(first_slice, last_slice))
        )
        return exploded.withColumns(bounds).drop("_first", "_last")

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of non-hot keys and the rows of hot keys (``None`` if no key is hot)."""
        if not self.any_hot:
            return df, None
        hot_keys = self.hot_keys(key)
        return lookup_join(df, hot_keys, key, "left_anti"), lookup_join(
            df, hot_keys, key, "left_semi"
        )

    def hot_keys(self, output_col: str) -> DataFrame:
        """Return the hot keys in a column named ``output_col``. Requires ``any_hot``."""
        return self.cuts.select(col("_hot_key").alias(output_col))

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Add a ``copies`` count. Deduplicate only under timestamp skew, since it costs a shuffle."""
        if self.piled_up:
            return df.groupBy(df.columns).agg(count("*").alias("copies"))
        return df.withColumn("copies", lit(1))

    def _with_cuts(self, df: DataFrame, key: str) -> DataFrame:
        return lookup_join(df, self.cuts.withColumnRenamed("_hot_key", key), key)


def _compute_slice_boundaries(df: DataFrame, min_rows: int) -> DataFrame:
    """Return each hot key's segment boundaries, slices per segment and timestamp skew flag."""
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    steps = range(_PERCENTILE_STEPS + 1)
    percentiles = ", ".join(str(step / _PERCENTILE_STEPS) for step in steps)
    # Add extra segments to each tail, since a single outlier date can stretch it.
    lower = "times[1]"
    upper = f"times[{_PERCENTILE_STEPS - 1}]"
    margins = (f"bigint({factor} * ({upper} - {lower}))" for factor in _TAIL_MARGINS)
    tail_bounds = ", ".join(
        f"{lower} - {margin}, {upper} + {margin}" for margin in margins
    )
    lengths = f"transform(sequence(1, {_PERCENTILE_STEPS}), step -> times[step] - times[step - 1])"
    median_length = f"sort_array({lengths})[{_PERCENTILE_STEPS // 2}]"
    slices_per_segment = f"(bigint(sqrt(rows)) DIV {_PERCENTILE_STEPS} + 1)"
    # A low peak row rate is sampling noise, but a high one may be sustained for a whole slice.
    peak_slice_rows = f"peak * ({median_length} DIV {slices_per_segment} + 1)"
    skew_threshold = f"greatest({min_rows}, {_MAX_GROWTH_FACTOR} * sqrt(rows))"
    return (
        df.sample(sample_fraction, seed=0)
        .groupBy("_hot_key", epoch_seconds("time").alias("second"))
        .agg((count("*") / sample_fraction).alias("rows"))
        .groupBy("_hot_key")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("rows").alias("peak"),
            expr(f"percentile_approx(second, array({percentiles}), 100)").alias(
                "times"
            ),
        )
        .filter(col("rows") >= min_rows)
        .selectExpr(
            "_hot_key",
            f"sort_array(concat(times, array({tail_bounds}))) AS _knots",
            f"{slices_per_segment} AS _per_segment",
            f"10 * peak >= {min_rows} AND {peak_slice_rows} >= {skew_threshold} AS piles_up",
        )
    )


def _with_slice_id(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Add the slice ID for ``time_col`` to rows already joined to their key's slice boundaries."""
    start = "_knots[_segment]"
    end = "_knots[_segment + 1]"
    offset = f"(_second - {start}) * _per_segment DIV greatest({end} - {start}, 1)"
    slice_id = (
        f"1 + _segment * _per_segment + least(greatest({offset}, 0), _per_segment - 1)"
    )
    second = when(
        col("_knots").isNotNull(),
        coalesce(epoch_seconds(time_col), lit(_NULL_TIME_SENTINEL)),
    )
    # Search the boundaries in whole strides first to skip most comparisons.
    stride_index = " + ".join(
        f"int(_second >= _knots[{i}])" for i in range(_STRIDE, _NUM_SEGMENTS, _STRIDE)
    )
    stride_offset = " + ".join(
        f"int(_second >= _knots[_segment + {i}])" for i in range(1, _STRIDE)
    )
    return (
        df.withColumn("_second", second)
        .withColumn(
            "_segment", expr(f"if(_second IS NULL, NULL, {_STRIDE} * ({stride_index}))")
        )
        .withColumn("_segment", expr(f"_segment + {stride_offset}"))
        .withColumn(output_col, expr(f"int(coalesce({slice_id}, {DEFAULT_SLICE_ID}))"))
        .drop("_second", "_segment")
    )

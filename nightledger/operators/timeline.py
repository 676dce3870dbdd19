"""As-of joins against SCD Type 2 histories whose rows may overlap arbitrarily.

A key's effective version at a given time is the highest-precedence row covering that time, or
none if that row is a tombstone. Overlaps are resolved once, by splitting the history into
disjoint periods. A fact row then matches at most one period and needs no deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    trim,
    when,
)

from nightledger.functions.times import moment, seconds_interval
from nightledger.functions.versions import TOMBSTONE_FLAG, is_tombstone, precedence
from nightledger.model import Dimension
from nightledger.operators.joins import lookup_join
from nightledger.operators.slices import (
    HOT_VERSIONS_THRESHOLD,
    SLICE_COLUMN,
    DEFAULT_SLICE_ID,
    TimeSlices,
)
from nightledger.session import materialize

_KEY = "_key"
_FROM = "_from"
_UNTIL = "_until"
_FLAG = "_flag"
_UNRESOLVED = "_unresolved"
_EPSILON_SECONDS = 1e-6


@dataclass(frozen=True)
class Timeline:
    """Disjoint half-open periods that cover the full time range for every key of a history.

    Each period holds the requested attributes, which are null when no version is effective.
    """

    periods: DataFrame
    slices: TimeSlices

    @classmethod
    def of(
        cls, history: DataFrame, dimension: Dimension, **attributes: str
    ) -> Timeline:
        """Build a timeline from a history. Keywords map output columns to source attributes."""
        spans = history.filter(col("effective_from") <= col("effective_to")).select(
            _lookup_key(dimension).alias(_KEY),
            col("effective_from").alias(_FROM),
            (col("effective_to") + seconds_interval(_EPSILON_SECONDS)).alias(_UNTIL),
            precedence(dimension).alias("row"),
        )
        spans = spans.filter(col(_KEY).isNotNull())
        bounds = spans.selectExpr(_KEY, f"explode(array({_FROM}, {_UNTIL})) AS bound")
        slices = TimeSlices.measure(bounds, _KEY, "bound", HOT_VERSIONS_THRESHOLD)
        spans = slices.spread(spans, _KEY, _FROM, _UNTIL)
        if slices.any_hot:
            # Deduplicate spans with equal bounds, including all that cover a whole slice, by precedence.
            spans = spans.groupBy(_KEY, SLICE_COLUMN, _FROM, _UNTIL).agg(
                F.max("row").alias("row")
            )

        row = col("row")
        is_active = row["deleted_flg"] != TOMBSTONE_FLAG
        values = [
            when(is_active, row[source]).alias(name)
            for name, source in attributes.items()
        ]
        periods = _resolve_overlapping_spans(spans).select(
            _KEY, SLICE_COLUMN, _FROM, _UNTIL, row["deleted_flg"].alias(_FLAG), *values
        )
        return cls(periods, slices)

    @classmethod
    def of_deletions(cls, history: DataFrame, dimension: Dimension) -> Timeline:
        """Build a timeline of only the keys that have a tombstone, for use with ``while_deleted``."""
        keyed = history.withColumn(_KEY, _lookup_key(dimension))
        tombstone_keys = keyed.filter(is_tombstone()).select(_KEY).distinct()
        return cls.of(lookup_join(keyed, tombstone_keys, _KEY, "left_semi"), dimension)

    def join(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        """Enrich each row with its key's attributes as of ``time_col``."""
        return self._match(df, key, time_col, col(_FLAG) != TOMBSTONE_FLAG, "left")

    def while_deleted(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        """Return the rows whose key resolves to a tombstone as of ``time_col``."""
        return self._match(df, key, time_col, col(_FLAG) == TOMBSTONE_FLAG, "left_semi")

    def _match(
        self, df: DataFrame, key: str, time_col: str, period_filter: Column, how: str
    ) -> DataFrame:
        periods = (
            self.periods.filter(period_filter).drop(_FLAG).withColumnRenamed(_KEY, key)
        )
        in_period = (col(_FROM) <= col(time_col)) & (col(time_col) < col(_UNTIL))
        matched = lookup_join(
            self.slices.assign(df, key, time_col),
            periods,
            [key, SLICE_COLUMN],
            how,
            in_period,
        )
        return matched.drop(SLICE_COLUMN, _FROM, _UNTIL)

    @property
    def _attributes(self) -> list[str]:
        return self.periods.drop(_KEY, SLICE_COLUMN, _FROM, _UNTIL, _FLAG).columns

    def _followed_by(self, join_key: str, target: Timeline) -> Timeline:
        """Join to ``target`` on ``join_key``, splitting periods where the referenced entity changes.

        A hot target key would fan out every referencing period across all its versions, so periods
        that reference one are flagged as unresolved instead.
        """
        non_hot_periods = target.periods.filter(col(SLICE_COLUMN) == DEFAULT_SLICE_ID)
        target_periods = non_hot_periods.drop(SLICE_COLUMN, _FLAG).withColumnsRenamed(
            {_KEY: join_key, _FROM: "_target_from", _UNTIL: "_target_until"}
        )
        overlap = (col("_target_from") < col(_UNTIL)) & (
            col(_FROM) < col("_target_until")
        )
        updates = {
            _FROM: greatest(_FROM, "_target_from"),
            _UNTIL: least(_UNTIL, "_target_until"),
        }
        if target.slices.any_hot:
            hot_keys = target.slices.hot_keys(join_key).withColumn(
                "_target_is_hot", lit(True)
            )
            target_periods = target_periods.unionByName(
                hot_keys, allowMissingColumns=True
            )
            overlap |= col("_target_is_hot")
            updates[_UNRESOLVED] = coalesce(_UNRESOLVED, "_target_is_hot")
        periods = lookup_join(
            self.periods, target_periods, join_key, "left", overlap
        ).withColumns(updates)
        periods = periods.drop("_target_from", "_target_until", "_target_is_hot")
        return replace(self, periods=periods)


@dataclass(frozen=True)
class TimelineChain:
    """Timelines linked by foreign keys, pre-joined into ``merged`` so facts are joined only once.

    Only rows that reference a hot key along the chain fall back to joining the ``later``
    timelines one by one. Each of those timelines is paired with its join key column.
    """

    key: str
    merged: Timeline
    later: tuple[tuple[str, Timeline], ...]

    @classmethod
    def of(cls, **timelines: Timeline) -> TimelineChain:
        """Chain timelines by join key; each key but the first is an attribute of an earlier timeline."""
        (key, first), *later = timelines.items()
        initial_periods = first.periods.withColumn(
            _UNRESOLVED, lit(None).cast("boolean")
        )
        merged = replace(first, periods=initial_periods)
        for join_key, target in later:
            merged = merged._followed_by(join_key, target)
        return cls(key, merged, tuple(later))

    def with_details(self, details: DataFrame, on: str) -> TimelineChain:
        """Add the columns of a table that is keyed by an attribute of the last timeline."""

        def join_details(timeline: Timeline) -> Timeline:
            return replace(timeline, periods=lookup_join(timeline.periods, details, on))

        *middle, (join_key, last) = self.later
        return TimelineChain(
            self.key,
            join_details(self.merged),
            (*middle, (join_key, join_details(last))),
        )

    def materialized(self, needed: Column | None = None) -> TimelineChain:
        """Materialize the merged timeline so that Spark knows its size before shuffling any facts.

        Periods that fail the ``needed`` predicate may be dropped; matching rows get null attributes.
        """
        periods = self.merged.periods.filter(col(_FLAG) != TOMBSTONE_FLAG)
        if needed is not None:
            periods = periods.filter(needed | col(_UNRESOLVED))
        return replace(self, merged=replace(self.merged, periods=materialize(periods)))

    def join(self, df: DataFrame, time_col: str) -> DataFrame:
        """Enrich each row with the attributes of all timelines as of ``time_col``."""
        joined = self.merged.join(df, self.key, time_col)
        unresolved = self._unresolved()
        if unresolved is None:
            return joined.drop(_UNRESOLVED)
        # Exploding the flag, unlike a filter, keeps the join type the same as in the first join. The
        # two then reuse one shuffle of the input if the unresolved periods cannot be broadcast.
        unresolved_flag = explode(array_compact(array(_UNRESOLVED)))
        fallback_df = unresolved.join(df, self.key, time_col).withColumn(
            _UNRESOLVED, unresolved_flag
        )
        for join_key, timeline in self.later:
            fallback_df = timeline.join(
                fallback_df.drop(*timeline._attributes), join_key, time_col
            )
        return (
            joined.filter(col(_UNRESOLVED).isNull())
            .unionByName(fallback_df)
            .drop(_UNRESOLVED)
        )

    def _unresolved(self) -> Timeline | None:
        if not any(timeline.slices.any_hot for _, timeline in self.later):
            return None
        periods = materialize(self.merged.periods.filter(_UNRESOLVED))
        return None if periods.isEmpty() else replace(self.merged, periods=periods)


def get_versions_as_of(
    history: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Return the key and attributes of every version effective at ``as_of``."""
    in_period = moment(as_of).between(col("effective_from"), col("effective_to"))
    return (
        history.filter(in_period)
        .groupBy(_lookup_key(dimension).alias(dimension.key))
        .agg(F.max(precedence(dimension)).alias("row"))
        .select(
            dimension.key,
            *(f"row.{name}" for name in (*dimension.attributes, "deleted_flg")),
        )
        .filter(~is_tombstone())
        .drop("deleted_flg")
    )


def _lookup_key(dimension: Dimension) -> Column:
    return trim(dimension.key) if dimension.key_is_padded else col(dimension.key)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Split spans into disjoint periods and select the highest-precedence row for each.

    Spans are collected per key and slice, so the arrays stay small even for hot keys.
    """
    by_precedence = sort_array(collect_list(struct("row", _FROM, _UNTIL)), asc=False)
    bounds = concat(array(moment(datetime.min)), f"spans.{_FROM}", f"spans.{_UNTIL}")
    start = col(_FROM)
    covering_spans = F.filter(
        "spans", lambda span: (span[_FROM] <= start) & (start < span[_UNTIL])
    )
    period = struct(
        coalesce(get("cuts", col("place") + 1), moment(datetime.max)).alias(_UNTIL),
        get(covering_spans, 0)["row"].alias("row"),
    )
    return (
        spans.groupBy(_KEY, SLICE_COLUMN)
        .agg(by_precedence.alias("spans"))
        .withColumn("cuts", sort_array(array_distinct(bounds)))
        .select("*", posexplode_outer("cuts").alias("place", _FROM))
        .select(_KEY, SLICE_COLUMN, _FROM, inline(array(period)))
    )

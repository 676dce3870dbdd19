"""Extract regex matches and their offsets as rows, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    when,
)

from nightledger.llm.expressions import let
from nightledger.llm.tables import document_key


class SearchPattern(NamedTuple):
    """A regex with an optional prefilter.

    ``hint`` is a much cheaper regex that must match every text that ``pattern`` matches. An
    ``auxiliary`` pattern is reported only for texts that also match a non-auxiliary pattern.
    """

    pattern: str
    hint: str | None = None
    auxiliary: bool = False


def find_matches(
    docs: DataFrame, searches: Mapping[str, SearchPattern], context: int = 0
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each kind of pattern in every text.

    Returns ``document``, ``kind``, ``match``, ``start`` and ``end`` (zero-based code point offsets,
    end exclusive), and up to ``context`` characters ``before`` and ``after``, truncated at the
    adjacent match of the same kind. Matches from duplicate rows are deduplicated. Patterns must not
    match the empty string.

    Spark does not report match offsets, so the text is split on the same pattern to get the gaps,
    and offsets come from a running sum of gap and match lengths. Only matches are shuffled.
    """
    hints = list(dict.fromkeys(search.hint for search in searches.values()))
    hint_flags = [col("text").rlike(hint) if hint else lit(True) for hint in hints]
    matches_by_kind, gaps = [], []
    for kind, (pattern, hint, _) in searches.items():
        matches = regexp_extract_all("text", lit(pattern), 0)
        prefiltered_matches = when(col("hinted")[hints.index(hint)], matches)
        matches_by_kind.append(
            struct(lit(kind).alias("kind"), prefiltered_matches.alias("match"))
        )
        gaps.append(when(col("kind") == kind, split("text", pattern)))
    segments = arrays_zip(
        "match", "gap", F.slice("gap", 2, size("gap")).alias("next_gap")
    )
    match_window = Window.partitionBy("document", "kind").orderBy("nth")
    return (
        docs.select("doc_id", "text", array(*hint_flags).alias("hinted"))
        .select(
            "doc_id",
            "text",
            inline(_null_if_only_auxiliary(array(*matches_by_kind), searches)),
        )
        .filter(size("match") > 0)
        .select(document_key(), "kind", "match", coalesce(*gaps).alias("gap"))
        .select("document", "kind", posexplode(segments).alias("nth", "piece"))
        .filter("piece.match IS NOT NULL")
        .select(
            "document",
            "kind",
            "nth",
            "piece.match",
            length("piece.gap").alias("skipped"),
            right("piece.gap", lit(context)).alias("before"),
            left("piece.next_gap", lit(context)).alias("after"),
        )
        .distinct()
        .withColumn("end", F.sum(col("skipped") + length("match")).over(match_window))
        .withColumn("start", col("end") - length("match"))
        .select("document", "kind", "match", "start", "end", "before", "after")
    )


def _null_if_only_auxiliary(
    matches_by_kind: Column, searches: Mapping[str, SearchPattern]
) -> Column:
    auxiliary_kinds = [kind for kind, search in searches.items() if search.auxiliary]
    if not auxiliary_kinds:
        return matches_by_kind

    def has_primary_match(entry: Column) -> Column:
        return ~entry["kind"].isin(auxiliary_kinds) & (size(entry["match"]) > 0)

    return let(
        matches_by_kind,
        lambda entries: when(exists(entries, has_primary_match), entries),
    )

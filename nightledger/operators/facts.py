"""Insert-only merges of dated files into a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from nightledger.model import TRANSACTION_VALUE_COLUMNS
from nightledger.operators.joins import lookup_join, union_all
from nightledger.session import materialize

_ID = "transaction_id"
# Limits the broadcast of id hashes to a few megabytes.
_SINGLY_MATCHED_IDS = 250_000
_SAMPLED_IDS = 1_000


def with_is_new(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add ``is_new``: whether merging the files oldest first would insert the row.

    A row is new if its key is in neither the table nor an older file. Duplicates within a key's
    first file are therefore all new, as are null keys. Handles any number of files in one pass.
    """
    new_keys = (
        union_all([incoming.select(key, "file_date"), existing.select(key)])
        .groupBy(key)
        .agg(
            expr("min(file_date) AS first_file"),
            expr("any(file_date IS NULL) AS is_stored"),
        )
        .filter("NOT is_stored")
    )
    return (
        lookup_join(incoming, new_keys, key)
        .withColumn("is_new", expr(f"{key} IS NULL OR file_date <=> first_file"))
        .drop("first_file", "is_stored")
    )


def new_blacklist_entries(entries: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the blacklist entries that an insert-only merge would add."""
    return (
        with_is_new(entries, blacklist, "passport_num").filter("is_new").drop("is_new")
    )


def flag_new_transactions(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``is_new`` to valid lines. All lines passed to this module should be staged first."""
    return with_is_new(lines, find_candidate_ids(facts, lines), _ID)


def new_transactions(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the valid lines that an insert-only merge would add."""
    return flag_new_transactions(lines, facts).filter("is_new").drop("is_new")


def deduplicate_new_transactions(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the earliest line and its ``file_date`` for each transaction id not in ``facts``."""
    return (
        lines.filter(col(_ID).isNotNull())
        .groupBy(_ID)
        .agg(
            F.min(struct("file_date", "line_no", *TRANSACTION_VALUE_COLUMNS)).alias(
                "first"
            )
        )
        .join(find_candidate_ids(facts, lines).distinct(), _ID, "left_anti")
        .select(
            _ID,
            *(f"first.{name}" for name in (*TRANSACTION_VALUE_COLUMNS, "file_date")),
        )
    )


def split_possible_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique transaction id and possible duplicates.

    Most ids are unique. Counting id hashes lets those rows skip a much costlier aggregation.
    """
    hashed = df.withColumn("_id_hash", xxhash64(_ID))
    dup_hashes = materialize(
        hashed.groupBy("_id_hash").count().filter("count > 1").drop("count")
    )
    unique, possible_dups = (
        lookup_join(hashed, dup_hashes, "_id_hash", how) for how in ("anti", "semi")
    )
    return unique.drop("_id_hash"), possible_dups.drop("_id_hash")


def find_candidate_ids(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find the existing ids that may match an incoming id, without shuffling the fact table.

    Ids mostly increase over time, so most of a batch falls in a narrow range and the scan skips
    nearly all row groups. Resent rows have much older ids and would widen that range to the whole
    table. The smallest incoming ids are therefore matched by hash, and the rest by range.
    """
    ids = incoming.select(_ID).dropna()
    id_col = col(_ID)
    num_ids, min_id, max_id = ids.agg(count("*"), F.min(_ID), F.max(_ID)).first()
    smallest_ids, cutoff = ids, max_id
    if num_ids > _SINGLY_MATCHED_IDS:
        smallest_ids = _smallest_ids(ids, min_id)
        cutoff = smallest_ids.agg(F.max(_ID)).first()[0]
    hashes = broadcast(smallest_ids.select(xxhash64(_ID).alias("id_hash")))
    # Ids above the cutoff are clamped to it, so they always match.
    probe = xxhash64(least(id_col, lit(cutoff)))
    in_range = facts.select(_ID).filter(id_col.between(min_id, max_id))
    return in_range.join(hashes, probe == col("id_hash"), "left_semi")


def _smallest_ids(ids: DataFrame, min_id: str) -> DataFrame:
    """Return all distinct ids up to a cutoff, at most ``_SINGLY_MATCHED_IDS`` of them.

    The cutoff is estimated from a sample, so the single task that merges each partition's smallest
    ids receives about as many rows as it keeps, regardless of batch size.
    """
    fraction = min(1.0, _SAMPLED_IDS / _SINGLY_MATCHED_IDS)
    sampled = ids.sample(fraction, seed=0).orderBy(_ID).limit(_SAMPLED_IDS)
    approx_cutoff = sampled.agg(F.max(_ID)).first()[0] or min_id
    candidates = ids.filter(col(_ID) <= approx_cutoff).distinct()
    return materialize(candidates.orderBy(_ID).limit(_SINGLY_MATCHED_IDS))

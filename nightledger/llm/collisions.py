"""Find rare duplicate keys in a large dataset with a single, skew-tolerant shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Equal-length columns: 64-bit keys, doc_ids, and any extra integer columns.
Keys = Sequence[np.ndarray]


def find_colliding_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[Keys]],
    *extra_cols: str,
) -> DataFrame:
    """Return the (key, doc_id, extra_cols...) rows from ``extract_keys`` that have a duplicate key.

    As in a partial aggregation, each batch sends one row per key to that key's partition, weighted
    by the key's count in the batch. The batch's remaining rows for the key are known duplicates
    and are salted by doc_id. This keeps a hot key, such as one in a third of all documents, from
    overloading one task, and avoids a second shuffle to find the documents containing each key.
    """
    names = ["key", "doc_id", *extra_cols, "weight"]
    types = ["long", "long", *["int"] * (len(extra_cols) + 1)]

    def emit_weighted_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.concatenate(chunks) for chunks in zip(*extract_keys(batch))]
            if columns:
                keys, doc_ids, *extras = columns
                _, first_indices, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                weights = np.zeros(len(keys), np.int32)
                weights[first_indices] = counts
                extras_int32 = [
                    column.astype(np.int32, copy=False) for column in extras
                ]
                yield pa.record_batch(
                    [keys.view(np.int64), doc_ids, *extras_int32, weights], names
                )

    salted_window = Window.partitionBy("key", when(col("weight") == 0, col("doc_id")))
    # Sort so that a task retried after executor loss partitions its rows deterministically.
    return (
        df.sortWithinPartitions(*df.columns)
        .mapInArrow(emit_weighted_keys, ", ".join(map(" ".join, zip(names, types))))
        .withColumn("holders", F.sum("weight").over(salted_window))
        .filter("holders != 1")
        .drop("weight", "holders")
    )

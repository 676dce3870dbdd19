"""Detect license notices with an exact set-containment join of text blocks and templates.

A token is a word bigram. A block matches a template if it contains at least the threshold fraction
of the template's tokens, so a notice is found even when rewrapped, commented out or slightly
edited. The join follows PPJoin (Xiao et al., 2008): tokens are ordered by corpus frequency, and a
block is verified against a template only if

- it contains one of the template's rarest tokens, as any match must (prefix filter),
- it has enough tokens to reach the required overlap (length filter), and
- enough of them follow the shared token (positional filter).

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks are
twice as long as the longest template and overlap by half, so every notice fits within one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrow_udf,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    forall,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from nightledger.llm import words
from nightledger.llm.tables import document_key, materialize_low_footprint
from nightledger.operators.joins import lookup_join


class LicenseTemplate(NamedTuple):
    label: str
    text: str


KEY_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)
# The names of public licenses, and the opening words of their standard notices.
TEMPLATES = (
    *KEY_PHRASES,
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_HIT = pa.struct({"place": pa.int64(), "token": pa.int64()})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return doc_id, ``n_words`` and sorted ``matches`` for each row of ``docs`` (doc_id, text).

    A match is a struct of ``block_start`` (zero-based word offset), ``template`` (index into
    ``templates``), ``label``, ``containment`` and ``places`` (the positions in the block's first
    half where an exact match of the template starts).

    Null and empty texts have no words, and texts are never truncated. Duplicate rows are preserved,
    a null id is treated like any other id, other columns are ignored, and empty input is supported.
    Templates that match equally well are all listed. Raises ValueError if a template has fewer than
    two words.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "there must be a template, and the threshold must lie in (0, 1]"
        )
    sequences = [_tokenize_template(template) for template in templates]
    scanned = materialize_low_footprint(
        _find_vocabulary_hits(docs, np.unique(np.concatenate(sequences)))
    )
    hits = scanned.select("document", inline("hits"))

    template_table = pa.table(
        {
            "template": range(len(templates)),
            "label": [template.label for template in templates],
            "sequence": [sequence.view(np.int64) for sequence in sequences],
            "needed": [
                math.ceil(round(threshold * len(set(sequence)), 6))
                for sequence in sequences
            ],
        }
    )
    template_tokens = docs.sparkSession.createDataFrame(template_table)
    template_tokens = template_tokens.withColumn(
        "token", explode(array_distinct("sequence"))
    )
    ranks = materialize_low_footprint(
        _rank_tokens_by_rarity(template_tokens.select("token").distinct(), hits)
    )
    ranked_templates = materialize_low_footprint(
        template_tokens.join(ranks, "token")
        .groupBy(*template_table.column_names)
        .agg(sort_array(collect_list("rank")).alias("wanted"))
    )
    stride = max(map(len, sequences)) + 1
    matches = (
        _containment_join(
            _group_hits_into_blocks(lookup_join(hits, ranks, "token", "inner"), stride),
            ranked_templates,
        )
        .withColumn("places", _exact_match_positions(stride))
        .groupBy("document")
        .agg(
            collect_list(
                struct("block_start", "template", "label", "containment", "places")
            )
        )
        .toDF("document", "matches")
    )
    return lookup_join(scanned.drop("hits"), matches, "document").selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(sort_array(matches), array()) AS matches",
    )


def _tokenize_template(template: LicenseTemplate) -> np.ndarray:
    hashes = words.word_hashes(
        words.split([template.text.encode()], words.ALPHANUMERIC)
    )
    if len(hashes) < 2:
        raise ValueError(f"a template needs two words or more: {template.text!r}")
    return words.rolling_hashes(hashes, 2)


def _find_vocabulary_hits(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each text's ``n_words`` and ``hits``: its tokens that are in the template vocabulary,
    with their positions. Other tokens cannot contribute to containment."""
    prefilter = words.build_hash_prefilter(vocabulary)

    @arrow_udf("n_words long, hits array<struct<place: long, token: long>>")
    def extract_hits(texts: pa.Array) -> pa.Array:
        chunk_results = []
        for chunk in words.split_in_chunks(texts, words.ALPHANUMERIC):
            tokens = words.rolling_hashes(words.word_hashes(chunk), 2)
            positions, _ = words.find_members(tokens, vocabulary, prefilter)
            positions = positions[~np.isin(positions + 1, chunk.bounds)]
            text_starts = chunk.bounds[
                np.searchsorted(chunk.bounds, positions, "right") - 1
            ]
            hits = pa.StructArray.from_arrays(
                [positions - text_starts, tokens[positions].view(np.int64)], type=_HIT
            )
            hits_per_text = pa.ListArray.from_arrays(
                np.searchsorted(positions, chunk.bounds), hits
            )
            columns = [np.diff(chunk.bounds), hits_per_text]
            chunk_results.append(
                pa.StructArray.from_arrays(columns, ["n_words", "hits"])
            )
        return pa.concat_arrays(chunk_results)

    scanned = docs.select(
        document_key(), extract_hits(col("text").cast("binary")).alias("found")
    )
    return scanned.select("document", "found.*")


def _rank_tokens_by_rarity(vocabulary: DataFrame, hits: DataFrame) -> DataFrame:
    """Rank template tokens by ascending corpus frequency. The single-partition window is safe
    because its size is bounded by the template vocabulary."""
    frequencies = vocabulary.join(hits.groupBy("token").count(), "token", "left")
    by_rarity = Window.partitionBy(lit(0)).orderBy(asc_nulls_first("count"), "token")
    return frequencies.select("token", row_number().over(by_rarity).alias("rank"))


def _group_hits_into_blocks(hits: DataFrame, stride: int) -> DataFrame:
    last_block_start = col("place") - col("place") % stride
    return (
        hits.withColumn(
            "block_start", explode(array(last_block_start - stride, last_block_start))
        )
        .filter("block_start >= 0")
        .groupBy("document", "block_start")
        .agg(
            sort_array(collect_set("rank")).alias("held"),
            collect_set(struct("place", "token")).alias("placed"),
        )
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the three filters and the threshold. A pair that
    shares several prefix tokens is deduplicated by keeping only the match on the first one.
    """
    prefix = expr("slice(wanted, 1, size(wanted) - needed + 1)")
    index = templates.select("*", posexplode(prefix).alias("wanted_before", "rank"))
    probes = blocks.select("*", posexplode("held").alias("held_before", "rank"))
    length_filter = expr("size(held) >= needed")
    positional_filter = expr("size(held) - held_before >= needed")
    return (
        lookup_join(probes, index, "rank", "inner", length_filter & positional_filter)
        .withColumn("shared", array_intersect("wanted", "held"))
        .filter("size(shared) >= needed AND array_min(shared) = rank")
        .withColumn("containment", size("shared") / size("wanted"))
    )


def _exact_match_positions(stride: int) -> Column:
    def starts_template(hit: Column) -> Column:
        expected = transform(
            "sequence",
            lambda token, offset: struct(
                (hit["place"] + offset).alias("place"), token.alias("token")
            ),
        )
        is_first_token = hit["token"] == col("sequence")[0]
        in_first_half = hit["place"] < col("block_start") + stride
        return (
            is_first_token
            & in_first_half
            & forall(expected, lambda e: array_contains("placed", e))
        )

    return sort_array(F.filter("placed", starts_template)["place"])

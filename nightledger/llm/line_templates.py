"""Remove boilerplate: lines whose template recurs across documents.

Lines are grouped with a fixed-depth parse tree, as in log parsing (He et al., 2017): first by token
count, then by each leading token. Tokens containing a digit, email addresses and URLs are masked as
variables up front. Within a leaf, a token's support is the number of lines that have it in the same
position. Each line keeps enough of its highest-support tokens to meet the similarity threshold,
including ties. The rest become ``<*>``.

This needs only counts, whereas a sequential parser compares each line with the existing groups.
Templates are therefore independent of row order, and a leaf can be any size.

Lines are split on line feeds and tokens on whitespace; blank lines are left unchanged. Texts and
lines are never truncated. A null text stays null. Duplicate rows count as one document and get the
same result, and null ids sort first. Empty input is supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nightledger.llm.expressions import let, split_words
from nightledger.llm.tables import (
    broadcast_if_small,
    document_key,
    alias_passthrough_columns,
    materialize_low_footprint,
    restore_columns_with_results,
)
from nightledger.operators.joins import lookup_join

WILDCARD_TOKEN = "<*>"

_LINE_KEY = ["leaf", "line_hash"]


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 10,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> DataFrame:
    """Find lines of ``docs`` (doc_id, text) whose template occurs in at least ``min_documents``
    documents.

    Lines with the same template agree on at least the ``similarity`` fraction of their tokens, and
    identical lines always share a template. Returns ``document`` (see ``document_key``), zero-based
    ``line_no``, ``template``, and the template's ``n_documents`` and ``first_document``. Other
    columns are ignored.
    """
    line = col("line")
    tokens = split_words(col("line"))

    def compute_leaf_key(line_tokens: Column) -> Column:
        path = transform(F.slice(line_tokens, 1, leading_tokens), _mask_variable_token)
        return when(size(line_tokens) > 0, xxhash64(size(line_tokens), path))

    key_columns = {"leaf": let(tokens, compute_leaf_key), "line_hash": xxhash64(line)}
    lines = materialize_low_footprint(
        _explode_lines(docs).withColumns(key_columns).drop("line")
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    lines = materialize_low_footprint(
        lookup_join(lines, frequent_leaves, "leaf", "left_semi").distinct()
    )

    example = F.min(struct("document", "line_no")).alias("example")
    distinct_lines = lines.groupBy(*_LINE_KEY).agg(count("*").alias("uses"), example)
    distinct_lines = materialize_low_footprint(
        distinct_lines.select(*_LINE_KEY, "uses", "example.*")
    )
    examples = broadcast_if_small(distinct_lines, distinct_lines.count())
    line_texts = (
        _explode_lines(docs)
        .join(examples, ["document", "line_no"])
        .select(*_LINE_KEY, "uses", "line")
    )
    templates = _mine_templates(
        materialize_low_footprint(line_texts.distinct()), similarity
    )

    parsed = materialize_low_footprint(
        lookup_join(lines, templates, _LINE_KEY, "inner").drop(*_LINE_KEY)
    )
    recurring = (
        parsed.select("template", "document")
        .distinct()
        .groupBy("template")
        .agg(count("*").alias("n_documents"), F.min("document").alias("first_document"))
        .filter(col("n_documents") >= min_documents)
    )
    return lookup_join(parsed, recurring, "template", "inner")


def drop_recurring_lines(
    docs: DataFrame, keep_first: bool = True, **options: float
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines(**options)``, keeping all rows and columns.

    With ``keep_first``, a template is kept in its first document, so a heavily duplicated text is
    not removed from the corpus entirely. Adds or replaces the ``n_dropped_lines`` column.
    """
    lines = find_recurring_lines(docs, **options)
    if keep_first:
        lines = lines.filter("document != first_document")
    lines = materialize_low_footprint(lines.select("document", "line_no"))
    lines_to_drop = lines.groupBy("document").agg(
        collect_list("line_no").alias("dropped")
    )

    def join_remaining_lines(doc_lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(doc_lines) - 1), "dropped")
        return array_join(
            transform(line_numbers, lambda line_no: doc_lines[line_no]), "\n"
        )

    cleaned_text = when(
        col("dropped").isNotNull(), let(split("text", "\n"), join_remaining_lines)
    )
    cleaned_docs = (
        alias_passthrough_columns(docs)
        .select("*", document_key())
        .join(broadcast_if_small(lines_to_drop, lines.count()), "document", "left")
        .withColumn("text", coalesce(cleaned_text, "text"))
        .withColumn(
            "n_dropped_lines", coalesce(array_size("dropped"), lit(0)).cast("long")
        )
    )
    return restore_columns_with_results(cleaned_docs, docs, "n_dropped_lines")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return docs.select(document_key(), "text").select("document", lines)


def _mask_variable_token(token: Column) -> Column:
    return when(token.rlike("[0-9@]|://"), WILDCARD_TOKEN).otherwise(token)


def _mine_templates(distinct_lines: DataFrame, similarity: float) -> DataFrame:
    """Derive the template of each distinct line. A line that would retain no words, such as a row
    of numbers, is its own template, so it counts as boilerplate only if it recurs verbatim.
    """
    words = posexplode(split_words(col("line"))).alias("place", "word")
    token_key = xxhash64("leaf", "place", _mask_variable_token(col("word")))
    tokens = distinct_lines.select(*_LINE_KEY, "uses", words).withColumn(
        "slot", token_key
    )
    # A token that no other distinct line has at that position has minimal support; skip its lookup.
    shared_tokens = (
        tokens.groupBy("slot")
        .agg(F.sum("uses").alias("support"), count("*").alias("wordings"))
        .filter("wordings > 1")
    )
    support_by_line = (
        lookup_join(tokens, materialize_low_footprint(shared_tokens), "slot", "inner")
        .groupBy(*_LINE_KEY)
        .agg(
            sort_array(collect_list(struct("support", "place")), asc=False).alias(
                "shared"
            )
        )
    )
    template = let(
        split_words(col("line")),
        lambda line_tokens: _generalise_line(line_tokens, similarity),
    )
    return distinct_lines.join(support_by_line, _LINE_KEY, "left").select(
        *_LINE_KEY, template.alias("template")
    )


def _generalise_line(tokens: Column, similarity: float) -> Column:
    """Build a line's template from its ``shared`` tokens, which are sorted by descending support."""

    def select_positions(min_support: Column) -> Column:
        positions = F.filter("shared", lambda token: token["support"] >= min_support)[
            "place"
        ]
        return when(min_support.isNull(), all_positions).otherwise(positions)

    def make_field(position: Column, token: Column) -> Column:
        return struct(position.alias("place"), token.alias("token"))

    min_tokens = greatest(ceil(F.round(size(tokens) * similarity, 6)), lit(1)).cast(
        "int"
    )
    all_positions = sequence(lit(0), size(tokens) - 1)
    constant_positions = let(get("shared.support", min_tokens - 1), select_positions)
    fields = concat(
        transform(
            constant_positions,
            lambda pos: make_field(pos, _mask_variable_token(tokens[pos])),
        ),
        transform(
            array_except(all_positions, constant_positions),
            lambda pos: make_field(pos, lit(WILDCARD_TOKEN)),
        ),
    )
    return let(
        array_join(sort_array(fields)["token"], " "),
        lambda template: when(template.rlike(r"\p{L}"), template).otherwise(
            array_join(tokens, " ")
        ),
    )

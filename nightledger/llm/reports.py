"""Report jobs for the corpus operators. Each takes ``(spark, folder)``, reads ``<table>.parquet``
from the folder, and reports on every input row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from nightledger.llm import quality
from nightledger.llm.credentials import CREDENTIAL_PARTS, find_credentials
from nightledger.llm.decontamination import mark_contamination
from nightledger.llm.expressions import text_or_empty
from nightledger.llm.jaccard_join import find_similar_groups
from nightledger.llm.licenses import KEY_PHRASES, scan_licenses
from nightledger.llm.line_templates import drop_recurring_lines
from nightledger.llm.mixing import SCHEDULE_COLUMNS, mix_sources
from nightledger.llm.passages import remove_repeated_passages
from nightledger.llm.personal_data import find_personal_data
from nightledger.llm.personal_kinds import KINDS
from nightledger.llm.tables import document_key, read_table
from nightledger.llm.url_rules import default_rules, classify_urls
from nightledger.operators.joins import lookup_join


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report secret assignments, access keys and long hex strings per document, plus lower-confidence
    credential parts linked to a complementary part. See ``_span_report`` for the output schema.
    """
    docs = read_table(spark, folder, "documents")
    return _span_report(docs, find_credentials(docs), CREDENTIAL_PARTS)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report valid email addresses, IP addresses, card numbers and phone numbers per document, plus
    other spans accepted by the span classifier. See ``_span_report`` for the output schema.
    """
    docs = read_table(spark, folder, "documents")
    return _span_report(docs, find_personal_data(docs), KINDS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ``quality.compute_text_metrics`` for each document, whether it is too short or too
    repetitive (``base_failed``), and whether it passes both the base and style rules (``kept``).
    """
    docs = read_table(spark, folder, "documents")
    metrics = inline(array(quality.compute_text_metrics(text_or_empty())))
    base_failed = expr(f"n_words < {quality.MIN_WORDS} OR 2 * n_repeat_words > n_words")
    passes_style_rules = quality.first_failed_rule(docs, quality.STYLE_RULES).isNull()
    return (
        docs.select("doc_id", "text", metrics)
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & passes_style_rules}
        )
        .drop("text")
    )


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the read schedule for temperature sampling, with the corpus size as the token budget."""
    mixed_df = mix_sources(read_table(spark, folder, "documents"))
    return mixed_df.select("doc_id", "source", *SCHEDULE_COLUMNS)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines whose template occurs in at least ten documents."""
    return drop_recurring_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the number of words covered by ``benchmark`` 13-grams, the number of
    matching benchmark items, and the SHA-256 of their comma-separated ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's connected component and near-duplicate count, using a Jaccard
    threshold of 0.85 on 4-word shingles."""
    groups_df = find_similar_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )
    return groups_df.select("document.doc_id", "n_shingles", "component_id", "n_links")


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that occur in an earlier one."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report license matches per document.

    Exact key phrase matches are summarized by their count (``n_base``), first and last start
    positions (``first_word``, ``last_word``) and ``base_labels``. ``labels`` covers all matching
    templates, and ``score`` is the highest containment, or 0 if nothing matches.
    """
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    exact_matches = F.filter(
        "matches",
        lambda match: (match["template"] < len(KEY_PHRASES))
        & (size(match["places"]) > 0),
    )
    positions = flatten(exact_matches["places"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's host, path, highest-priority match (a site ``rule``, otherwise a
    ``pattern``) and verdict. The verdict defaults to allow if nothing matches."""
    classified_df = classify_urls(
        read_table(spark, folder, "pages"), default_rules(spark)
    )
    return classified_df.selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'site', NULL, rule) AS pattern",
    )


def _span_report(docs: DataFrame, spans: DataFrame, kinds: Mapping) -> DataFrame:
    """Aggregate detected spans per document.

    Returns doc_id, ``n_<kind>`` (the count of high-confidence spans for each standalone kind),
    ``base_sha256`` (the hash of the high-confidence span list) and ``spans`` (all spans). Spans are
    formatted as kind:start:end and sorted by start, then by the order of ``kinds``.
    """
    kind_rank = array_position(lit(list(kinds)), col("kind")).alias("rank")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_rank, "end", "kind", "sure"))
    )
    doc_spans_df = spans.groupBy("document").agg(sorted_spans.alias("found"))
    confident_spans = F.filter("found", lambda span: span["sure"])

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_confident_spans(kind: str) -> Column:
        n_spans = array_size(
            F.filter(confident_spans, lambda span: span["kind"] == kind)
        )
        return coalesce(n_spans, lit(0)).cast("long").alias(f"n_{kind}")

    return lookup_join(docs.select(document_key()), doc_spans_df, "document").select(
        "document.doc_id",
        *(
            count_confident_spans(kind)
            for kind, rules in kinds.items()
            if rules.stands_alone
        ),
        sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )

"""Document quality filters, run as a cascade that short-circuits on the first failed rule.

Each rule's cost and selectivity are profiled on a sample. Rules are then ordered by rejections per
second, so expensive rules run on few low-quality documents. The order affects runtime and which
rule is reported for a rejection, but never whether a document is kept.
"""

from __future__ import annotations

import re
import string
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    ltrim,
    octet_length,
    rtrim,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nightledger.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    count_words,
    let,
    split_words,
    text_or_empty,
)

# A predicate on a non-null text column that is true for rejected documents.
Rule = Callable[[Column], Column]

SYMBOLS = r"#*$%&|<>"
MIN_WORDS = 50
SAMPLE_ROWS = 2_000


class CascadeStep(NamedTuple):
    """One step of a cascade: the rule, its runtime on the sample, and the fraction of the sample
    it rejects, excluding documents already rejected by earlier rules."""

    rule: str
    seconds: float
    rejected_share: float


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is encoded as one integer: its hash, rounded down to a multiple of the word count,
    plus its position. Sorting makes equal trigrams adjacent, and their words are then compared.
    """
    n_words = size(words)

    def encode_trigram(pos: Column) -> Column:
        trigram_hash = shiftrightunsigned(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]), 2
        )
        return call_function("div", trigram_hash, n_words) * n_words + pos

    def count_covered_words(trigram_keys: Column) -> Column:
        def start_position(i: Column) -> Column:
            return (trigram_keys[i] % n_words).cast("int")

        def word_positions(i: Column) -> Column:
            return sequence(start_position(i), start_position(i) + 2)

        def matches_previous(i: Column) -> Column:
            current, previous = (
                F.slice(words, start_position(j) + 1, 3) for j in (i, i - 1)
            )
            return (trigram_keys[i] - trigram_keys[i - 1] < n_words) & (
                current == previous
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(trigram_keys) - 1), matches_previous
        )
        positions = transform(
            duplicate_indices,
            lambda i: concat(word_positions(i - 1), word_positions(i)),
        )
        return size(array_distinct(flatten(positions)))

    trigram_keys = sort_array(transform(sequence(lit(0), n_words - 3), encode_trigram))
    return (
        when(n_words > 3, let(trigram_keys, count_covered_words))
        .otherwise(0)
        .cast("long")
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    n_dup_lines = let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )
    return let(
        split_words(text),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            _total_length(words).alias("word_chars"),
            count_characters(text, SYMBOLS).alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings)).cast("long")


def _has_mostly_repeated_words(text: Column) -> Column:
    return let(
        split_words(text), lambda words: 2 * count_repeated_words(words) > size(words)
    )


def _has_many_repeated_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: _total_length(array_distinct(lines)) < 0.7 * _total_length(lines),
    )


def _has_abnormal_word_length(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: ~try_divide(_total_length(words), size(words)).between(2, 15),
    )


def _character_ratio_rule(char_class: str, max_ratio: float) -> Rule:
    return lambda text: count_characters(text, char_class) > max_ratio * length(text)


def _line_ratio_rule(predicate: Rule, max_ratio: float) -> Rule:
    def exceeds_ratio(lines: Column) -> Column:
        return size(F.filter(lines, predicate)) > max_ratio * size(lines)

    return lambda text: let(_non_blank_lines(text), exceeds_ratio)


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


BASE_RULES: dict[str, Rule] = {
    "few_words": lambda text: count_words(text) < MIN_WORDS,
    "repeated_words": _has_mostly_repeated_words,
}
STYLE_RULES: dict[str, Rule] = {
    "symbols": _character_ratio_rule(SYMBOLS, 0.04),
    "capitals": _character_ratio_rule(r"\p{Lu}", 0.4),
    "digits_and_punctuation": _character_ratio_rule(
        re.escape(string.digits + string.punctuation), 0.3
    ),
    "word_length": _has_abnormal_word_length,
    "repeated_lines": _has_many_repeated_lines,
    "bullet_lines": _line_ratio_rule(_is_bullet, 0.9),
    "cut_off_lines": _line_ratio_rule(_ends_with_ellipsis, 0.3),
}
RULES = BASE_RULES | STYLE_RULES


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` random documents and return their execution order."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts_df = docs.sample(fraction, seed=0).select(text_or_empty().alias("text"))
    sample_df = texts_df.repartition(
        max(1, min(parallelism, sample_rows // 500))
    ).persist()
    try:
        predicates = {name: rule(col("text")) for name, rule in rules.items()}
        failed_rules = array(
            *(when(predicate, name) for name, predicate in predicates.items())
        )
        failure_counts = sample_df.groupBy(failed_rules).count().collect()
        baseline_seconds = _time_rule(sample_df, octet_length("text") > 0)
        runtimes = {
            name: max(
                _time_rule(sample_df, predicate) - baseline_seconds,
                baseline_seconds / 10,
            )
            for name, predicate in predicates.items()
        }
    finally:
        sample_df.unpersist()
    return order_rules(
        runtimes, {frozenset(names) - {None}: n for names, n in failure_counts}
    )


def order_rules(
    runtimes: Mapping[str, float], failure_counts: Mapping[frozenset, int]
) -> list[CascadeStep]:
    """Greedily order the rules by how many of the remaining documents they reject per second.

    ``failure_counts`` counts the sampled documents by their set of failed rules, so a rule is not
    credited for documents an earlier rule rejects. Ties are broken by lower runtime, then by name.
    """
    total, remaining, pending = (
        max(sum(failure_counts.values()), 1),
        dict(failure_counts),
        set(runtimes),
    )
    steps = []
    while pending:
        rejections = {
            name: sum(n for failed, n in remaining.items() if name in failed)
            for name in pending
        }
        _, _, best_rule = min(
            (-rejections[name] / runtimes[name], runtimes[name], name)
            for name in pending
        )
        steps.append(
            CascadeStep(best_rule, runtimes[best_rule], rejections[best_rule] / total)
        )
        remaining = {
            failed: n for failed, n in remaining.items() if best_rule not in failed
        }
        pending.remove(best_rule)
    return steps


def first_failed_rule(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> Column:
    """Plan a cascade for ``docs`` and return the name of the first rule that ``text`` fails, or null.

    Each row is evaluated independently on its full text without a shuffle, so duplicate rows, null
    ids and extra columns have no effect. Null text is treated as empty, and a rule that returns
    null counts as passed. On an empty table the rules are ordered by cost alone.
    """
    steps = plan_cascade(docs, rules, sample_rows)
    checks = (when(rules[step.rule](text_or_empty()), step.rule) for step in steps)
    return coalesce(*checks, lit(None).cast("string"))


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. See ``first_failed_rule``."""
    return docs.filter(first_failed_rule(docs, rules, sample_rows).isNull())


def _time_rule(sample_df: DataFrame, predicate: Column) -> float:
    writer = (
        sample_df.select(predicate.alias("verdict"))
        .write.format("noop")
        .mode("overwrite")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time

"""Reference implementations of ``reports`` in plain DuckDB SQL, without hashing, signatures or indexes.

The queries use brute-force all-pairs comparison, so they are only suitable for small corpora.
"""

import re
import string

from nightledger.llm.url_rules import PATTERN_RULES, SITE_RULES

_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ascii_lower(text: str) -> str:
    uppercase = string.ascii_uppercase
    return f"translate(coalesce({text}, ''), '{uppercase}', '{uppercase.lower()}')"


def _word_ngrams(size: int | str) -> str:
    """Return a SQL expression listing the n-grams of length ``size`` in ``words``, in order."""
    ngram_sql = f"list_aggregate([words[place + nth] FOR nth IN range({size})], 'string_agg', ' ')"
    return f"[{ngram_sql} FOR place IN range(1, len(words) - {size} + 2)]"


def _count_characters(char_class: str) -> str:
    return f"len(regexp_extract_all(text, '[{char_class}]'))"


def _total_length(strings: str) -> str:
    return f"coalesce(list_sum([length(one) FOR one IN {strings}]), 0)::BIGINT"


def _pattern_regex(rule: str) -> str:
    return re.escape(rule).replace(r"\*", ".*").replace(r"\^", "([^a-z0-9_.%-]|$)")


QUALITY_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, text,
        regexp_extract_all(text, {_NON_WHITESPACE_PATTERN}) AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
repeated AS (
    SELECT row_id, place
    FROM (SELECT row_id, unnest({_word_ngrams(3)}) AS phrase, unnest(range(len(words) - 2)) AS place
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, {_total_length("words")} AS word_chars,
    {_count_characters("#*$%&|<>")} AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed
        OR n_symbols > 4e-2 * length(text)
        OR {_count_characters(r"\p{Lu}")} > 4e-1 * length(text)
        OR {_count_characters("0-9[:punct:]")} > 3e-1 * length(text)
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR {_total_length("list_distinct(lines)")} < 7e-1 * {_total_length("lines")}
        OR len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) > 9e-1 * len(lines)
        OR len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \r]*$')])
            > 3e-1 * len(lines)) AS kept
FROM docs LEFT JOIN covered USING (row_id)
"""

CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_PATTERN}) AS words
    FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_PATTERN}) AS words,
        least(len(words), 13) AS size
    FROM benchmark WHERE size > 0),
windows AS (SELECT DISTINCT item_id, unnest({_word_ngrams("size")}) AS phrase FROM items),
runs AS (
    SELECT row_id, size, unnest({_word_ngrams("size")}) AS phrase,
        unnest(range(len(words) - size + 1)) AS place
    FROM docs, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT row_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(place, place + size)) AS word_no
        FROM runs JOIN windows USING (phrase))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        list_distinct({_word_ngrams("least(greatest(len(words), 1), 4)")}) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, {_NON_WHITESPACE_PATTERN}) AS words
        FROM documents)),
held AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE doc_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.row_id, a.doc_id, b.doc_id AS other_id
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.row_id != b.row_id
    GROUP BY a.row_id, a.doc_id, a.size, b.row_id, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, len(shingles) AS n_shingles,
    least(doc_id, (SELECT min(other_id) FROM reached WHERE doc_id = sets.doc_id)) AS component_id,
    (SELECT count(*) FROM links WHERE row_id = sets.row_id) AS n_links
FROM sets
"""

_SITE_RULE_VALUES = ", ".join(
    f"('{rule}', '{verdict}')" for rule, verdict in SITE_RULES.items()
)
_PATTERN_RULE_VALUES = ", ".join(
    f"('{rule}', '{verdict}', '{_pattern_regex(rule)}')"
    for rule, verdict in PATTERN_RULES.items()
)

URL_VERDICTS_SQL = f"""
WITH addresses AS (
    SELECT page_id, unnest(regexp_extract(
        coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['raw_host', 'path', 'query']))
    FROM pages),
judged AS (
    SELECT page_id, host, path,
        (SELECT max({{size: length(rule), verdict: verdict, rule: rule}})
        FROM (VALUES {_SITE_RULE_VALUES}) sites(rule, verdict)
        WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
            AND starts_with(path, regexp_extract(rule, '/.*'))) AS by_site,
        (SELECT max({{size: length(rule), verdict: verdict, rule: rule}})
        FROM (VALUES {_PATTERN_RULE_VALUES}) patterns(rule, verdict, regex)
        WHERE regexp_matches({_ascii_lower("host || path || query")}, regex, 's')) AS by_pattern
    FROM (SELECT *, {_ascii_lower("raw_host")} AS host FROM addresses))
SELECT page_id, host, path, by_site.rule AS rule,
    coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict,
    if(by_site IS NULL, by_pattern.rule, NULL) AS pattern
FROM judged
"""

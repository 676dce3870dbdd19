"""Detect leaked credentials by linking their parts.

A usable credential has several parts: an identifier, a secret and an endpoint. Some parts are
high-confidence matches on their own. Others, such as a user name, a host or a random-looking
string, are common in harmless text and are reported only alongside a complementary part.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    floor,
    length,
    regexp_extract,
    sequence,
    when,
)

from nightledger.llm.matches import SearchPattern, find_matches
from nightledger.session import materialize


class CredentialPart(NamedTuple):
    role: str
    search: SearchPattern
    stands_alone: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SERVICE_SCHEMES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?|s3"
)
_MIN_CONFIDENT_VALUE_LENGTH = 6


def _assignment_pattern(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> SearchPattern:
    return SearchPattern(
        f"(?i)({key_pattern}){_ASSIGNMENT_PATTERN}({value_pattern})", hint="[:=]"
    )


# 32 or more base64 characters, including lowercase, uppercase and a digit, and not part of a path.
_OPAQUE_TOKEN = SearchPattern(
    r"(?<![A-Za-z0-9+/_.%-])(?=[A-Za-z0-9+/]{32})(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])"
    r"(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]++={0,2}",
    hint="[0-9]",
)
_ENDPOINT = SearchPattern(
    rf"(?i)(?<![a-z])(?:(?:{_SERVICE_SCHEMES})://|https?://(?=api[.-]|[^\s/@]++@)"
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]++://)?)"
    r"(?:[^\s/@]{1,256}+@)?[a-z0-9.-]*[a-z0-9](?::[0-9]+)?",
    hint="[:=]",
)
_ACCOUNT_NAMES = "(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|key|app)_?id)"

CREDENTIAL_PARTS = {
    "assign": CredentialPart(
        "secret",
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        stands_alone=True,
    ),
    "access": CredentialPart(
        "identifier", SearchPattern("AKIA[A-Z0-9]{16,}"), stands_alone=True
    ),
    "hex": CredentialPart(
        "secret", SearchPattern("[0123456789abcdef]{24,}"), stands_alone=True
    ),
    "passcode": CredentialPart(
        "secret", _assignment_pattern("(?<![a-z])(?:pwd|pass(?:phrase)?|pin|key)")
    ),
    "opaque": CredentialPart("secret", _OPAQUE_TOKEN),
    "userinfo": CredentialPart(
        "secret", SearchPattern(r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hint="[:=]")
    ),
    "account": CredentialPart(
        "identifier", _assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9@_.-]+")
    ),
    "endpoint": CredentialPart("endpoint", _ENDPOINT),
}

# A scope ends at an empty line or before the [header] of a configuration section.
_SCOPE_BREAK = SearchPattern(
    r"\n[\x20\t\r]*+(?=\n|\[[^\[\]\n]++\][\x20\t\r]*+\n)", auxiliary=True
)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per credential part detected in ``docs`` (doc_id, text).

    A secret and an identifier or endpoint are complements if they share a scope, regardless of
    distance. Returns ``document`` (see ``document_key``), ``kind``, ``role``, ``start``, ``end``
    (code points, end exclusive), ``sure`` (a high-confidence match on its own) and ``linked_to``,
    the sorted start offsets of the closest complements: all those within ``reach`` characters, or
    else the nearest on either side. ``reach`` does not affect which parts are reported.
    Low-confidence parts are reported only with a complement. Secret values are never returned.

    Null texts, empty texts and empty input produce no rows, and long texts are scanned in full.
    Duplicate rows are reported once, a null id is treated like any other id, and other columns are
    ignored. Parts of different kinds may overlap or share a start offset; all are reported.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = materialize(
        _find_scoped_parts(docs).withColumn("nearest", _nearest_complements())
    )
    left = parts.withColumn(
        "bin", _interval_bins(col("start") - reach, col("end") + reach, reach)
    )
    right = parts.withColumn("bin", _interval_bins(col("start"), col("end"), reach))
    join_condition = expr(
        f"""own.document = other.document AND own.scope = other.scope AND own.bin = other.bin
        AND (own.role = 'secret') != (other.role = 'secret')
        AND other.start <= own.end + {reach} AND own.start <= other.end + {reach}"""
    )
    return (
        left.alias("own")
        .join(right.alias("other"), join_condition, "left")
        .groupBy(
            "own.document", "own.kind", "own.role", "own.start", "own.end", "own.sure"
        )
        .agg(
            collect_set("other.start").alias("close"),
            first("own.nearest").alias("nearest"),
        )
        .withColumn(
            "linked_to", expr("sort_array(if(size(close) > 0, close, nearest))")
        )
        .drop("close", "nearest")
        .filter("sure OR size(linked_to) > 0")
    )


def _find_scoped_parts(docs: DataFrame) -> DataFrame:
    patterns = {kind: part.search for kind, part in CREDENTIAL_PARTS.items()} | {
        "break": _SCOPE_BREAK
    }
    kind = col("kind")
    role = coalesce(
        *(when(kind == name, part.role) for name, part in CREDENTIAL_PARTS.items())
    )
    value = regexp_extract("match", CREDENTIAL_PARTS["assign"].search.pattern, 2)
    is_confident = when(
        kind == "assign", length(value) >= _MIN_CONFIDENT_VALUE_LENGTH
    ).otherwise(
        kind.isin(
            [name for name, part in CREDENTIAL_PARTS.items() if part.stands_alone]
        )
    )
    scope = count_if(kind == "break").over(
        Window.partitionBy("document").orderBy("start")
    )
    return (
        find_matches(docs, patterns)
        .select(
            "document",
            "kind",
            role.alias("role"),
            "start",
            "end",
            is_confident.alias("sure"),
        )
        .withColumn("scope", scope)
        .filter(kind != "break")
    )


def _nearest_complements() -> Column:
    """Return the start offsets of a part's nearest preceding and following complements within its
    scope. Uses a running max and min to avoid a self-join."""
    scope_window = Window.partitionBy("document", "scope")
    start = col("start")
    is_secret = col("role") == "secret"

    def find_nearest_starts(condition: Column) -> Column:
        previous_start = F.max(when(condition, start)).over(scope_window.orderBy(start))
        next_start = F.min(when(condition, start)).over(
            scope_window.orderBy(start.desc())
        )
        return array(previous_start, next_start)

    nearest_starts = when(is_secret, find_nearest_starts(~is_secret)).otherwise(
        find_nearest_starts(is_secret)
    )
    return array_distinct(array_compact(nearest_starts))


def _interval_bins(start: Column, end: Column, bin_size: int) -> Column:
    """Explode an interval into the fixed-size bins it overlaps. This turns the range join into an
    equi-join that compares each part only with nearby parts, however many the document has.
    """
    return explode(sequence(floor(start / bin_size), floor(end / bin_size)))

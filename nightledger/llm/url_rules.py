"""URL filtering with allowlists and blocklists of any size.

Each rule is indexed by one complete token that every matching URL must contain, choosing the token
that is rarest in the input URLs. URLs are joined to candidate rules by token, and only those rules'
regexes are evaluated. Tokens without rules are dropped before any shuffle. To handle skew, URLs
with a frequent token are salted into buckets, and the token's rules are replicated to each bucket.

A rule table has the columns ``kind``, ``rule`` and ``verdict`` (allow or block):

- a ``site`` rule such as ``example.com/de/`` matches that host and its subdomains, if the URL's path
  starts with the rule's path;
- a ``pattern`` rule such as ``/ads/*.gif^`` matches case-insensitively anywhere in the host, path and
  query; ``*`` matches any text, and ``^`` matches a separator or the end of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    format_string,
    isnull,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from nightledger.llm.expressions import ascii_lower
from nightledger.llm.tables import literal_table
from nightledger.operators.joins import lookup_join, repeat_rows, union_all
from nightledger.session import materialize

RULE_SCHEMA = "kind: string, rule: string, verdict: string"

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# URL patterns for pages with no original prose: forms, listings, ads, spam and downloads.
PATTERN_RULES = {
    "/login^": "block",
    "/signup^": "block",
    "/cart^": "block",
    "/checkout^": "block",
    "/wp-admin/": "block",
    "/search?": "block",
    "/tag/*/page/": "block",
    "^sessionid=": "block",
    "^replytocom=": "block",
    "^page=*&ref=": "block",
    "/ads/": "block",
    "/casino^": "block",
    ".xxx^": "block",
    ".exe^": "block",
    ".zip^": "block",
    "/docs/*/login^": "allow",
}

# Added to every URL's tokens, and used to index rules that have no complete literal token.
_CATCH_ALL_TOKEN = ""
URLS_PER_SHARE = 1_000_000
# Tokens are hashed into this many slots to bound the broadcast size regardless of the rule count.
_SLOTS = 1 << 20


def default_rules(spark: SparkSession) -> DataFrame:
    rows = [("site", *rule) for rule in SITE_RULES.items()]
    rows += [("pattern", *rule) for rule in PATTERN_RULES.items()]
    return literal_table(spark, rows, RULE_SCHEMA)


def classify_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow"
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url). Returns page_id, url, host, path, the ``kind``
    and ``rule`` of the highest-priority match (null if there is none) and the ``verdict``.

    Site rules take precedence over patterns, then longer rules over shorter ones, then block over
    allow. The host follows the first ``://`` and is lowercased. A URL that is null or has no
    ``://`` has an empty host and path. URLs are matched without truncation, duplicate rows are
    preserved, and null ids are treated like any other id. Extra columns are ignored, as are rules
    that are empty or have a null field. Either table may be empty.
    """
    kind = col("kind")
    rule = col("rule")
    verdict = col("verdict")
    priority = ((kind == "site").alias("site"), length(rule).alias("size"))
    rule_match = struct(*priority, verdict, rule, kind).alias("fit")
    candidates_df = join_candidate_rules(pages, materialize(index_rules(pages, rules)))
    matched_df = candidates_df.filter(regexp_like("address", "regex")).select(
        "page_id", "url", rule_match
    )
    best_matches_df = (
        union_all([pages.select("page_id", "url"), matched_df])
        .groupBy("page_id", "url")
        .agg(F.max("fit").alias("best"), count_if(isnull("fit")).alias("copies"))
    )
    return repeat_rows(best_matches_df, "copies").select(
        "page_id",
        "url",
        _host().alias("host"),
        _url_part(2).alias("path"),
        "best.kind",
        "best.rule",
        coalesce("best.verdict", lit(otherwise)).alias("verdict"),
    )


def index_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, its rarest ``token`` and that token's URL count (``urls``).

    A rule with a token that appears in no URL cannot match and is pruned, so even a list of millions
    of rules is reduced to those relevant to these pages.
    """
    rule_cols = ["kind", "rule", "verdict"]
    valid_df = rules.select(*rule_cols).dropna().filter("rule != ''")
    rule_tokens_df = valid_df.withColumn(
        "token", explode_outer(_complete_rule_tokens())
    ).fillna(_CATCH_ALL_TOKEN)
    token_counts_df = _url_tokens(pages).groupBy("token").agg(count("*").alias("urls"))
    token_sort_key = struct("urls", (-length("token")).alias("brevity"), "token")
    return (
        lookup_join(rule_tokens_df, token_counts_df, "token")
        .fillna({"urls": 0})
        .groupBy(*rule_cols)
        .agg(F.min(token_sort_key).alias("rarest"))
        .select(*rule_cols, "rarest.token", "rarest.urls", _rule_regex().alias("regex"))
        .filter("urls > 0")
    )


def join_candidate_rules(pages: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each URL to the rules indexed by any of its tokens. The join key is ``token`` plus a salt
    (``share``), and each salt bucket holds at most about ``URLS_PER_SHARE`` distinct URLs.
    """
    slot = pmod(xxhash64("token"), _SLOTS).alias("slot")
    salt_counts_df = rule_index.groupBy(slot).agg(
        ceil(F.max("urls") / URLS_PER_SHARE).alias("shares")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", slot).join(broadcast(salt_counts_df), "slot")
        return joined_df.select(*df.columns, salt.alias("share"))

    salted_urls_df = add_salt(
        _url_tokens(pages), pmod(xxhash64("page_id", "url"), "shares")
    )
    replicated_rules_df = materialize(
        add_salt(rule_index, explode(expr("sequence(0, shares - 1)")))
    )
    return lookup_join(salted_urls_df, replicated_rules_df, ["token", "share"], "inner")


def _url_part(group: int) -> Column:
    url = coalesce("url", lit(""))
    return regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)


def _host() -> Column:
    return ascii_lower(_url_part(1))


def _url_tokens(pages: DataFrame) -> DataFrame:
    address = concat(_host(), _url_part(2), _url_part(3))
    tokens = split(ascii_lower(col("address")), "[^a-z0-9]+")
    return pages.select("page_id", "url", address.alias("address")).withColumn(
        "token", explode(array_union(tokens, array(lit(_CATCH_ALL_TOKEN))))
    )


def _complete_rule_tokens() -> Column:
    """Extract a rule's alphanumeric tokens that are delimited on both sides in any matching URL."""
    rule = ascii_lower(col("rule"))
    delimited_site = concat(lit("."), rule, when(rule.contains("/"), "").otherwise("/"))
    normalized_rule = when(col("kind") == "site", delimited_site).otherwise(rule)
    return regexp_extract_all(
        normalized_rule, lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )


def _rule_regex() -> Column:
    def escape_regex(text: Column) -> Column:
        return regexp_replace(text, r"\p{Punct}", r"\\$0")

    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    site_regex = format_string(
        r"\A(?:[^/?]*\.)?%s(?![^/?])%s",
        escape_regex(ascii_lower(host)),
        escape_regex(path),
    )
    # Atomic groups commit each segment between wildcards to its first match, preventing backtracking.
    segments = replace(escape_regex(col("rule")), lit(r"\*"), lit(")(?>.*?"))
    segments = replace(segments, lit(r"\^"), lit(r"(?:[^a-z0-9_.%-]|\z)"))
    pattern_regex = format_string(r"(?is)\A(?>.*?%s)", segments)
    return when(col("kind") == "site", site_regex).otherwise(pattern_regex)

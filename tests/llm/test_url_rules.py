from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.llm import url_rules
from nightledger.llm.reports import url_report
from nightledger.llm.tables import literal_table
from nightledger.llm.url_rules import (
    PATTERN_RULES,
    RULE_SCHEMA,
    SITE_RULES,
    default_rules,
    join_candidate_rules,
    index_rules,
    classify_urls,
)
from tests.llm.corpora import lower, read_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "token": pa.string()}
)


def write_pages(data_dir, rows) -> str:
    pages = [
        {"page_id": page_id, "url": url, "token": "clash"} for page_id, url in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(pages, PAGES_SCHEMA), data_dir / "pages.parquet"
    )
    return str(data_dir)


def reference_rule_match(page_id: int | None, url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = (lower(parts[1]), parts[2], parts[3]) if parts else ("", "", "")
    for rule in sorted(SITE_RULES, key=len, reverse=True):
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            return page_id, host, path, rule, SITE_RULES[rule], None
    matches = []
    for rule, verdict in PATTERN_RULES.items():
        regex = (
            re.escape(rule).replace(r"\*", ".*").replace(r"\^", r"(?:[^a-z0-9_.%-]|\Z)")
        )
        if re.search(regex, lower(host + path + query), re.S):
            matches.append((len(rule), verdict, rule))
    return page_id, host, path, None, *max(matches, default=(0, "allow", None))[1:]


def test_indexed_lookup_matches_brute_force_reference(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    hosts = [
        *"EXAMPLE.net a.example.com notexample.net net org x.org:80 é.xxx".split(),
        "",
    ]
    suffixes = "/ /en /EN /de /fr /Login s ?page=2 &ref= # /docs .exe".split()
    url_parts = (
        [rng.choice(hosts), *rng.choices(suffixes, k=n % 6)] for n in range(2000)
    )
    urls = ["http://" + "".join(parts) for parts in url_parts]
    urls += [None, "", "example.net/en/", "a://b://net/"]
    urls += ["http://a.com/" + "tag/" * 20_000 + "cart"]
    rows = [*enumerate(urls), *[(None, "http://net/")] * 2, (1, "http://org/fr/")]
    rows += read_rows(sample_dir, "pages", "page_id", "url")
    report = url_report(spark, write_pages(tmp_path, rows)).collect()
    assert Counter(map(tuple, report)) == Counter(
        reference_rule_match(*row) for row in rows
    )


def test_indexes_rules_by_rarest_complete_token(spark, tmp_path):
    urls = [
        *(f"http://a.com/shop/{suffix}" for suffix in ("1", "2", "ad/")),
        "http://b.org/bet",
    ]
    pages = spark.read.parquet(
        f"{write_pages(tmp_path, enumerate(urls))}/pages.parquet"
    )
    pattern_rules = [
        ("pattern", rule, "block") for rule in ("/shop/ad/", "be*t", "", None)
    ]
    rules = literal_table(
        spark, [*pattern_rules, ("site", "B.com", "allow")], RULE_SCHEMA
    )
    token_by_rule = dict(
        index_rules(pages, rules).select("rule", "token").dropna().collect()
    )
    assert token_by_rule == {"/shop/ad/": "ad", "be*t": "", "B.com": "b"}
    verdicts = classify_urls(pages, rules).orderBy("page_id").collect()
    assert [row.verdict for row in verdicts] == ["allow", "allow", "block", "block"]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_salts_skewed_tokens_and_prunes_unused_rules(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "URLS_PER_SHARE", 100)
    hosts = ("a.net", "b.com", "example.net/en")
    rows = [(n, f"http://{hosts[n % 3]}/{n}") for n in range(3000)]
    data_dir = write_pages(tmp_path, rows)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = index_rules(pages, default_rules(spark))
    assert dict(index.select("rule", "urls").collect()) == {
        "net/": 2000,
        "example.net/en/": 1000,
    }

    join_key_counts = Counter(
        (row.token, row.share) for row in join_candidate_rules(pages, index).collect()
    )
    assert join_key_counts.total() == 3000 and max(join_key_counts.values()) < 150
    report = url_report(spark, data_dir).collect()
    assert Counter(map(tuple, report)) == Counter(
        reference_rule_match(*row) for row in rows
    )


def test_applies_default_verdict_when_rules_are_empty(spark, tmp_path):
    rows = [(1, "http://net/"), (1, "http://net/"), (None, None)]
    pages = spark.read.parquet(f"{write_pages(tmp_path, rows)}/pages.parquet")
    classified = classify_urls(
        pages, default_rules(spark).filter("false"), otherwise="block"
    )
    assert [(row.rule, row.verdict) for row in classified.collect()] == [
        (None, "block")
    ] * 3


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert url_report(spark, write_pages(tmp_path, [])).isEmpty()

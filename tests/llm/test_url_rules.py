import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from reelwright.llm import url_rules
from reelwright.llm.kernels import digests
from reelwright.llm.queries import url_verdicts
from reelwright.llm.shared_storage import MappedFiles
from reelwright.llm.url_rules import (
    match_rules,
    drop_blocked,
    find_strings,
    build_rule_index,
    classify_urls,
)
from reelwright.sql_files import duckdb_sql
from tests.llm.support import documents, row_counts
from tests.support import assert_same_rows, make_df

RULES = "host string, path string, action string"
PAGES = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    *"a.b/x :// x:///a x://A.B x://a.b?/x x://a.b#/x x://.a/x x://É.a/é x://a:80/x".split(),
]


def brute_force(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (host, path, best[0] + best[1], best[2])
        if best
        else (host, path, None, "allow")
    )


def test_classification_matches_brute_force_across_shards(spark):
    rng = random.Random(1)

    def make_host_and_path(depth):
        labels = rng.choices(["a", "b", "ab", "ba"], k=rng.randint(1, depth))
        return ".".join(labels), "/" + "".join(
            rng.choices("xé/", k=rng.randrange(depth))
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(70)
    ] + [("a.b", "", "block")]
    urls = [
        f"http://{''.join(make_host_and_path(5))}?next=http://a/x" for _ in range(600)
    ] + EDGE_CASE_URLS
    pages = [
        *enumerate(urls),
        (None, urls[0]),
        (1, urls[1]),
        (-1, "x://" + "a." * 50_000 + "b/" + "x" * 100_000),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a/x", "", "block"),
        ("a", "b/", "block"),
    ]
    index = build_rule_index(
        make_df(spark, RULES, rules + invalid_rules), shard_rules=10
    )

    pages_df = documents(spark, pages, PAGES)
    expected = [(page_id, *brute_force(url, rules)) for page_id, url in pages]
    assert row_counts(classify_urls(pages_df, index)) == Counter(expected)
    assert drop_blocked(pages_df, index).columns == pages_df.columns
    assert row_counts(drop_blocked(pages_df, index), "page_id") == Counter(
        row[:1] for row in expected if row[-1] == "allow"
    )


def test_probes_only_path_lengths_indexed_for_the_host(spark, monkeypatch):
    rules = [(f"site{size}.test", "/" + "x" * size, "block") for size in range(300)]
    index = build_rule_index(make_df(spark, RULES, rules))
    probes = []
    monkeypatch.setattr(
        url_rules, "digests", lambda strings: probes.extend(strings) or digests(strings)
    )
    suffixes = pa.array([["site2.test"], ["unlisted.test"], ["site9.test"]])
    paths = ["/" + "x" * 400] * 2 + ["/x"]
    matches = match_rules(index, MappedFiles(index.folder), suffixes, pa.array(paths))
    assert matches.field("rule").to_pylist() == ["site2.test/xx", None, None]
    assert probes == [b"site2.test", b"unlisted.test", b"site9.test", b"site2.test/xx"]


def test_hash_collisions_are_resolved_by_string_comparison():
    keys = np.array([3, 7, 7, 7])
    strings = pa.array(["three", "one", "two", "last"])
    probes = pa.array(["two", "impostor", "last", "three", "one", "beyond"])
    assert find_strings(
        keys, strings, np.array([7, 7, 7, 3, 3, 9]), probes
    ).tolist() == [2, -1, 3, 0, -1, -1]


def test_standard_rules_match_duckdb_reference(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
        assert_same_rows(
            url_verdicts(spark, medium_dir),
            pa.table(connection.sql(duckdb_sql("url_verdicts"))),
        )


def test_uses_default_action_when_there_are_no_rules(spark):
    index = build_rule_index(make_df(spark, RULES, []))
    classified_df = classify_urls(
        documents(spark, [(1, "x://a/b")], PAGES), index, "block"
    )
    assert row_counts(classified_df) == {(1, "a", "/b", None, "block"): 1}
    assert classify_urls(documents(spark, [], PAGES), index).isEmpty()

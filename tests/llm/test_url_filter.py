"""Test URL rules on handwritten cases and PageRank against an exact solution. Hosts are fictional."""

import re

import numpy as np
import pytest

from snapshotlake.llm.queries import URL_RULES
from snapshotlake.llm.url_filter import (
    PropagationConfig,
    classify_urls,
    propagate_trust,
)
from snapshotlake.sources.scratch import materialize
from tests.support import make_df, get_physical_plan, collect_sorted

PAGE_SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://M.Example.ORG/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.org?to=http://b.com/de/": (
            "a.example.org",
            "",
            None,
            "allow",
        ),
        "ftp://com/de/#top": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
        "http://roads.example.net/": ("roads.example.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, [(url, None) for url in cases]), URL_RULES
    )
    rows = collect_sorted(classified_df, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in rows} == cases
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    blocked_link = "<A class=x HREF='https://Poker.example.net/win'>"
    pages = {
        "library.example.org": ('<a href="//news.example.net">', "allow"),
        "news.example.net": (f"{blocked_link} <a href=/local>", "allow"),
        "feeder.example.net": (blocked_link * 3, "block"),
        "feeds-feeder.example.net": ("<a href=http://feeder.example.net>", "block"),
        "critic.example.net": (
            blocked_link.replace("class=x", 'rel="external nofollow"'),
            "allow",
        ),
        "poker.example.net": ('<a href="http://victim.example.net/">', "block"),
        "victim.example.net": ("", "allow"),
    }
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(f"http://{host}/", html) for host, (html, _) in pages.items()],
    )
    verdicts = dict(
        collect_sorted(classify_urls(pages_df, URL_RULES), "host", "verdict")
    )
    assert verdicts == {host: verdict for host, (_, verdict) in pages.items()}


def test_small_distrust_scores_accumulate_at_link_farm_hub(spark):
    farm_hosts = [f"farm{i}.example.net" for i in range(100)]
    pages = [(f"http://{host}/", "<a href=//poker.example.net>") for host in farm_hosts]
    pages.append(("http://poker.example.net/", ""))
    pages.append(
        (
            "http://hub.example.net/",
            "".join(f"<a href=//{host}>" for host in farm_hosts),
        )
    )
    hub_df = classify_urls(make_df(spark, PAGE_SCHEMA, pages), URL_RULES).where(
        "host = 'hub.example.net'"
    )
    assert collect_sorted(hub_df, "verdict", "distrust") == [
        ("block", pytest.approx(0.85**2))
    ]


def test_trust_and_distrust_match_personalized_pagerank(spark):
    adjacency = (np.random.default_rng(9).random((30, 30)) < 0.1) & ~np.eye(
        30, dtype=bool
    )
    links_df = make_df(
        spark, "source bigint, target bigint", np.argwhere(adjacency).tolist()
    )
    seeds_df = make_df(
        spark, "host bigint, trusted boolean", [(0, True), (1, True), (2, False)]
    )
    actual = np.zeros((30, 2))
    for host, *scores, _ in collect_sorted(
        propagate_trust(links_df, seeds_df, PropagationConfig(0.5, tolerance=0.005))
    ):
        actual[host] = scores
    for column, (edges, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.isin(np.arange(30), seed_hosts)
        )
        assert np.allclose(actual[:, column], expected, atol=0.01)


def test_trust_reaches_all_neighbors_of_large_hub_without_extra_iterations(spark):
    def run_on_star_graph(n_leaves):
        materialized_dfs = []

        def materialize_and_record(df):
            materialized_dfs.append(materialize(df))
            return materialized_dfs[-1]

        hosts_df = spark.range(1, n_leaves + 1)
        links_df = hosts_df.selectExpr("stack(2, 0L, id, id, 0L) AS (source, target)")
        seeds_df = hosts_df.selectExpr("id AS host", "true AS trusted")
        scores_df = propagate_trust(
            links_df, seeds_df, PropagationConfig(0.25), materialize_and_record
        ).where("host > 0")
        return collect_sorted(scores_df.groupBy("trust").count()), len(materialized_dfs)

    (_, small_hub_steps), (trust_counts, large_hub_steps) = run_on_star_graph(
        10
    ), run_on_star_graph(20_000)
    assert trust_counts == [(pytest.approx(1 / (1 - 0.25**2), rel=0.01), 20_000)]
    assert large_hub_steps == small_hub_steps

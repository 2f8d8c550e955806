"""The hosts and pages here are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rillwork.llm.link_graph import DISTRUST, TRUST, propagate_trust
from rillwork.llm.queries import URL_RULES
from rillwork.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def pages(spark, rows):
    return create_df(
        spark, "page_id bigint, url string, html string", rows
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0)))


def test_scores_solve_pagerank_equations(spark):
    rng, num_hosts = random.Random(0), 30
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    seeds = {TRUST: [1, 2], DISTRUST: [0]}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(matrix, kind):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition_matrix.T,
            0.5 * np.isin(np.arange(num_hosts), seeds[kind]),
        )

    edges_df = create_df(
        spark,
        "source string, target string",
        [(str(a), str(b)) for a, b in edges] + [(None, "1")],
    )
    seeds_df = create_df(
        spark,
        "host string, kind string",
        [(str(n), kind) for kind in seeds for n in seeds[kind] * 2],
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in collect_sorted_rows(
        propagate_trust(edges_df, seeds_df, damping=0.5)
    ):
        actual[int(host)] = scores
    assert actual == pytest.approx(
        np.column_stack(
            [solve_pagerank(adjacency, TRUST), solve_pagerank(adjacency.T, DISTRUST)]
        ),
        abs=1e-3,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (
            "x://example.com/de/?to=http://a.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("://org/fr/\nmore", "org", "/fr/\nmore", "org/fr/", ALLOW),
        ("http://bare.net?x", "bare.net", "", None, ALLOW),
        ("http://ÄB.net:80/", "Äb.net:80", "/", None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, url, None) for page_id, (url, *_) in cases_with_ids]),
        URL_RULES,
    )
    assert_same_rows(
        collect_sorted_rows(classified_df.drop(TRUST, DISTRUST)),
        [(page_id, *case[1:]) for page_id, case in cases_with_ids],
    )


def test_distrust_propagates_only_along_backlinks(spark):
    link_graph = {
        "spam.test": (BLOCK, ["victim.test"]),
        "good.test": (ALLOW, ["reporter.test"]),
        "farm.test": (BLOCK, ["SPAM.test"]),
        "feeder.test": (BLOCK, ["farm.test", "feeder.test"]),
        "reporter.test": (ALLOW, ["spam.test"]),
        "victim.test": (ALLOW, []),
    }
    anchors = {
        host: "".join(f"<A class=x href='//{target}/p'>" for target in targets)
        for host, (_, targets) in link_graph.items()
    }
    ignored_html = '<a href="/spam.test"><img src="//spam.test/">'
    rows = [
        (0, f"https://{host}/", html + ignored_html) for host, html in anchors.items()
    ]
    classified_df = classify_urls(
        pages(spark, rows),
        [Rule(BLOCK, "spam.test", "/"), Rule(ALLOW, "good.test", "/")],
    )
    assert dict(collect_sorted_rows(classified_df, "host", "verdict")) == {
        host: verdict for host, (verdict, _) in link_graph.items()
    }


def test_empty_input(spark):
    assert classify_urls(pages(spark, []), []).count() == 0

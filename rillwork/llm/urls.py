"""Allow or block web pages using explicit URL rules, falling back to host trust scores from the link graph."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from rillwork.llm.link_graph import DISTRUST, TRUST, propagate_trust
from rillwork.llm.texts import lower_ascii
from rillwork.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching URL paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if there is no match."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts from a page's anchor tags. Relative links point to the same host and are ignored."""
    return array_distinct(
        transform(regexp_extract_all(html, lit(_LINKED_HOST_PATTERN), 1), lower_ascii)
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match as a struct of ``rule`` (host + path) and ``verdict``, or null. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {rule.verdict!r}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, result))
    return coalesce(*cases, lit(None).cast("struct<rule:string, verdict:string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_distrust: float = 0.02,
    **propagation_kwargs,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every input row.

    ``pages`` has ``page_id``, ``url`` and ``html``. A page that matches no rule is blocked if its host's distrust exceeds
    its trust by more than ``max_distrust`` (:func:`rillwork.llm.link_graph.propagate_trust`), and allowed otherwise.

    Pass large host lists as ``seeds``. By default, seeds are derived from the rules: a host is a distrust seed if most of
    its pages are blocked, and a trust seed if some are allowed and none are blocked. A null or malformed URL gets an
    empty host, which is excluded from the seeds and the link graph and is allowed. Null HTML has no links.
    """
    parsed = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        extract_linked_hosts(col("html")).alias("links"),
    )
    with_rules = materialize(
        parsed.withColumn(
            "ruling", longest_matching_rule(col("host"), col("path"), rules)
        )
    )
    valid_pages = with_rules.filter(col("host") != "")
    edges = valid_pages.select(
        col("host").alias("source"), explode("links").alias("target")
    )
    scores = materialize(
        propagate_trust(
            edges,
            _derive_seeds_from_rules(valid_pages) if seeds is None else seeds,
            **propagation_kwargs,
        )
    )

    scored = with_rules.join(scores, "host", "left").fillna(0.0, [TRUST, DISTRUST])
    graph_verdict = when(col(DISTRUST) - col(TRUST) > max_distrust, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("ruling.verdict", graph_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, TRUST, DISTRUST
    )


def _derive_seeds_from_rules(pages: DataFrame) -> DataFrame:
    n_allowed, n_blocked = (
        count_if(col("ruling.verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    seed_kind = when(2 * n_blocked > count("*"), DISTRUST).when(
        (n_allowed > 0) & (n_blocked == 0), TRUST
    )
    return pages.groupBy("host").agg(seed_kind.alias("kind"))

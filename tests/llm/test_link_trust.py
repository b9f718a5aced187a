"""Tests for URL rule matching, and for trust propagation against a linear solver. All hosts and pages are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import link_ranks, queries
from ledgerloom.llm.link_trust import (
    ALLOW,
    BLOCK,
    VERDICT_COLUMNS,
    Rule,
    UrlFilter,
    host_links,
)
from tests.llm.corpora import bag, documents, with_conflicting_columns
from tests.support import executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/">there</a>' for host in hosts)


def solve_trust_scores(link_counts, seeds, damping=0.85):
    """Solve for trust and distrust scores given a weighted adjacency matrix and two seed columns."""
    columns = []
    for weights, seed in zip([link_counts, link_counts.T], seeds.T, strict=True):
        transition = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        columns.append(
            np.linalg.solve(
                np.eye(len(seed)) - damping * transition.T,
                (1 - damping) * seed / (seed.sum() or 1),
            )
        )
    return np.column_stack(columns)


def split_url(url):
    host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    return host.lower(), slash + path


def reference_verdicts(urls, links, rules):
    """Yield (host, path, rule, verdict, trust, distrust) per URL, given a host pair for each linking page."""
    parsed_urls = [split_url(url) for url in urls]
    matching_rules = [
        [r for r in rules if f".{h}".endswith(f".{r.host}") and p.startswith(r.path)]
        for h, p in parsed_urls
    ]
    best_rules = [
        max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        for matches in matching_rules
    ]
    hosts = sorted({host for host, _ in parsed_urls})
    link_counts = np.zeros((len(hosts), len(hosts)))
    verdict_counts = np.zeros((len(hosts), 3))
    for origin, target in links:
        link_counts[hosts.index(origin), hosts.index(target)] += origin != target
    for (host, _), rule in zip(parsed_urls, best_rules, strict=True):
        verdict_counts[
            hosts.index(host), [ALLOW, BLOCK, None].index(rule and rule.verdict)
        ] += 1
    scores = solve_trust_scores(
        link_counts, verdict_counts[:, :2] / verdict_counts.sum(axis=1, keepdims=True)
    )
    for (host, path), rule in zip(parsed_urls, best_rules, strict=True):
        trust, distrust = scores[hosts.index(host)]
        graph_verdict = (
            BLOCK if distrust / (trust + distrust + 0.05 / len(hosts)) > 0.6 else ALLOW
        )
        verdict = (
            (rule.host + rule.path, rule.verdict) if rule else (None, graph_verdict)
        )
        yield host, path, *verdict, pytest.approx(trust, abs=1e-6), pytest.approx(
            distrust, abs=1e-6
        )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", BLOCK),
        "http://example.com/EN/x": ("example.com", "/EN/x", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://x.com?next=http://y.net/es/": ("x.com", "", None, ALLOW),
        "://net/fr/\nmore": ("net", "/fr/\nmore", "net/fr/", BLOCK),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", BLOCK),
        "http://a.net/es": ("a.net", "/es", None, BLOCK),
        "http://É.net:80/es/#": ("É.net:80", "/es/", None, ALLOW),
        "http://b.org/"
        + "long/" * 50_000: ("b.org", "/" + "long/" * 50_000, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, None) for url in cases] * 2
    pages = with_conflicting_columns(documents(spark, rows, PAGES_SCHEMA)).selectExpr(
        "*", "1 AS Host"
    )
    result_df = UrlFilter(queries.URL_RULES).judge(pages)
    assert bag(result_df, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in cases.items()
    }
    assert UrlFilter([]).judge(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_host_links_counts_only_external_anchor_links(spark):
    html = f"""{make_links_html("b.test", "B.test", "a.test")} <A class=x HREF = //c.test>c</A> <a href='/local'>l</a>
        <!-- {make_links_html("comment.test")} --> <script>'{make_links_html("script.test")}'</script>
        <area href="http://area.test"> <a data-href="http://data.test">d</a>
        {"<a <p>" * 50_000} <!-- {make_links_html("unclosed.test")}"""
    pages = documents(
        spark,
        [
            (1, "http://a.test/1", html),
            (2, "http://a.test/2", make_links_html("b.test")),
        ],
        PAGES_SCHEMA,
    )
    assert bag(host_links(pages), "*") == Counter(
        [("a.test", "b.test", 2), ("a.test", "c.test", 1)]
    )


def test_trust_propagates_forward_and_distrust_backward(spark, no_broadcasts):
    graph = {"good": ["friend"], "bad": ["victim"], "fan": ["bad"], "fan2": ["fan"]}
    graph |= dict.fromkeys(["friend", "victim", "alone"], ())
    pages = documents(
        spark,
        [
            (0, f"http://{host}/", make_links_html(*links))
            for host, links in graph.items()
        ],
        PAGES_SCHEMA,
    )
    actual = UrlFilter([Rule(ALLOW, "good"), Rule(BLOCK, "bad")]).judge(pages).collect()
    assert {row.host for row in actual if row.verdict == BLOCK} == {
        "bad",
        "fan",
        "fan2",
    }
    assert {row.host: row.trust for row in actual if row.trust} == pytest.approx(
        {"good": 0.15, "friend": 0.1275}
    )


def test_scores_solve_pagerank_equations_without_shuffling_links(spark, monkeypatch):
    rng, plans = np.random.default_rng(0), []
    link_counts = rng.integers(1, 9, (12, 12)) * (rng.random((12, 12)) < 0.25)
    seeds = rng.random((12, 2)) * (rng.random((12, 2)) < 0.3)
    links = [
        (str(a), str(b), int(link_counts[a, b])) for a, b in np.argwhere(link_counts)
    ]

    def step_spy(*args, step=link_ranks._step):
        plans.append(executed_plan(step(*args)) if len(plans) < 2 else "")
        return step(*args)

    monkeypatch.setattr(link_ranks, "_step", step_spy)
    monkeypatch.setattr(link_ranks, "LINKS_PER_SALT", 2)
    monkeypatch.setattr(link_ranks, "ROWS_PER_TASK", 40)
    scores = link_ranks.propagate_trust(
        documents(
            spark,
            [(str(n), *row) for n, row in enumerate(seeds)],
            "host string, trust double, distrust double",
        ),
        documents(spark, links, "origin string, target string, pages long"),
    )
    actual = np.array(
        [
            values
            for _, *values in sorted(scores.collect(), key=lambda row: int(row.host))
        ]
    )
    assert np.abs(actual - solve_trust_scores(link_counts, seeds)).sum() < 1e-6
    assert "Bucketed: true" in plans[1] and plans[1].count("Exchange") == 2


def test_separates_trusted_and_spam_clusters_with_imbalanced_seeds(spark):
    good_hosts = [f"good{n}.test" for n in range(6)]
    bad_hosts = [f"bad{n}.test" for n in range(6)]
    graph = {
        "seed.trusted": good_hosts,
        **{host: ["seed.trusted", *good_hosts] for host in good_hosts},
        "alone.test": [],
    }
    spam_seeds = [f"s{n}.spam" for n in range(12)]
    graph |= {host: bad_hosts + spam_seeds for host in bad_hosts + spam_seeds}
    pages = [
        (n, f"http://{host}/", make_links_html(*targets))
        for n, (host, targets) in enumerate(graph.items())
    ]
    rules = [Rule(ALLOW, "trusted"), Rule(BLOCK, "spam")]
    links = [(a, b) for a in graph for b in graph[a]]
    actual = sorted(
        UrlFilter(rules)
        .judge(documents(spark, pages, PAGES_SCHEMA))
        .select("page_id", *VERDICT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in actual] == list(
        reference_verdicts([url for _, url, _ in pages], links, rules)
    )
    assert {row.host for row in actual if row.verdict == BLOCK and not row.rule} == set(
        bad_hosts
    )


def test_joins_large_rules_table(spark):
    rules = spark.range(100_000).selectExpr(
        "if(id % 4 = 1, 'allow', 'block') AS verdict",
        "if(id % 2 = 0, 'Site' || id || '.test', 'big.test') AS host",
        "if(id % 2 = 0, null, '/' || id) AS path",
    )
    cases = {
        "http://www.site77776.test/x": ("site77776.test/", BLOCK),
        "http://big.test/13334": ("big.test/1333", ALLOW),
        "http://big.test/3": ("big.test/3", BLOCK),
        "http://site1.test/": (None, None),
        "http://" + "a." * 100_000 + "big.test/5": ("big.test/5", ALLOW),
    }
    pages = documents(spark, [(0, url, None) for url in cases], PAGES_SCHEMA)
    assert {
        row.url: row[-2:] for row in UrlFilter(rules).with_rules(pages).collect()
    } == cases
    with pytest.raises(ValueError, match="neither"):
        UrlFilter([Rule("maybe", "a.test")]).judge(pages)


def test_query_matches_reference_verdicts(spark, sample_dir):
    urls = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    actual = sorted(queries.url_verdicts(spark, sample_dir).collect())
    assert [row[1:] for row in actual] == list(
        reference_verdicts(urls, [], queries.URL_RULES)
    )
    assert {row.verdict for row in actual if not row.rule} == {ALLOW, BLOCK}

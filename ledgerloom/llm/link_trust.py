"""Filter URLs by rules and link graph scores, using only built-in Spark functions.

Rules classify the URLs they match, and the hosts of those URLs become seeds. Trust propagates from allowed seeds and
distrust from blocked ones. All other URLs are classified by comparing the two scores of their host.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from ledgerloom.llm.corpus import LookupTable, Rows, ascii_lower
from ledgerloom.llm.link_ranks import propagate_trust

ALLOW, BLOCK = "allow", "block"
VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "trust", "distrust")
RULES_SCHEMA = "verdict string, host string, path string"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# HTML comments and scripts are matched only to skip them; the capture group is the host of an absolute link.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lower-cased, or an empty string if there is none.

    The host is the text after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``, or an empty string if there is no host."""
    return _extract_url_part(url, 2)


def host_links(pages: DataFrame) -> DataFrame:
    """Count the ``pages`` on each ``origin`` host whose ``html`` links to each other ``target`` host."""
    rows = Rows(pages)
    linked_hosts = regexp_extract_all(
        rows["html"].cast("string"), lit(_LINK_PATTERN), 1
    )
    targets = array_distinct(transform(linked_hosts, ascii_lower))
    return (
        rows.frame.select(
            url_host(rows["url"]).alias("origin"), explode(targets).alias("target")
        )
        .where("origin != '' AND target != '' AND origin != target")
        .groupBy("origin", "target")
        .agg(count("*").alias("pages"))
    )


@dataclass(frozen=True)
class UrlFilter:
    """Allow or block URLs by rule, falling back to the trust and distrust scores of their host.

    The longest matching rule applies, and block rules win ties. ``rules`` may be a DataFrame of any size.

    A host's seed scores are the fractions of its pages that rules allow and block; see ``propagate_trust``. A host is
    blocked if its distrust exceeds ``threshold`` times the sum of both scores and a smoothing term. ``doubt`` sets that
    term as a fraction of the uniform score (1 / number of hosts), so the same value works for a graph of any size.
    """

    rules: Sequence[Rule] | DataFrame
    damping: float = 0.85
    tolerance: float = 1e-6
    threshold: float = 0.6
    doubt: float = 0.05

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be at least 0 and below 1, and the tolerance positive"
            )

    def judge(self, pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
        """Add ``VERDICT_COLUMNS`` to each row. ``trust`` and ``distrust`` are host-level scores.

        ``links`` defaults to ``host_links(pages)``. Null URLs, URLs without a host and hosts that receive no score are
        allowed. Null HTML yields no links, and duplicate rows are counted separately. Input columns are preserved
        unless an output column has the same name.
        """
        return self.judge_ruled(
            self.with_rules(pages), host_links(pages) if links is None else links
        )

    def with_rules(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, and the best matching ``rule`` and its ``rule_verdict`` (both null if none matches).

        The join keys are each host suffix and each path prefix whose length occurs among the rules for that suffix.
        """
        rows = Rows(pages)
        rules = LookupTable(self._rule_table(pages.sparkSession), "url-rules")
        max_labels, max_prefix_length, num_invalid = rules.frame.selectExpr(
            "nvl(max(regexp_count(suffix, '[.]')), 0) + 1",
            "nvl(max(length(prefix)), 0)",
            f"count_if(verdict IS NULL OR verdict NOT IN {ALLOW, BLOCK})",
        ).first()
        if num_invalid:
            raise ValueError(f"{num_invalid} rules neither {ALLOW} nor {BLOCK}")
        prefix_lengths = LookupTable(
            rules.frame.selectExpr("suffix", "length(prefix) AS length").distinct(),
            "rule-lengths",
        )

        parsed_df = rows.frame.withColumns(
            {"host": url_host(rows["url"]), "path": url_path(rows["url"])}
        )
        parsed_df = parsed_df.withColumn(
            "place", expr(f"struct(host, left(path, {max_prefix_length}) AS path)")
        )
        suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(place.host, '.', -n)))"
        suffixes_df = (
            parsed_df.select("place")
            .distinct()
            .selectExpr("place", f"explode({suffixes_expr}) AS suffix")
        )
        candidates = prefix_lengths.onto(suffixes_df, ["suffix"], "place").withColumn(
            "prefix", left("place.path", "length")
        )
        sort_key = f"-length(suffix || prefix), verdict != '{BLOCK}', suffix || prefix AS name, verdict"
        best_matches = (
            rules.onto(candidates, ["suffix", "prefix"], "place")
            .groupBy("place")
            .agg(expr(f"min(({sort_key})) AS rule"))
        )
        joined_df = LookupTable(best_matches, "deciding-rules").onto(
            parsed_df, ["place"], "path", "left"
        )
        output_columns = {
            "host": "host",
            "path": "path",
            "rule": "rule.name",
            "rule_verdict": "rule.verdict",
        }
        return rows.restore(
            joined_df, **{name: col(column) for name, column in output_columns.items()}
        )

    def judge_ruled(self, pages_with_rules: DataFrame, links: DataFrame) -> DataFrame:
        """Add ``verdict``, ``trust`` and ``distrust`` to the result of ``with_rules``."""
        rows = Rows(pages_with_rules)
        pages = rows.frame.withColumns({"host": rows["host"], "path": rows["path"]})
        rule_verdict = rows["rule_verdict"]
        fractions = [
            count_if(rule_verdict == verdict) / count("*") for verdict in (ALLOW, BLOCK)
        ]
        seeds = pages.groupBy("host").agg(
            fractions[0].alias("trust"), fractions[1].alias("distrust")
        )
        scores = LookupTable(
            propagate_trust(seeds, links, self.damping, self.tolerance), "host-scores"
        )
        trust = col("trust")
        distrust = col("distrust")
        exceeds_threshold = distrust > self.threshold * (
            trust + distrust + self.doubt / max(scores.count, 1)
        )
        verdict = coalesce(
            rule_verdict, when(exceeds_threshold, BLOCK).otherwise(ALLOW)
        )
        scored_df = scores.onto(pages, ["host"], "path", "left")
        return rows.restore(scored_df, verdict=verdict, trust=trust, distrust=distrust)

    def _rule_table(self, spark: SparkSession) -> DataFrame:
        rules = self.rules
        if not isinstance(rules, DataFrame):
            rules_array = from_json(
                lit(json.dumps([rule._asdict() for rule in rules])),
                f"array<struct<{RULES_SCHEMA}>>",
            )
            rules = spark.range(1, numPartitions=1).select(inline(rules_array))
        suffix = ascii_lower(col("host"))
        prefix = coalesce("path", lit("/"))
        return rules.select("verdict", suffix.alias("suffix"), prefix.alias("prefix"))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, group)

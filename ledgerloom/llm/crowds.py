"""Exact prefix filtering, which avoids an all-pairs comparison within large groups of similar sets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode_outer, expr, row_number, size

from ledgerloom.llm.corpus import LookupTable, written


def possible_partners(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group candidates by ``shingle`` so that any two with a Jaccard similarity of ``threshold`` or more share a group.

    ``shingle_sets`` has the columns ``id``, ``variant`` and ``shingles``. With shingles sorted rarest first, the overlap
    of two sets is bounded by the length of each suffix starting at their first shared shingle (Xiao, Wang, Lin and Yu
    2008). A set therefore joins a group only if that suffix is long enough to match some other member. A group has at
    most ``holders`` members, and its ``family`` is the id of the member that could match the largest set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    exploded = shingle_sets.select(
        "id",
        "variant",
        size("shingles").alias("size"),
        explode_outer("shingles").alias("shingle"),
    )
    doc_freqs = LookupTable(
        exploded.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("id", "variant").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = written(
        doc_freqs.onto(exploded, ["shingle"], "id")
        .withColumn("rest", suffix_length)
        .where(col("rest") * denominator >= col("size").cast("long") * numerator)
        .selectExpr(
            "shingle",
            "id",
            "size",
            f"rest * {numerator + denominator} DIV {numerator} - size AS reach",
        ),
        "rarest-shingles",
    )
    agg_exprs = (
        "count(*) AS holders",
        "min(size) AS least",
        "max(reach) AS most",
        "max((reach, id)).id AS family",
    )
    groups = (
        prefixes.groupBy("shingle")
        .agg(*map(expr, agg_exprs))
        .where("holders > 1 AND least <= most")
    )
    members = (
        LookupTable(groups, "shingle-groups")
        .onto(prefixes, ["shingle"], "id")
        .where("least <= reach AND size <= most")
    )
    return members.select("shingle", "family", "holders", "id")

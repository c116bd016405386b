"""Group highly similar sets into families, storing each set as a small delta from the family's leader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cohortwise.llm.jaccard.shingles import PREFIX_OVERLAP, ShingleSets
from cohortwise.llm.skew import join_lookup, join_salted
from cohortwise.runtime import stage


def assign_families(nodes: DataFrame, sets: ShingleSets) -> DataFrame:
    """Return ``family``, ``node``, ``size``, ``delta`` and ``linked`` for each family member, including leaders.

    The set with the highest centrality in each MinHash bucket (``kin``) is the leader, and its id is the family id.
    ``delta`` is the symmetric difference between member and leader, and ``linked`` is true if they meet the
    similarity threshold. A node in the bucket joins the family if its Jaccard similarity to the leader is at least
    0.5 and its prefix overlaps the leader's set. Other nodes are left to the index, which distinguishes them from
    the family at no extra cost. A node missing from the result is a singleton family.
    """
    leader = expr("max(struct(centrality, node)).node AS family")
    buckets = nodes.groupBy("kin").agg(count("*").alias("weight"), leader)
    candidates = join_lookup(
        nodes,
        buckets.filter("weight > 1").withColumn("relatives", col("weight")),
        "kin",
        "node",
    )
    candidate_sets = stage(
        sets.of(candidates.select("key", "node", "family", "relatives"))
    )
    leaders = candidate_sets.filter("node = family").selectExpr(
        "family", "relatives AS weight", "shingles AS lead"
    )
    numerator, denominator = sets.threshold.as_integer_ratio()
    prefix_expr = f"slice(shingles, 1, int(size * {denominator - numerator}L DIV {denominator}) + {PREFIX_OVERLAP})"
    compared = stage(
        join_salted(candidate_sets, leaders, "family", spread_by="node")
        .selectExpr(
            "*",
            "size(shingles) AS size",
            f"{symmetric_difference_expr('shingles', 'lead')} AS delta",
        )
        .selectExpr(
            "family",
            "node",
            "size",
            "delta",
            f"{denominator + numerator}L * size(delta) <= {denominator - numerator}L * (size + size(lead)) AS linked",
            f"3L * size(delta) <= size + size(lead) AND arrays_overlap({prefix_expr}, lead) AS follows",
        )
    )
    return compared.filter("follows").drop("follows")


def symmetric_difference_expr(left: str, right: str) -> str:
    """Return a SQL expression for the symmetric difference of two arrays of distinct elements."""
    return f"concat(array_except({left}, {right}), array_except({right}, {left}))"

"""An exact Jaccard self-join of word n-gram sets by set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

1. ``shingles`` orders all shingles by ascending frequency. Documents with identical sets are merged into one node.
2. ``families`` groups highly similar sets into families and stores each set as a delta from its family's leader.
3. ``index`` probes an inverted index of the set prefixes, skipping blocks by size and position. A family has one
   entry per posting list regardless of its size, so large groups of near-duplicates do not lengthen the lists.
4. ``bitmaps`` prunes candidates that share a passage and little else, without fetching their sets.
5. ``answers`` compares the leaders of the remaining families and derives all member similarities from the result.

Shingles are compared by 64-bit hashes. Apart from that nothing is estimated, capped or sampled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, monotonically_increasing_id

from cohortwise.llm.components import find_connected_components
from cohortwise.llm.documents import with_document_key
from cohortwise.llm.jaccard.answers import find_similar_pairs, find_spanning_edges
from cohortwise.llm.jaccard.bitmaps import plausible_families
from cohortwise.llm.jaccard.families import assign_families
from cohortwise.llm.jaccard.index import find_candidate_families
from cohortwise.llm.jaccard.shingles import ShingleSets
from cohortwise.llm.skew import (
    compute_degrees,
    join_endpoints,
    join_lookup,
    prepare_join_side,
)
from cohortwise.runtime import stage


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's set holds its distinct n-grams of ``n_words`` words, with A to Z lowercased. A shorter text is one
    shingle. A text that is null or has no words has an empty set and matches nothing, not even its duplicates.
    """

    def __init__(self, documents: DataFrame, n_words: int = 5, threshold: float = 0.8):
        self._documents = documents
        self._sets = ShingleSets(documents, n_words, threshold)
        self._rows = stage(
            self._sets.profiles().withColumn("row", monotonically_increasing_id())
        )
        first_row = expr(
            "min(struct(key.doc_id IS NULL AS unnamed, key, row)) AS first"
        )
        rows_by_set = self._rows.filter("size > 0").groupBy(
            "fingerprint", "size", "kin", "centrality"
        )
        nodes = rows_by_set.agg(first_row, count("*").alias("copies"))
        self._nodes = stage(nodes.selectExpr("*", "first.row AS node", "first.key"))
        self._members = assign_families(self._nodes, self._sets)
        candidates = stage(
            find_candidate_families(self._prefixes(), self._sets.threshold)
        )
        bitmaps = self._rows.selectExpr("row AS family", "size", "bitmap")
        self._candidates = stage(
            plausible_families(candidates, bitmaps, self._members, self._sets.threshold)
        )

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``key``, ``n_shingles``, ``component_id``, ``class_size`` and ``kept``.

        ``component_id`` is the smallest ``doc_id`` in the document's connected component, with nulls sorted last.
        Exactly one row per component, one with that id, is marked ``kept``.
        """
        return self._with_heads().selectExpr(
            "key.doc_id",
            "key",
            "bigint(size) AS n_shingles",
            "coalesce(head.key, key).doc_id AS component_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(head.row = row, true) AS kept",
        )

    def originals(self) -> DataFrame:
        """Map each ``key`` in a multi-row component to the kept key (``original``), with a row count (``weight``)."""
        clustered = self._with_heads().filter("head IS NOT NULL")
        return clustered.groupBy("key", col("head.key").alias("original")).agg(
            count("*").alias("weight")
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_a``, ``set_b``, ``n_shared`` and ``n_union``.

        :meth:`membership` maps documents to sets. Unlike :meth:`classes`, this enumerates every matching pair
        within a group of near-duplicates, so the output is quadratic in the group size.
        """
        return find_similar_pairs(
            self._candidates, self._nodes, self._members, self._sets
        )

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``set_id``. Set ids are local to this join and null for empty sets."""
        nodes = self._nodes.selectExpr(
            "fingerprint", "copies AS weight", "node AS set_id"
        )
        return join_lookup(
            self._rows, nodes, "fingerprint", spread_by="row", how="left"
        ).select("key.doc_id", "set_id")

    def link_counts(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``n_links``, the number of other documents it matches directly."""
        edges = stage(self.pairs().selectExpr("set_a AS a", "set_b AS b"))
        copies = stage(
            self._nodes.selectExpr("node", "copies AS value").join(
                compute_degrees(edges, "node"), "node"
            )
        )
        endpoints = join_endpoints(edges, copies, "node").selectExpr(
            "stack(2, a, second, b, first) AS (node, copies)"
        )
        neighbour_counts = endpoints.groupBy("node").agg(
            F.sum("copies").alias("others")
        )
        counts = self._nodes.join(neighbour_counts, "node", "left").selectExpr(
            "fingerprint",
            "copies AS weight",
            "copies - 1 + coalesce(others, 0) AS n_links",
        )
        rows_with_counts = join_lookup(
            self._rows, counts, "fingerprint", spread_by="row", how="left"
        )
        return rows_with_counts.selectExpr(
            "key.doc_id", "coalesce(n_links, 0) AS n_links"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents: the ``kept`` row of each component, unchanged."""
        keep_flags = (
            self.classes()
            .groupBy("key")
            .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        )
        rows = with_document_key(self._documents).join(
            prepare_join_side(keep_flags.filter("repeats > 1 OR NOT kept")),
            "key",
            "left",
        )
        return (
            rows.filter("kept IS NULL")
            .union(rows.filter("kept").dropDuplicates(["key"]))
            .select("document.*")
        )

    def _with_heads(self) -> DataFrame:
        """Add the component's first row (``head``) and ``class_size`` to each row; both are null for singletons."""
        anchors = self._members.filter("linked").selectExpr("node", "family AS anchor")
        roots = find_connected_components(
            find_spanning_edges(
                self._candidates, self._nodes, self._members, self._sets
            )
        )
        node_roots = stage(
            self._nodes.join(anchors, "node", "left")
            .selectExpr(
                "fingerprint", "first", "copies", "coalesce(anchor, node) AS node"
            )
            .join(roots, "node", "left")
            .selectExpr(
                "fingerprint", "first", "copies", "coalesce(root, node) AS root"
            )
        )
        components = node_roots.groupBy("root").agg(
            F.min("first").alias("head"),
            F.sum("copies").alias("class_size"),
            count("*").alias("weight"),
        )
        clustered = join_lookup(
            node_roots,
            components.filter("class_size > 1"),
            "root",
            spread_by="fingerprint",
        )
        heads = clustered.selectExpr(
            "fingerprint", "copies AS weight", "head", "class_size"
        )
        return join_lookup(
            self._rows, heads, "fingerprint", spread_by="row", how="left"
        )

    def _prefixes(self) -> DataFrame:
        """Return each node's prefix and family, if any. Only sets with duplicates or a family are looked up."""
        nodes = self._nodes.join(self._members.select("node", "family"), "node", "left")
        lookup = nodes.filter("copies > 1 OR family IS NOT NULL")
        lookup = lookup.selectExpr("fingerprint", "copies AS weight", "node", "family")
        rows = self._rows.select("fingerprint", "row", "size", "prefix")
        joined = join_lookup(rows, lookup, "fingerprint", spread_by="row", how="left")
        return joined.filter("node IS NULL OR node = row").selectExpr(
            "row AS node", "family", "size", "prefix"
        )

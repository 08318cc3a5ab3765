"""An n-gram Jaccard similarity self-join using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
The globally ordered n-grams are partitioned into fragments. The overlap of two sets is counted in each fragment
separately, and the partial counts are summed per pair. Prefix and positional filters prune candidate pairs
without false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    lit,
    min_by,
    size,
    struct,
)

from starmart.llm.corpus import deduplicate_by_id
from starmart.llm.shingles import split_into_segments, compute_set_statistics
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join, salted_lookup
from starmart.storage.scratch import Scratch


class JaccardJoin:
    """Match documents (`doc_id`, `text`) whose `width`-word n-gram sets have Jaccard similarity >= `threshold`.

    A-Z are lower-cased. Text shorter than `width` words forms one n-gram; null or blank text has none and never
    matches. Texts are never truncated. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the greatest text. Other columns are ignored, and empty input gives empty results. The join is exact except
    for 56-bit hash collisions.

    Documents with identical sets form an equivalence class, and only its lowest id, the `representative`, is joined.
    `members` lists every `doc_id` with its `n_shingles`, its representative and its class size (`copies`).
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        scratch: Scratch | None = None,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive and the threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._scratch = scratch or Scratch(docs.sparkSession)

        docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        set_stats, hot_keys = compute_set_statistics(docs, width, self._scratch)
        non_empty_sets = set_stats.filter("size > 0")
        distinct_sets = self._scratch.keep(
            non_empty_sets.groupBy("digest", "size").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        representatives = distinct_sets.select(
            "digest", col("doc_id").alias("representative"), "copies"
        )
        self.members = self._scratch.keep(
            salted_lookup(non_empty_sets, representatives, "digest", spread_by="doc_id")
            .select(
                "doc_id", col("size").alias("n_shingles"), "representative", "copies"
            )
            .union(
                set_stats.filter("size = 0").select("doc_id", "size", "doc_id", lit(1))
            )
        )
        self._segments = self._scratch.keep(
            split_into_segments(
                docs, distinct_sets.drop("digest"), hot_keys, width, self._threshold
            )
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives (`left` < `right`) with their `overlap` and `similarity`."""
        candidates = self._pairs_across_groups(
            self._prefixes().withColumn("group", col("doc_id"))
        )
        similarity_expr = "overlap / (size + other_size - overlap) as similarity"
        return self._overlaps(candidates).selectExpr(
            "left", "right", "overlap", similarity_expr
        )

    def link_counts(self) -> DataFrame:
        """Return the number of other documents that each `doc_id` matches, as `n_links`."""
        class_sizes = self.members.filter("doc_id = representative").select(
            col("doc_id").alias("other"), "copies"
        )
        edges = self._scratch.keep(self.links().select("left", "right"))
        directed_edges = edges.selectExpr(
            "stack(2, left, right, right, left) as (representative, other)"
        )
        neighbors = salted_lookup(
            directed_edges, class_sizes, "other", spread_by="representative"
        )
        cross_class_counts = neighbors.groupBy("representative").agg(
            F.sum("copies").alias("outside")
        )
        return self._for_members(cross_class_counts).selectExpr(
            "doc_id", "copies - 1 + coalesce(outside, 0) as n_links"
        )

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles`, `representative` and `component_id`.

        `component_id` is the lowest id in the connected component. A large near-duplicate cluster has
        quadratically many edges, most of them redundant, so each set is first compared with a single hub.
        Sets that match the same hub are already connected, leaving only cross-group pairs to verify.
        """
        prefixes = self._prefixes()
        hub_edges = self._scratch.keep(
            self._overlaps(self._hub_pairs(prefixes)).select("left", "right")
        )
        grouped = prefixes.join(hub_edges.toDF("doc_id", "hub"), "doc_id", "left")
        grouped = grouped.select(
            "key",
            "doc_id",
            "size",
            "remaining",
            coalesce("hub", "doc_id").alias("group"),
        )
        cross_group_edges = self._overlaps(
            self._pairs_across_groups(self._scratch.keep(grouped))
        ).select("left", "right")

        roots = connected_components(
            hub_edges.union(cross_group_edges), self._scratch
        ).toDF("representative", "root")
        return self._for_members(roots).select(
            "doc_id",
            "n_shingles",
            coalesce("root", "representative").alias("component_id"),
            "representative",
        )

    def _for_members(self, class_results: DataFrame) -> DataFrame:
        """Left-join `members` to per-class results on `representative`."""
        return salted_lookup(
            self.members,
            class_results,
            "representative",
            spread_by="doc_id",
            how="left",
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix keys: those that could be the first key shared with a matching set."""
        prefix_filter = f"remaining * {self._threshold.denominator} >= size * {self._threshold.numerator}"
        keys = self._segments.filter(prefix_filter).selectExpr(
            "*", "posexplode(keys) as (position, key)"
        )
        return keys.selectExpr(
            "key", "doc_id", "size", "rarity", "remaining - position as remaining"
        ).filter(prefix_filter)

    def _reaches_threshold(self, overlap_expr: str) -> str:
        """Build an integer-only SQL predicate testing whether the overlap meets the threshold for `size` and `other_size`."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        return f"{overlap_expr} * {numerator + denominator} >= (size + other_size) * {numerator}"

    def _hub_pairs(self, prefixes: DataFrame) -> DataFrame:
        """Pair each set (`left`) with its hub (`right`), the lowest-`rarity` set that shares a prefix key with it."""
        rank_expr = (
            "shiftleft(bigint(rarity * 1e9), 32) + pmod(xxhash64(doc_id), 4294967296)"
        )
        ranked = prefixes.selectExpr("key", "doc_id", f"{rank_expr} as rank")
        hubs = ranked.groupBy("key").agg(
            min_by("doc_id", "rank").alias("hub"), F.min("rank").alias("hub_rank")
        )
        candidate_hubs = salted_lookup(
            ranked.drop("rank"), hubs, "key", spread_by="doc_id"
        )
        best_hubs = candidate_hubs.groupBy("doc_id").agg(min_by("hub", "hub_rank"))
        return best_hubs.toDF("left", "right").filter("left != right")

    def _pairs_across_groups(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs from different groups that share a prefix key and pass the positional filter.

        At least one set in each pair is outside the key's largest group, so only those sets probe for matches.
        The filter depends only on each set's size and remaining key count. It is applied to a key's distinct
        (size, remaining) combinations first, and only those that pass are joined back to their sets.
        """
        group_sizes = prefixes.groupBy("key", "group").count()
        largest_groups = group_sizes.groupBy("key").agg(
            F.max(struct("count", "group"))["group"].alias("largest")
        )
        with_largest_group = salted_lookup(
            prefixes, largest_groups, "key", spread_by="doc_id"
        )
        probes = self._scratch.keep(with_largest_group.filter("group != largest"))
        prefix_index = prefixes.selectExpr(
            "key",
            "size as other_size",
            "remaining as other_remaining",
            "doc_id as other",
            "group as other_group",
        )
        join_keys = ["key", "other_size", "other_remaining"]
        positional_filter = self._reaches_threshold("least(remaining, other_remaining)")
        filtered_probes = salted_lookup(
            probes, prefix_index.select(join_keys).distinct(), "key", spread_by="doc_id"
        ).filter(positional_filter)
        pairs = lookup_join(
            filtered_probes.select(*join_keys, "doc_id", "group"),
            prefix_index,
            join_keys,
            where="group != other_group",
        )
        return pairs.selectExpr(
            "least(doc_id, other) as left", "greatest(doc_id, other) as right"
        ).distinct()

    def _overlaps(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold.

        Sets that appear in many pairs, such as hubs, are salted by the other set's id to mitigate skew.
        """
        pairs = self._scratch.keep(pairs)
        left_segments = self._segments.selectExpr(
            "doc_id as left", "fragment", "size", "keys"
        )
        right_segments = self._segments.selectExpr(
            "doc_id as right", "fragment", "size as other_size", "keys as other_keys"
        )
        pairs_with_left = salted_lookup(pairs, left_segments, "left", spread_by="right")
        segment_pairs = salted_lookup(
            pairs_with_left,
            right_segments,
            ["right", "fragment"],
            spread_by="left",
            counted=pairs,
        )
        partial_overlap = size(array_intersect("keys", "other_keys"))
        grouped_by_pair = segment_pairs.groupBy("left", "right", "size", "other_size")
        overlaps = grouped_by_pair.agg(F.sum(partial_overlap).alias("overlap"))
        return overlaps.filter(self._reaches_threshold("overlap"))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Run `JaccardJoin.components` and clean up intermediate data, leaving only the result in scratch space."""
    with Scratch(docs.sparkSession) as temp_scratch:
        return Scratch(docs.sparkSession).keep(
            JaccardJoin(docs, width, threshold, temp_scratch).components()
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each component, with all its columns. See `JaccardJoin` for edge cases."""
    groups = near_duplicate_groups(docs, width, threshold)
    # Materialize the ids so Spark knows whether it can broadcast them and avoid shuffling the texts.
    duplicate_ids = Scratch(docs.sparkSession).keep(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    docs = deduplicate_by_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )

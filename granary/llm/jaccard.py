"""An exact Jaccard self-join on word shingles using prefix trees.

Shingle sets use a global order, rarest shingle first (`shingles`). Candidate sets are sorted so that similar ones tend
to be adjacent, then split into buckets of bounded size (the `grove` column). Each task indexes one bucket in a trie and
probes it with the bucket's own sets and a bounded number from other buckets (`prefix_tree`). Two sets can only match if
their prefixes share a shingle, so a set only probes buckets with such an overlap. Candidates are never capped or sampled.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size has one
shingle; a null text or one without words has none and matches nothing. Shingles are compared by 58-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.frames import leaves_only_its_result, text_digest, pack_row
from granary.llm.prefix_tree import find_similar_sets
from granary.llm.shingles import build_shingle_sets
from granary.operators.graphs import connected_components
from granary.operators.keyed import keep_first
from granary.operators.lookup import join_many, lookup
from granary.operators.running import with_exclusive_prefix_sum
from granary.scratch import materialize, measure

# Fixed weight added to each set's shingle count. It bounds the sets per bucket, and therefore the pairs per task.
_SET_WEIGHT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are near duplicates.

    The last two fields control task size and do not affect the result. For inputs of tens of gigabytes or more, blocks
    grow to at most 16 times `block_bytes`.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 2 * 1024 * 1024
    grove_weight: int = 384 * _SET_WEIGHT

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Unmatched rows get their own id. Rows that share an id are separate documents, and null ids sort last.
    """
    labelled = _with_leaders(docs, similarity)
    return labelled.selectExpr(
        "key.doc_id", "size as n_shingles", "leader.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, unchanged. Rows with equal id and text are deduplicated."""
    is_representative = F.bool_or(F.col("key") == F.col("leader")).alias("leads")
    by_key = (
        _with_leaders(docs, similarity)
        .groupBy("key")
        .agg(is_representative, F.count("*").alias("n_rows"))
    )
    duplicate_keys = measure(
        by_key.filter("not leads or n_rows > 1").drop("n_rows"),
        n_repeated=F.count_if("leads"),
    )
    keyed_docs = docs.select(pack_row(docs), _build_document_key(text_digest("text")))
    deduplicated = keyed_docs.join(duplicate_keys.for_join(), "key", "left_anti")
    if duplicate_keys.metrics["n_repeated"]:
        exact_duplicates = keyed_docs.join(
            duplicate_keys.for_join().filter("leads"), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            keep_first(exact_duplicates, ["key"], [F.hash(F.to_json("row"))])
        )
    return deduplicated.select("row.*")


def _build_document_key(digest: Column) -> Column:
    """Build a key that identifies and orders documents, even when ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", digest.alias("digest")
    ).alias("key")


@leaves_only_its_result
def _with_leaders(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, shingle set `size` and `leader`, the smallest key in its connected component.

    Runtime is linear in the size of a near-duplicate cluster. First, every set probes its own bucket and the first
    bucket of each shingle in its prefix, which connects most of the cluster. Then only the sets still outside a
    shingle's largest component probe that shingle's other buckets.
    """
    members, sets = build_shingle_sets(
        docs, similarity.n_words, similarity.ratio, similarity.block_bytes
    )
    candidates = _CandidateSets(sets, similarity)
    components = measure(
        connected_components(
            candidates.walk(
                candidates.first_visits(),
                _build_spanning_edges,
                "a long, b long",
                at_home=True,
            )
        )
    )
    postings = lookup(
        candidates.postings.withColumn("node", F.col("set_id")), components, "node"
    )
    probes = measure(candidates.further_visits(_exclude_largest_component(postings)))
    if probes.count:
        edges = candidates.walk(
            probes.rows, _build_spanning_edges, "a long, b long", at_home=False
        )
        components = measure(connected_components(edges.union(components.rows)))

    set_components = lookup(
        sets.select(F.col("set_id").alias("node"), "digest", "size"), components, "node"
    )
    by_digest = measure(
        set_components.select(
            "digest", "size", F.coalesce("component", "node").alias("component")
        )
    )
    labelled = materialize(
        lookup(members, by_digest, "digest").select(
            _build_document_key(F.col("digest")), "size", "component"
        )
    )
    component_stats = (
        labelled.filter("size > 0")
        .groupBy("component")
        .agg(F.min("key").alias("least"), F.count("*").alias("n"))
    )
    with_min_key = lookup(
        labelled, measure(component_stats.filter("n > 1").drop("n")), "component"
    )
    return with_min_key.select(
        "key", "size", F.coalesce("least", "key").alias("leader")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    Pairs have `doc_id`, `other_id` (the larger) and `jaccard`, with each text represented by its smallest id. The mapping
    has `doc_id` and `representative_id`. The number of pairs is quadratic in the size of a near-duplicate cluster; use
    `find_near_duplicate_groups` unless the pairs themselves are needed.
    """
    members, sets = build_shingle_sets(
        docs, similarity.n_words, similarity.ratio, similarity.block_bytes
    )
    candidates = _CandidateSets(sets, similarity)
    probes = (
        candidates.first_visits()
        .union(candidates.further_visits(candidates.postings, only_earlier=True))
        .distinct()
    )
    edges = candidates.walk(
        probes, _build_all_edges, "a long, b long, jaccard double", at_home=True
    )
    representatives = measure(
        members.groupBy("digest").agg(F.min("doc_id").alias("representative_id"))
    )
    id_mapping = sets.join(representatives.rows, "digest").select(
        "set_id", "representative_id"
    )
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, measure(id_mapping.toDF(endpoint, f"{endpoint}_id")), endpoint
        )
    id_cols = F.least("a_id", "b_id").alias("doc_id"), F.greatest("a_id", "b_id").alias(
        "other_id"
    )
    return edges.select(*id_cols, "jaccard"), lookup(
        members, representatives, "digest"
    ).drop("digest")


class _CandidateSets:
    """Candidate sets for the similarity join, each assigned to a bucket (its `home`)."""

    def __init__(self, sets: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        self._sets = sets.filter(F.col("shingles").isNotNull())
        weight = (F.size("shingles") + _SET_WEIGHT).alias("weight")
        order = ["anchor", "second_anchor", "set_id"]
        weighted_sets = self._sets.select(F.lit(0).alias("all"), *order, weight)
        prefix_sums = with_exclusive_prefix_sum(
            weighted_sets, "before", F.col("weight"), "all", order
        )
        bucket_id = F.expr(f"before div {similarity.grove_weight}").alias("home")
        self._homes = measure(prefix_sums.select("set_id", "weight", bucket_id))
        self.postings = self._postings_away_from_first_grove()

    def _postings_away_from_first_grove(self) -> DataFrame:
        """Return a posting for each shingle in a set's prefix that is also in a prefix in an earlier bucket, `first`.

        `reach` is the size of the largest set that can match this one if they share no rarer shingle.
        """
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice(
            "shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int")
        ).alias("prefix")
        prefixes = self._sets.select(
            "set_id", "size", F.size("shingles").cast("long").alias("n_shared"), prefix
        )
        postings = lookup(prefixes, self._homes, "set_id").select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        max_match_size = F.expr(
            f"(n_shared - place) * {numerator + denominator} div {numerator} - size"
        ).alias("reach")
        postings = postings.select(
            "shingle", "set_id", "home", "weight", "size", max_match_size
        )
        bucket_ranges = postings.groupBy("shingle").agg(
            F.min("home").alias("first"), F.max("home").alias("last")
        )
        multi_bucket_shingles = measure(
            bucket_ranges.filter("first < last").drop("last")
        )
        return materialize(
            lookup(postings, multi_bucket_shingles, "shingle").filter("first < home")
        )

    def first_visits(self) -> DataFrame:
        return self.postings.select(
            "set_id", "weight", F.col("first").alias("grove")
        ).distinct()

    def further_visits(
        self, postings: DataFrame, only_earlier: bool = False
    ) -> DataFrame:
        """Return probes for the buckets, other than each shingle's first, where these postings may have a match."""
        bucket_stats = self.postings.groupBy(
            "shingle", F.col("home").alias("grove")
        ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
        probe_postings = measure(
            postings.select("shingle", "set_id", "home", "weight", "size", "reach")
        )
        size_compatible = join_many(bucket_stats, probe_postings, "shingle").filter(
            "least_size <= reach and size <= most_reach"
        )
        cross_bucket_probes = size_compatible.filter(
            "grove < home" if only_earlier else "grove != home"
        )
        return cross_bucket_probes.select("set_id", "weight", "grove").distinct()

    def walk(
        self, probes: DataFrame, build_edges: Callable, schema: str, at_home: bool
    ) -> DataFrame:
        """Match probe sets against their target buckets. If `at_home` is set, also self-join each bucket.

        Buckets with many probes are salted (the `party` column) across several tasks, each with its own copy of the trie.
        """
        probes = materialize(probes)
        n_salts = F.ceil(F.sum("weight") / self._similarity.grove_weight).alias(
            "n_parties"
        )
        salt_counts = measure(probes.groupBy("grove").agg(n_salts))
        salt = F.pmod(F.xxhash64("set_id"), "n_parties").alias("party")
        probe_side = lookup(probes, salt_counts, "grove").select(
            "set_id", "grove", salt, F.lit(False).alias("is_stored")
        )
        build_side = lookup(
            self._homes.rows.withColumnRenamed("home", "grove"), salt_counts, "grove"
        )
        build_side = (
            build_side.fillna({"n_parties": 1}) if at_home else build_side.dropna()
        )
        salt = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("n_parties") - 1)
        ).alias("party")
        assignments = measure(
            build_side.select(
                "set_id", "grove", salt, F.lit(True).alias("is_stored")
            ).union(probe_side)
        )
        ratio = self._similarity.ratio

        def match_group(sets: pa.Table) -> pa.Table:
            is_stored = sets["is_stored"].to_numpy()
            is_probe = ~is_stored | (at_home and sets["party"][0].as_py() == 0)
            elements, lengths = (
                func(sets["shingles"]).to_numpy()
                for func in (pc.list_flatten, pc.list_value_length)
            )
            sizes = sets["size"].to_numpy()
            return build_edges(
                sets,
                find_similar_sets(
                    elements,
                    lengths,
                    sizes,
                    *map(np.flatnonzero, (is_stored, is_probe)),
                    ratio,
                ),
            )

        assigned_sets = self._sets.select("set_id", "size", "shingles").join(
            assignments.for_join(), "set_id"
        )
        return assigned_sets.groupBy("grove", "party").applyInArrow(match_group, schema)


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    """Return postings outside their shingle's largest component. At least one set of each unconnected pair remains."""
    postings = postings.withColumn("component", F.coalesce("component", "set_id"))
    sizes = postings.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(
        F.max_by("component", "count").alias("largest"), F.count("*").alias("n")
    )
    return lookup(
        postings, measure(largest.filter("n > 1").drop("n")), "shingle"
    ).filter("component != largest")


def _build_spanning_edges(sets: pa.Table, found: Iterator[tuple]) -> pa.Table:
    """Reduce the matches to at most one edge per set while preserving their connected components."""
    roots = np.arange(len(sets))
    for stored_index, probe_indices, _ in found:
        matched_roots = roots[probe_indices]
        if (matched_roots != roots[stored_index]).any():
            roots[np.isin(roots, matched_roots)] = roots[stored_index]
    non_roots = np.flatnonzero(roots != np.arange(len(sets)))
    return pa.table(
        {
            "a": sets["set_id"].take(non_roots),
            "b": sets["set_id"].take(roots[non_roots]),
        }
    )


def _build_all_edges(sets: pa.Table, found: Iterator[tuple]) -> pa.Table:
    triples = [np.stack(np.broadcast_arrays(*match)) for match in found]
    stored, probes, overlaps = np.concatenate(
        [np.empty((3, 0), np.int64), *triples], axis=1
    )
    ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    jaccard = overlaps / (sizes[stored] + sizes[probes] - overlaps)
    # Pairs within the same bucket are found in both directions, so keep only one.
    keep_mask = ~sets["is_stored"].to_numpy()[probes] | (stored < probes)
    return pa.table({"a": ids[stored], "b": ids[probes], "jaccard": jaccard}).filter(
        keep_mask
    )

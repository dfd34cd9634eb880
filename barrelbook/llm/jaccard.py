"""Cluster near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Shingles are ordered globally, rarest first. The ordering is split into fragments, and each set is
partitioned along the same boundaries. A pair's overlap is computed separately for each fragment and
then summed (vertical partitioning: Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017). Four steps prune candidate pairs without losing any match:

1. Identical shingle sets are deduplicated.
2. A set is dropped if too few hashes in its probe (its smallest hashes) appear in other probes.
3. Prefix filtering: two sets can only match if their prefixes in the global order share a shingle.
4. Each set is first compared with one leader per prefix shingle. Remaining pairs are compared only
   if those matches leave them in different clusters, so thousands of near-duplicates cost
   thousands of comparisons, not millions.

Shingles are compared by their 57-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.batches import (
    split_batches,
    lengths_to_offsets,
    find_run_offsets,
    make_sliced_udf,
)
from barrelbook.llm.documents import (
    ROW_KEY_SCHEMA,
    read_documents,
    row_key,
    sanitize_text,
    join_results,
)
from barrelbook.llm.hashing import mix64, roll
from barrelbook.llm.staging import Stage, staging
from barrelbook.llm.words import split_words
from barrelbook.operators.graphs import connected_components
from barrelbook.session import reliable_checkpoint

# A shingle's rank is the logarithm of its frequency, followed by this many bits of its hash.
HASH_BITS = 57
# Each frequency band is split into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 2
# Probe length is the number of shingles a matching set may lack, plus one per this many shingles.
SHINGLES_PER_EXTRA_PROBE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard similarity for a match in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match another set."""
        return F.ceil(size * self.percent / 100)

    def is_met(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold given ``left_size`` and ``right_size``."""
        return 100 * overlap >= self.percent * (
            F.col("left_size") + F.col("right_size") - overlap
        )


class SimilarityJoinResult(NamedTuple):
    """Matching ``pairs`` of distinct sets, and the documents that are ``members`` of each set."""

    pairs: DataFrame
    members: DataFrame


def similarity_join(
    documents: DataFrame, config: SimilarityConfig | None = None
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets, for when cluster labels are not enough.

    Each set is identified by its smallest ``doc_id``, which is its members' ``representative_id``.
    Pairs have ``left_id``, ``right_id``, ``overlap`` and ``jaccard`` columns. The pair count grows
    quadratically with a text's near-duplicates; ``cluster_documents`` avoids enumerating them.
    Edge cases are handled as in that function; a document without words is its own representative.
    """
    config = config or SimilarityConfig()
    with staging(documents.sparkSession) as stage:
        rows, sets, ordered_sets = _build_ordered_sets(documents, config, stage)
        prefixes = _extract_prefixes(ordered_sets, config)
        prefix_matches = _prefix_columns(prefixes, "left").join(
            _prefix_columns(prefixes, "right"), "rank"
        )
        pairs = _verify_pairs(
            _filter_candidate_pairs(prefix_matches, config),
            stage(_split_into_fragments(ordered_sets)),
            config,
        )
        for side in ("left", "right"):
            doc_ids = sets.select("set_id", "row_key.doc_id").toDF(f"{side}_id", side)
            pairs = pairs.join(doc_ids, f"{side}_id")
        pairs = pairs.withColumn(
            "ends", F.sort_array(F.array("left", "right"))
        ).selectExpr(
            "ends[0] AS left_id",
            "ends[1] AS right_id",
            "overlap",
            "overlap / (left_size + right_size - overlap) AS jaccard",
        )
        members = rows.join(
            sets.selectExpr("digest", "row_key AS first"), "digest", "left"
        )
        representative = F.coalesce("first", "row_key")["doc_id"].alias(
            "representative_id"
        )
        members = members.select("row_key.doc_id", representative)
        return SimilarityJoinResult(
            reliable_checkpoint(pairs), reliable_checkpoint(members)
        )


def cluster_documents(
    documents: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (its cluster's lowest ``doc_id``).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    produces one shingle. A null text, or one without words, has no shingles and matches nothing.
    Duplicate rows are preserved. Documents with a null id can match, but never supply a cluster's
    id. The threshold is inclusive. Long texts are not truncated, other columns are ignored, and
    empty input produces an empty result.
    """
    clusters = _assign_clusters(documents, config or SimilarityConfig())
    return clusters.selectExpr(
        "row_key.doc_id", "n_shingles", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster (see ``cluster_documents``).

    All columns are preserved, regardless of name. Ties on both id and text are broken arbitrarily.
    """
    clusters = _assign_clusters(documents, config or SimilarityConfig())
    representatives = clusters.filter("row_key = keeper").groupBy("row_key").count()
    retained_rows = join_results(documents, representatives).filter(
        F.isnotnull("count")
    )
    if representatives.filter("count > 1").isEmpty():
        return retained_rows.select("row.*")
    return retained_rows.dropDuplicates(["row_key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents in ``data_dir`` by 5-word shingles at a Jaccard threshold of 0.8."""
    return cluster_documents(read_documents(spark, data_dir))


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and cluster representative key (``keeper``)."""
    with staging(documents.sparkSession) as stage:
        rows, sets, ordered_sets = _build_ordered_sets(documents, config, stage)
        roots = _find_connected_components(ordered_sets, config, stage)
        sets = sets.join(roots, sets.set_id == roots.node, "left")
        sets = stage(
            sets.select("digest", "row_key", F.coalesce("root", "set_id").alias("root"))
        )
        representatives = stage(
            sets.groupBy("root").agg(_min_row_key().alias("keeper"))
        )
        labels = sets.join(representatives, "root").select("digest", "keeper")
        labelled = rows.join(labels, "digest", "left")
        representative = F.coalesce("keeper", "row_key").alias("keeper")
        return reliable_checkpoint(
            labelled.select(
                "row_key", F.col("size").alias("n_shingles"), representative
            )
        )


def _build_ordered_sets(
    documents: DataFrame, config: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set summaries, the distinct sets, and the candidate sets' ranked shingles."""
    texts = documents.select(row_key(), sanitize_text())
    rows = stage(_compute_probes(texts, config))
    sets = rows.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(_min_row_key().alias("row_key"), F.first("probe").alias("probe"))
    sets = stage(sets.withColumn("set_id", F.monotonically_increasing_id()))

    candidates = stage(_filter_by_probe_overlap(sets, config))
    candidate_texts = (
        texts.join(candidates, "row_key").select("set_id", "text").distinct()
    )
    shingles = stage(
        candidate_texts.select("set_id", _shingle_hashes(config).alias("shingles"))
    )
    return rows, sets, stage(_rank_shingles(shingles, config, stage))


def _min_row_key() -> Column:
    """Aggregate to the row key with the smallest id, ordering nulls last."""
    return F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]


def _compute_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than n words still produces a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n - 1), 0)
    hashes = padded
    for shift in range(1, n):
        hashes = roll(hashes[:-1], padded[shift:])
    hashes = (mix64(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    sets = []
    for start, count in zip(
        lengths_to_offsets(counts + n - 1)[:-1], counts, strict=True
    ):
        shingles = np.sort(hashes[start : start + max(count - n + 1, min(count, 1))])
        sets.append(shingles[find_run_offsets(shingles)[:-1]])
    return sets


def _shingle_hashes(config: SimilarityConfig) -> Column:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_shingle_sets(texts, config.words), pa.list_(pa.int64())
        )

    return make_sliced_udf(shingle_texts, "array<bigint>")(F.col("text"))


def _compute_probes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``probe`` (smallest hashes) of each row's set."""

    def extract_probe(shingles: np.ndarray) -> np.ndarray:
        max_missing = len(shingles) * (100 - config.percent) // 100
        return shingles[: max_missing - (-len(shingles) // SHINGLES_PER_EXTRA_PROBE)]

    def compute_batch_probes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _compute_shingle_sets(batch["text"], config.words)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "probe": pa.array(
                        [extract_probe(shingles) for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    schema = f"{ROW_KEY_SCHEMA}, size bigint, digest binary, probe array<bigint>"
    return texts.mapInArrow(compute_batch_probes, schema)


def _filter_by_probe_overlap(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the sets whose probe overlaps other probes enough for a match to be possible.

    If two matching sets each have k extra probe slots, both probes contain their k smallest shared
    shingles.
    """
    hashes = sets.select("set_id", F.explode("probe").alias("shingle"))
    shingle_counts = hashes.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.max("set_id").alias("set_id")
    )
    unshared_counts = (
        shingle_counts.filter("sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("alone"))
    )
    min_shared = F.ceil(config.least_overlap(F.col("size")) / SHINGLES_PER_EXTRA_PROBE)
    unshared_limits = sets.select(
        "set_id", "row_key", (F.size("probe") - min_shared).alias("spare")
    )
    candidates = unshared_limits.join(unshared_counts, "set_id", "left").filter(
        "nvl(alone, 0) <= spare"
    )
    return candidates.select("set_id", "row_key")


def _rank_shingles(
    sets: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return each set's ``size`` and the sorted ``ranks`` of shingles it shares with other sets."""
    size = F.size("shingles").cast("bigint").alias("size")
    exploded = sets.select("set_id", size, F.explode("shingles").alias("shingle"))
    frequency_band = F.shiftleft(F.floor(F.log2("count")), HASH_BITS)
    shared = exploded.groupBy("shingle").count().filter("count > 1")
    shingle_ranks = stage(
        shared.select("shingle", (frequency_band + F.col("shingle")).alias("rank"))
    )
    ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
    ordered_sets = (
        exploded.join(shingle_ranks, "shingle").groupBy("set_id", "size").agg(ranks)
    )
    return ordered_sets.filter(F.size("ranks") >= config.least_overlap(F.col("size")))


def _extract_prefixes(ordered_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``rank`` of each shingle that could be a set's first in common with a match.

    ``rest`` counts the shingles from that position onward, which is an upper bound on the overlap.
    """
    prefix = F.slice(
        "ranks", 1, F.size("ranks") - config.least_overlap(F.col("size")) + 1
    )
    remaining = (F.size("ranks") - F.col("place")).cast("bigint").alias("rest")
    exploded = ordered_sets.select("*", F.posexplode(prefix).alias("place", "rank"))
    return exploded.select("rank", "set_id", "size", remaining)


def _find_connected_components(
    ordered_sets: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Map each matched set (``node``) to its component's ``root``, omitting the roots' own rows."""
    prefixes = _extract_prefixes(ordered_sets, config)
    fragments = stage(_split_into_fragments(ordered_sets))

    # The leader is the set with the fewest rarer shingles, as it is closest to what the rest share.
    leader = F.max(F.struct(F.col("rest") / F.col("size"), "set_id", "size", "rest"))
    leaders = prefixes.groupBy("rank").agg(leader.alias("leader"))
    leaders = stage(
        leaders.select("rank", "leader.set_id", "leader.size", "leader.rest")
    )
    with_leader = _prefix_columns(prefixes, "left").join(
        _prefix_columns(leaders, "right"), "rank"
    )
    leader_pairs = stage(_filter_candidate_pairs(with_leader, config))
    roots = connected_components(
        _verify_pairs(leader_pairs, fragments, config).select(leader_pairs.columns)
    )

    labelled = prefixes.join(roots, prefixes.set_id == roots.node, "left")
    labelled = stage(
        labelled.select(*prefixes.columns, F.coalesce("root", "set_id").alias("root"))
    )
    remaining_pairs = _filter_candidate_pairs(
        _find_cross_cluster_pairs(labelled, stage), config
    ).join(leader_pairs, leader_pairs.columns, "anti")
    new_edges = stage(
        _verify_pairs(stage(remaining_pairs), fragments, config).select(
            leader_pairs.columns
        )
    )
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _find_cross_cluster_pairs(prefixes: DataFrame, stage: Stage) -> DataFrame:
    """Find pairs of sets that share a prefix shingle but have a different ``root``.

    One side of the join excludes the shingle's largest cluster, so it is never joined to itself.
    """
    clusters = prefixes.groupBy("rank", "root").count().groupBy("rank")
    clusters = clusters.agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("groups")
    )
    shared_prefixes = stage(
        prefixes.join(stage(clusters.filter("groups > 1").drop("groups")), "rank")
    )
    outside_largest = shared_prefixes.filter("root <> largest")
    pairs = _prefix_columns(outside_largest, "left").join(
        _prefix_columns(shared_prefixes, "right"), "rank"
    )
    return pairs.filter("right_root = right_largest OR left_root < right_root")


def _prefix_columns(prefixes: DataFrame, side: str) -> DataFrame:
    non_key_columns = [name for name in prefixes.columns if name != "rank"]
    return prefixes.withColumnsRenamed(
        {name: f"{side}_{name}" for name in non_key_columns}
    )


def _filter_candidate_pairs(
    prefix_matches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep distinct pairs whose overlap upper bound meets the threshold (positional filtering)."""
    candidates = prefix_matches.filter(
        config.is_met(F.least("left_rest", "right_rest"))
    )
    id_columns = "left_set_id", "right_set_id"
    pairs = candidates.select(
        F.least(*id_columns).alias("left_id"), F.greatest(*id_columns).alias("right_id")
    )
    return pairs.filter("left_id <> right_id").distinct()


def _split_into_fragments(ordered_sets: DataFrame) -> DataFrame:
    """Partition each set into one non-empty ``part`` per ``fragment`` of the global order."""

    def get_fragment_id(rank: Column) -> Column:
        return F.shiftright(rank, HASH_BITS - FRAGMENT_BITS)

    fragment = F.explode(F.array_distinct(F.transform("ranks", get_fragment_id)))
    part = F.filter("ranks", lambda rank: get_fragment_id(rank) == F.col("fragment"))
    parts = ordered_sets.withColumn("fragment", fragment).withColumn("part", part)
    return parts.select("set_id", "size", "fragment", "part")


def _verify_pairs(
    pairs: DataFrame, fragments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
    left = fragments.toDF("left_id", "left_size", "fragment", "left_part")
    right = fragments.toDF("right_id", "right_size", "fragment", "right_part")
    partial_overlap = F.size(F.array_intersect("left_part", "right_part"))
    return (
        pairs.join(left, "left_id")
        .join(right, ["right_id", "fragment"])
        .groupBy("left_id", "right_id", "left_size", "right_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(config.is_met(F.col("overlap")))
    )

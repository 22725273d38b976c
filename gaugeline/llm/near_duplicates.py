"""Cluster near-duplicate documents using MinHash and banded locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket produces a star of candidate pairs: its most central member with each of the others.
   That is one pair per member regardless of bucket size, and each is verified on the full shingle sets.
3. Members that did not match their centre may still match each other. Those that share too few
   shingles with other groups are pruned, so a common passage does not trigger all-pairs comparisons
   among the documents containing it. The rest are used as centres in turn, in tasks that each process
   two size-bounded blocks of the star and return only the edges that merge two groups.

Bucket sizes are not capped, so a pair is missed only if its documents share no bucket. With the default
bands, the false negative rate is 2 in 100,000 at a similarity of 0.75, and 1 in 10 million at 0.8.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import lengths_to_offsets, intersection_size
from gaugeline.llm.batches import BATCH_BYTES, to_utf8_bytes, map_texts
from gaugeline.llm.minhash import band_keys
from gaugeline.llm.pairs import select_texts_with_id, iter_pair_batches, with_both_texts
from gaugeline.llm.words import SHINGLE_WORDS, shingle_sets
from gaugeline.plans.components import connected_components, with_component
from gaugeline.plans.scratch import Scratch, materialize
from gaugeline.plans.skew import join_summary, repartition_by_key

_BLOCK_SHINGLES, _BLOCK_DOCUMENTS = 2**17, 2**9
_CELL = ["other_id", "first_block", "second_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 40
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                f"percent must be from 1 to 100 and the other settings positive: {self}"
            )

    def links(
        self, n_shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes with ``n_shared`` common shingles meet the Jaccard threshold."""
        return (n_shared > 0) & (
            100 * n_shared >= self.percent * (size + other_size - n_shared)
        )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


def _compute_sketches(similarity: SimilarityConfig, texts: list[bytes]) -> pa.Array:
    hash_sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.fromiter(map(len, hash_sets), np.int64)
    digests = pa.array(
        [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets], pa.binary()
    )
    keys = band_keys(hash_sets, similarity.bands, similarity.rows)[sizes > 0]
    buckets = _to_list_array(keys.ravel(), (sizes > 0) * similarity.bands)
    return pa.StructArray.from_arrays(
        [sizes, digests, buckets], ["n_shingles", "digest", "buckets"]
    )


def _shingle_lists(similarity: SimilarityConfig, texts: list[bytes]) -> pa.Array:
    hash_sets = shingle_sets(texts, similarity.shingle_words)
    return _to_list_array(
        np.concatenate(hash_sets), np.fromiter(map(len, hash_sets), np.int64)
    )


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in iter_pair_batches(batches, 2 * BATCH_BYTES):
        sides = (
            shingle_sets(to_utf8_bytes(pairs[name]), similarity.shingle_words)
            for name in ("text", "other_text")
        )
        counts = np.array(
            [
                (intersection_size(left, right), len(left), len(right))
                for left, right in zip(*sides)
            ]
        )
        yield pairs.select(["doc_id", "other_id", "mates"]).append_column(
            "linked", similarity.links(*counts.T)
        )


def _link_remaining_groups(similarity: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Compare each ``outsider`` row with all members on full shingle sets, and return one edge per group merge."""
    hash_sets = shingle_sets(to_utf8_bytes(members["text"]), similarity.shingle_words)
    ids = members["doc_id"].to_numpy()
    groups = members["group"].to_numpy().copy()
    sizes = np.fromiter(map(len, hash_sets), np.int64)
    vocabulary, shingle_ids = np.unique(np.concatenate(hash_sets), return_inverse=True)
    bounds, edges = lengths_to_offsets(sizes), []
    for centre in np.flatnonzero(members["outsider"].to_numpy()):
        in_centre = np.zeros(len(vocabulary), bool)
        in_centre[shingle_ids[bounds[centre] : bounds[centre + 1]]] = True
        n_shared = np.diff(lengths_to_offsets(in_centre[shingle_ids])[bounds])
        matched = np.flatnonzero(
            similarity.links(n_shared, sizes, sizes[centre])
            & (groups != groups[centre])
        )
        merged_groups, first_indices = np.unique(groups[matched], return_index=True)
        edges += [(doc_id, ids[centre]) for doc_id in ids[matched[first_indices]]]
        groups[np.isin(groups, merged_groups)] = groups[centre]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, size`` for buckets with more than one document."""
    entries = representatives.select(F.explode("buckets").alias("bucket"), "doc_id")
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return join_summary(entries, sizes, "bucket")


def _star_edges(members: DataFrame) -> DataFrame:
    """Return ``doc_id, other_id, mates``, pairing each member with its bucket's centre.

    The centre is the member with the most collisions across all buckets. For near duplicates this is
    the original document in every band, so their buckets collapse into a single star.
    """
    collision_counts = members.groupBy("doc_id").agg(
        F.sum(F.col("size") - 1).alias("mates")
    )
    centre = F.max(F.struct("mates", F.col("doc_id").alias("other_id"))).alias("centre")
    edges = join_summary(
        members,
        members.join(collision_counts, "doc_id").groupBy("bucket").agg(centre),
        "bucket",
    )
    return (
        edges.select("doc_id", "centre.*")
        .filter(F.col("doc_id") != F.col("other_id"))
        .distinct()
    )


def _filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one ``group``."""
    key_flags = rows.groupBy(key).agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    return join_summary(rows, key_flags.filter("several"), key, "left_semi")


def _find_unresolved_stars(stars: DataFrame) -> DataFrame:
    """Return ``other_id, doc_id, group`` for stars whose members are not all known to be connected.

    A document's group is the most central document it matches, or the document itself if it has no match.
    """
    groups = (
        stars.filter("linked")
        .groupBy("doc_id")
        .agg(F.max(F.struct("mates", "other_id")).alias("best"))
    )
    members = stars.join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("best.other_id", "doc_id")
    )
    return _filter_multi_group_keys(
        members.select("other_id", "doc_id", "group"), "other_id"
    )


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could match another group, with their shingle count as ``size``.

    Such a match requires at least ``percent`` of a document's shingles to occur in the other document,
    and therefore in another group. Pruning documents below that threshold loses no edges.
    """
    unresolved_texts = texts.join(
        members.select("doc_id", "group").distinct().hint("shuffle_hash"), "doc_id"
    )
    shingles = map_texts(
        F.col("text"), partial(_shingle_lists, similarity), "array<bigint>"
    )
    shingled = unresolved_texts.select("doc_id", "group", shingles.alias("shingles"))
    entries = shingled.select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    by_document = _filter_multi_group_keys(entries, "shingle").groupBy("doc_id")
    counts = by_document.agg(
        F.min("size").cast("bigint").alias("size"), F.count("*").alias("shared")
    )
    return members.join(
        counts.filter(100 * F.col("shared") >= similarity.percent * F.col("size")),
        "doc_id",
    )


def _explode_to_block_pairs(members: DataFrame) -> DataFrame:
    """Hash-partition each star's members into blocks, and replicate them for every block pair to be compared.

    The ``outsider`` blocks come first, followed by the largest group's blocks, which need not be compared
    with each other.
    """
    weight = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_DOCUMENTS))
    layouts = (
        members.groupBy("other_id", "group")
        .agg(F.sum(weight).alias("bulk"))
        .groupBy("other_id")
        .agg(
            F.max(F.struct("bulk", "group"))["group"].alias("largest"),
            F.ceil(F.sum("bulk") - F.max("bulk")).alias("outer"),
            F.ceil(F.max("bulk")).alias("inner"),
        )
    )
    outside_largest = (F.col("group") != F.col("largest")).alias("outsider")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(outside_largest, F.pmod(doc_hash, n_outer)).otherwise(
        n_outer + F.pmod(doc_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
    )
    replicated = join_summary(
        members, layouts.filter("outer > 0"), "other_id"
    ).withColumn("partner", F.explode(paired_blocks))
    block_pair = F.least(block, "partner").alias("first_block"), F.greatest(
        block, "partner"
    ).alias("second_block")
    return replicated.filter(F.col("partner") != block).select(
        "other_id", *block_pair, "doc_id", "group", outside_largest
    )


def _build_similarity_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return enough verified ``doc_id, other_id`` edges to connect every component."""
    nonempty = sketches.filter("n_shingles > 0")
    representatives = nonempty.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.first("buckets").alias("buckets")
    )
    exact_edges = join_summary(
        nonempty.select("digest", "doc_id"), representatives, "digest"
    ).select("doc_id", "other_id")

    members = scratch.store(
        _bucket_members(representatives.withColumnRenamed("other_id", "doc_id"))
    )
    texts = scratch.store(
        texts.join(members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    )
    pairs = with_both_texts(_star_edges(members), texts)
    verified_schema = "doc_id bigint, other_id bigint, mates bigint, linked boolean"
    stars = scratch.store(
        pairs.mapInArrow(partial(_verify_candidate_pairs, similarity), verified_schema)
    )

    candidates = scratch.store(
        _filter_link_candidates(
            scratch.store(_find_unresolved_stars(stars)), texts, similarity
        )
    )
    block_pairs = repartition_by_key(
        texts.join(_explode_to_block_pairs(candidates).hint("shuffle_hash"), "doc_id"),
        *_CELL,
    ).groupBy(*_CELL)
    cross_group_edges = block_pairs.applyInArrow(
        lambda members: _link_remaining_groups(similarity, members),
        "doc_id bigint, other_id bigint",
    )
    edges = exact_edges.union(
        stars.filter("linked").select("doc_id", "other_id")
    ).union(cross_group_edges)
    return scratch.store(edges.filter(F.col("doc_id") != F.col("other_id")))


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.
    Words are split on ASCII whitespace, with A-Z lower-cased, and texts are never truncated.

    A null text or one without words has no shingles and matches nothing. A text shorter than a shingle
    forms a single shingle. The ``percent`` threshold is inclusive. Rows with a null id are dropped,
    and rows with the same id share a component. Empty input produces empty output.
    """
    texts = select_texts_with_id(docs)
    sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketch = map_texts(
        F.col("text"), partial(_compute_sketches, similarity), sketch_schema
    )
    with Scratch(docs.sparkSession, "minhash") as scratch:
        sketches = scratch.store(
            texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        components = connected_components(
            _build_similarity_edges(sketches, texts, similarity, scratch), scratch
        )
        result = with_component(sketches, "doc_id", components).select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            (F.col("doc_id") == F.col("component")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each document that :func:`near_duplicate_components` keeps."""
    kept_ids = (
        near_duplicate_components(docs, similarity).filter("kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    sort_key = F.struct(F.col("row.text").isNull(), "row.text")
    return (
        rows.groupBy("doc_id")
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )

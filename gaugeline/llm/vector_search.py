"""Exact top-k search over integer vectors, with coarse-to-fine pruning by segment statistics.

Vectors are split into segments, and each segment of length l is summarized by its mean m and standard
deviation s. The sum of l * ((m - m')^2 + (s - s')^2) is a lower bound on the squared distance between two
vectors. Since the norms are known, this also gives an upper bound on the inner product: the sum of
l * (m * m' + s * s'). Finer segments give tighter bounds, and only candidates that pass every bound are
scored exactly.

Queries and candidates are counted and hash-partitioned into blocks of bounded size. Each pair of blocks
is processed as one group that returns k rows per query, so no vectors are broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.arrays import concat_ranges
from gaugeline.options import require_positive
from gaugeline.plans.skew import repartition_by_key

BLOCK_VALUES = 2**19

_FINEST_SEGMENT, _REFINEMENT = 2, 4
_QUERY_TILE, _LARGEST_CANDIDATE_TILE = 512, 1024
_GATHERED_VALUES = 2**18
# When more than this fraction of a tile is unpruned, one matrix product is cheaper than gathering the pairs.
_DENSE_SHARE = 1 / 32
# Tolerance, relative to the product of the norms, that relaxes a bound well beyond any floating-point error.
_ROUNDING = 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so the inner product of two rows is the upper bound."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(len(vectors), -1, segment_length)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class _VectorBlock:
    """Vectors sorted by id and zero-padded to ``dim``, with their segment statistics from coarse to fine."""

    def __init__(self, table: pa.Table, dim: int):
        table = table.sort_by("id")
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        self.ids = table["id"].to_numpy()
        self.vectors = np.zeros((len(table), dim), np.int64)
        self.vectors.flat[concat_ranges(np.arange(len(table)) * dim, lengths)] = (
            pc.list_flatten(table["vector"]).to_numpy()
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        num_levels = max(1, math.ceil(math.log(dim / _FINEST_SEGMENT, _REFINEMENT)))
        self.levels = [
            segment_statistics(self.vectors, _FINEST_SEGMENT * _REFINEMENT**n)
            for n in range(num_levels)[::-1]
        ]


def _pairwise_inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[row]`` and ``right[column]`` for each index pair."""
    result = np.empty(len(rows), left.dtype)
    chunk_size = max(1, _GATHERED_VALUES // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        result[chunk] = np.einsum("ij,ij->i", left[rows[chunk]], right[columns[chunk]])
    return result


def _exact_scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    scores = _pairwise_inner_products(
        queries.vectors, rows, candidates.vectors, columns
    )
    for pair in np.flatnonzero(
        queries.norms[rows] * candidates.norms[columns] > _LONG.max / 2
    ):
        unclamped_score = queries.vectors[rows[pair]].astype(
            object
        ) @ candidates.vectors[columns[pair]].astype(object)
        scores[pair] = min(max(unclamped_score, _LONG.min), _LONG.max)
    return scores


def _prune_candidate_pairs(
    queries: _VectorBlock, candidates: _VectorBlock, tile: slice, kth_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-candidate pairs in ``tile`` that pass every bound."""
    thresholds = (
        kth_scores + 1 - _ROUNDING * (queries.norms * candidates.norms[tile].max() + 1)
    )
    pair_mask = queries.ids[:, None] != candidates.ids[tile]
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        if np.count_nonzero(pair_mask) > _DENSE_SHARE * pair_mask.size:
            pair_mask &= query_stats @ candidate_stats[tile].T >= thresholds[:, None]
        else:
            rows, columns = np.nonzero(pair_mask)
            pair_mask[rows, columns] = (
                _pairwise_inner_products(
                    query_stats, rows, candidate_stats[tile], columns
                )
                >= thresholds[rows]
            )
    rows, columns = np.nonzero(pair_mask)
    return rows, columns + tile.start


def _search_top_k(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    """Find each query's top ``k``. Candidates are scanned in id order, so later ones must exceed the k-th score."""
    rows = columns = scores = np.empty(0, np.int64)
    kth_scores = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        tile = slice(start, start + min(start + k + 1, _LARGEST_CANDIDATE_TILE))
        new_rows, new_columns = _prune_candidate_pairs(
            queries, candidates, tile, kth_scores
        )
        new_scores = _exact_scores(queries, new_rows, candidates, new_columns)
        meets_threshold = new_scores >= kth_scores[new_rows]
        rows, columns, scores = np.hstack(
            [
                [rows, columns, scores],
                [
                    new_rows[meets_threshold],
                    new_columns[meets_threshold],
                    new_scores[meets_threshold],
                ],
            ]
        )
        order = np.lexsort([columns, ~scores, rows])
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_scores[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        rows, columns, scores = (
            values[order[ranks < k]] for values in (rows, columns, scores)
        )
        start = tile.stop
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": candidates.ids[columns],
            "score": scores,
        }
    )


def search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query, given two ``id, vector`` tables that fit in memory."""
    if not (len(queries) and len(candidates)):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
    )
    candidate_block = _VectorBlock(candidates, dim)
    query_tiles = (
        queries.slice(start, _QUERY_TILE)
        for start in range(0, len(queries), _QUERY_TILE)
    )
    return pa.concat_tables(
        [
            _search_top_k(_VectorBlock(tile, dim), candidate_block, k)
            for tile in query_tiles
        ]
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. A query never matches its own id.
    Each block holds about ``block_values`` vector components.

    Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all.
    Rows with a null id, vector or component are ignored. Shorter and empty vectors are zero-padded,
    and scores are clamped to the int64 range. Rows are deduplicated by id, keeping the smallest
    vector. If either input is empty, the result is empty.
    """
    require_positive("k", k)
    require_positive("block_values", block_values)

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("vector").cast("array<bigint>"),
        )
        return vectors.filter(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )

    inputs = {
        "query_block": select_valid_vectors(queries),
        "candidate_block": select_valid_vectors(candidates),
    }
    shapes = {
        name: df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for name, df in inputs.items()
    }
    dim = max(max_length or 1 for _, max_length in shapes.values())
    block_counts = {
        name: max(1, math.ceil(num_rows * dim / block_values))
        for name, (num_rows, _) in shapes.items()
    }

    def partition_by_block_pair(block_col: str, other_col: str) -> DataFrame:
        vectors = inputs[block_col].groupBy("id").agg(F.min("vector").alias("vector"))
        vectors = vectors.withColumn(
            block_col,
            F.pmod(F.xxhash64("id"), F.lit(block_counts[block_col])).cast("int"),
        )
        return repartition_by_key(
            vectors.withColumn(
                other_col,
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))),
            ),
            *block_counts
        )

    query_groups = partition_by_block_pair("query_block", "candidate_block").groupBy(
        *block_counts
    )
    block_top_k = query_groups.cogroup(
        partition_by_block_pair("candidate_block", "query_block").groupBy(*block_counts)
    ).applyInArrow(
        lambda query_block, candidate_block: search_blocks(
            query_block, candidate_block, k
        ),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Each vector is split into ``m`` subvectors. This gives ``m`` lists of partial scores per query, and a candidate's score
is the sum of its partial scores.

1. Take the top ``k`` candidates from each list. Their k-th highest total is the *cutoff*, a lower bound on any result.
2. Send the cutoff to every list and select candidates with a partial score of at least ``cutoff / m``. A candidate not
   selected from any list cannot reach the cutoff, regardless of the signs of its partial scores.
3. Look up the remaining partial scores of the selected candidates and rank the exact totals.

Candidates are partitioned into blocks, and each block holds its own part of all ``m`` lists. Lookups are therefore
local to a task, and a block emits at most ``k`` rows per query in any phase.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.llm.common.arrays import (
    longest,
    to_padded_matrix,
    sizes_to_positions,
    to_numpy,
)
from roadledger.llm.common.tables import stored
from roadledger.llm.common.tiles import BLOCK_SIZE, BlockGrid

SCORE_LISTS = 2

# Number of queries whose partial scores a task holds in memory at a time.
QUERY_BATCH_SIZE = 256

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_SCORE_SCHEMA = "query_id long, vec_id long, score long"

# Maps partial scores of shape (list, query, candidate) and per-query cutoffs to a (query, candidate) selection mask.
_CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    lists: int = SCORE_LISTS,
    block_side: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` top candidates per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has a ``query_id``, ``candidates`` has a ``vec_id``, and both have an integer ``vector``. A query is not
    scored against the candidate with its own id. Ranks start at 1, and ties go to the lower ``vec_id``.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores are exact, but are
    clamped to the range of a long. Rows are deduplicated by id, keeping the minimum vector. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be at least 1")
    queries = _prepare_vectors(queries, "query_id")
    candidates = _prepare_vectors(candidates, "vec_id")
    grid = BlockGrid(candidates, queries.count(), block_side)

    def rank_candidates(
        queries_df: DataFrame, selector: _CandidateSelector
    ) -> DataFrame:
        scores = grid.map(
            queries_df,
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k, lists, selector
            ),
            _SCORE_SCHEMA,
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return scores.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            f"rank <= {k}"
        )

    def select_top_per_list(partial_scores: np.ndarray, _: np.ndarray) -> np.ndarray:
        # Take k + 1, because the query's own row may be among them.
        pivot = max(partial_scores.shape[2] - k - 1, 0)
        return (
            partial_scores
            >= np.partition(partial_scores, pivot, axis=2)[:, :, pivot, None]
        ).any(axis=0)

    def select_by_uniform_threshold(
        partial_scores: np.ndarray, cutoffs: np.ndarray
    ) -> np.ndarray:
        return (partial_scores >= (cutoffs // lists)[:, None]).any(axis=0) | (
            cutoffs == LOWEST
        )[:, None]

    initial_top_k = rank_candidates(
        queries.selectExpr("*", f"{LOWEST}L AS cutoff"), select_top_per_list
    )
    cutoffs = stored(
        initial_top_k.filter(f"rank = {k}").selectExpr("query_id", "score AS cutoff")
    )
    with_cutoffs = queries.join(cutoffs, "query_id", "left")
    with_cutoffs = with_cutoffs.selectExpr(
        "query_id", "vector", f"coalesce(cutoff, {LOWEST}L) AS cutoff"
    )
    return rank_candidates(with_cutoffs, select_by_uniform_threshold)


def _prepare_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.selectExpr(
        f"bigint({key}) AS {key}", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    valid_df = df.filter(
        f"{key} IS NOT NULL AND NOT exists(vector, component -> component IS NULL)"
    )
    return stored(valid_df.groupBy(key).agg({"vector": "min"}).toDF(key, "vector"))


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    lists: int,
    selector: _CandidateSelector,
) -> pa.Table:
    """Return each query's top ``k`` selected candidates that meet its cutoff, with their exact scores."""
    query_ids, vec_ids, cutoffs = map(
        to_numpy, (queries["query_id"], candidates["vec_id"], queries["cutoff"])
    )
    query_matrix, candidate_matrix = _to_exact_matrices(
        queries["vector"], candidates["vector"]
    )
    subvectors = list(
        zip(
            np.array_split(query_matrix, lists, axis=1),
            np.array_split(candidate_matrix, lists, axis=1),
        )
    )
    results = [np.empty((3, 0), np.int64)]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        partial_scores = np.stack(
            [
                query_part[batch] @ candidate_part.T
                for query_part, candidate_part in subvectors
            ]
        )
        query_idx, candidate_idx = (
            selector(partial_scores, cutoffs[batch])
            & (query_ids[batch, None] != vec_ids)
        ).nonzero()
        scores = (
            partial_scores[:, query_idx, candidate_idx]
            .sum(axis=0)
            .clip(LOWEST, HIGHEST)
            .astype(np.int64)
        )
        meets_cutoff = scores >= cutoffs[batch][query_idx]
        query_idx = query_idx[meets_cutoff]
        ids = vec_ids[candidate_idx[meets_cutoff]]
        scores = scores[meets_cutoff]
        top_k_idx = np.lexsort((ids, ~scores, query_idx))[
            sizes_to_positions(np.bincount(query_idx)) < k
        ]
        results.append(
            np.stack([query_ids[batch][query_idx], ids, scores])[:, top_k_idx]
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_exact_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two vector columns to matrices of the fastest dtype that keeps their inner products exact."""
    width = max(map(longest, vector_columns))
    matrices = [to_padded_matrix(vectors, width) for vectors in vector_columns]
    left_max_abs, right_max_abs = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    bound = width * left_max_abs * right_max_abs
    dtype = np.float64 if bound < 2**53 else np.int64 if bound <= HIGHEST else object
    return [matrix.astype(dtype) for matrix in matrices]

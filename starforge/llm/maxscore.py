"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

Each vector component is treated as a term. A shard scans its postings in blocks, in ascending id
order. In each block, a query's terms with the lowest upper bounds are non-essential if together
they cannot exceed its k-th best score. Postings of essential terms are scanned in full, while
non-essential terms are probed for an entry only as long as it can still enter the top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import vectors
from starforge.llm.arrays import to_padded_matrix
from starforge.llm.corpus import compute_shard_count, materialize_and_cleanup

_NO_SCORE, _HIGHEST_SCORE = -(2**63), 2**63 - 1
_POSTING_BLOCK = 256


def search_top_k(
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = vectors.SHARD_ROWS,
    block_queries: int = vectors.BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` entries per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and a `vector` of signed integers. Ties are broken by the smaller
    id, and an entry with the query's own id is excluded. Rows with a null id, vector or component
    are dropped, rows are deduplicated by id, and short vectors are zero-padded. Scores that
    overflow are clamped to the 64-bit range.
    """
    entries, queries = (
        materialize_and_cleanup(vectors.filter_finite_vectors(df))
        for df in (entries, queries)
    )
    entry_count, entry_dim = vectors.get_count_and_dimension(entries)
    query_count, query_dim = vectors.get_count_and_dimension(queries)
    num_shards = compute_shard_count(entries, entry_count, shard_rows)

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("vec_id"), query_block, max(entry_dim, query_dim), k
        )

    num_blocks = F.lit(max(1, -(-query_count // block_queries)))
    entries, queries = (
        df.withColumn("blocks", num_blocks) for df in (entries, queries)
    )
    hits = vectors.search_in_blocks(
        entries.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        ),
        queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        ),
        search_block,
        "long",
    )
    return vectors.top_k_per_query(hits, k)


def _search_shard(
    entries: pa.Table, queries: pa.Table, num_terms: int, k: int
) -> pa.Table:
    ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    postings = to_padded_matrix(entries["vector"], num_terms).T
    weights = to_padded_matrix(queries["vector"], num_terms)
    exact_dtype = (
        np.int64
        if _max_abs(postings) * _max_abs(weights) * num_terms < 2**62
        else object
    )
    postings = np.ascontiguousarray(postings, exact_dtype)
    weights = weights.astype(exact_dtype)

    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    start, block_size = 0, k + 1
    while start < len(ids):
        block = slice(start, start + block_size)
        query_idx, entry_idx, scores = find_competitive_hits(
            postings[:, block], weights, best_scores[:, -1]
        )
        scores = scores.clip(_NO_SCORE + 1, _HIGHEST_SCORE).astype(np.int64)
        not_self = ids[block][entry_idx] != query_ids[query_idx]
        hits = query_idx[not_self], scores[not_self], ids[block][entry_idx[not_self]]
        best_scores, best_ids = _merge_top_k(best_scores, best_ids, *hits)
        start = block.stop
        block_size = min(2 * block_size, _POSTING_BLOCK)

    has_hit = best_scores > _NO_SCORE
    hit_query_ids = np.repeat(query_ids, has_hit.sum(axis=1))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": best_ids[has_hit],
            "score": best_scores[has_hit],
        }
    )


def find_competitive_hits(
    postings: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, entry indices and scores of a block's hits above each query's threshold.

    `postings` has shape (terms, entries) and `weights` has shape (queries, terms). The comparison
    is strict because the thresholds come from entries with smaller ids, which win ties.
    """
    upper_bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(upper_bounds, axis=1)
    # Maximum score contribution of each query's 0, 1, 2, ... terms with the lowest upper bounds.
    cumulative_bounds = np.cumsum(
        np.insert(np.take_along_axis(upper_bounds, term_order, 1), 0, 0, 1), axis=1
    )
    num_non_essential = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    is_essential = (np.argsort(term_order, axis=1) >= num_non_essential[:, None]) & (
        weights != 0
    )

    partial_scores = np.zeros((len(weights), postings.shape[1]), weights.dtype)
    for term, posting in enumerate(postings):
        term_queries = np.flatnonzero(is_essential[:, term])
        partial_scores[term_queries] += np.outer(weights[term_queries, term], posting)

    partial_thresholds = (
        thresholds - cumulative_bounds[np.arange(len(weights)), num_non_essential]
    )
    query_idx, entry_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, entry_idx]
    num_unprobed = num_non_essential[query_idx]
    active = np.flatnonzero(num_unprobed)
    while len(active):
        active_queries = query_idx[active]
        remaining = num_unprobed[active] - 1
        term = term_order[active_queries, remaining]
        new_scores = (
            scores[active]
            + weights[active_queries, term] * postings[term, entry_idx[active]]
        )
        scores[active], num_unprobed[active] = new_scores, remaining
        active = active[
            (remaining > 0)
            & (
                new_scores + cumulative_bounds[active_queries, remaining]
                > thresholds[active_queries]
            )
        ]
    is_competitive = (num_unprobed == 0) & (scores > thresholds[query_idx])
    return query_idx[is_competitive], entry_idx[is_competitive], scores[is_competitive]


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into each query's sorted row of `best_scores` and `best_ids`."""
    row_idx = np.arange(len(best_scores))
    k = best_scores.shape[1]
    query_idx = np.append(np.repeat(row_idx, k), query_idx)
    hit_scores = np.append(best_scores, hit_scores)
    hit_ids = np.append(best_ids, hit_ids)
    order = np.lexsort((hit_ids, ~hit_scores, query_idx))
    top_idx = order[query_idx[order].searchsorted(row_idx)[:, None] + np.arange(k)]
    return hit_scores[top_idx], hit_ids[top_idx]


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))

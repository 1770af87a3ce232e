"""Executor-side order statistics: the k-th smallest value preceding each row, vectorized over a batch.

This module is pickled by value like :mod:`seriescast.models.forest_tasks`, and has the same import restrictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seriescast.models.forest_tasks import whole_groups


def answer_ranks(
    batches: Iterator[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    """For each row with a 1-based ``rank``, set ``value`` to that order statistic of its group's preceding rows.

    The partition must be sorted by group. Rows without a rank are observations, each weighted by ``copies``, and are
    not returned. The result is null if the rank exceeds the number of preceding values.
    """
    for table, starts in whole_groups(batches, group):
        is_query = table["rank"].is_valid().to_numpy()
        queries = table.filter(is_query)
        observations = table.filter(~is_query)
        query_indices = np.flatnonzero(is_query)
        offsets = _prefix_sums(~is_query)
        counts = observations["copies"].to_numpy()
        ranks = queries["rank"].to_numpy()
        start = offsets[starts[starts.searchsorted(query_indices, "right") - 1]]
        end = offsets[query_indices]
        has_result = ranks <= _prefix_sums(counts)[end] - _prefix_sums(counts)[start]
        results = np.zeros(len(ranks))
        ranges = np.stack([start, end])[:, has_result]
        results[has_result] = kth_smallest(
            observations["value"].to_numpy(), counts, ranges, ranks[has_result]
        )
        column = pa.array(results, mask=~has_result)
        yield from queries.set_column(
            queries.column_names.index("value"), "value", column
        ).to_batches()


def kth_smallest(
    values: np.ndarray, counts: np.ndarray, ranges: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """For each column (start, end) of ``ranges``, return the value of the given rank in ``values[start:end]``.

    Values are weighted by ``counts``. Each result's index among the distinct values is found bit by bit, as in a
    wavelet matrix (Claude and Navarro, 2012). After each bit, a stable partition moves the values with a 0 in that bit
    to the front, which keeps every range contiguous.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        is_low = codes >> bit & 1 == 0
        n_low = np.diff(_prefix_sums(counts * is_low)[ranges], axis=0)[0]
        is_above = ranks > n_low
        low_ranges = _prefix_sums(is_low)[ranges]
        result_codes = 2 * result_codes + is_above
        ranks = ranks - n_low * is_above
        ranges = np.where(is_above, is_low.sum() + ranges - low_ranges, low_ranges)
        order = np.argsort(~is_low, kind="stable")
        codes, counts = codes[order], counts[order]
    return distinct[result_codes]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))

"""Voronoi partitioning and exact comparison of shingle sets within a single task.

Members are Arrow tables with ``shingles``, ``size`` and ``guest_bits``. Each split sets its bit on
the members that it replicates outside their home region. Two members that share a bit are compared
in another region, so every pair is evaluated exactly once.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    expand_ranges,
    lengths_to_parent_indices,
    run_start_mask,
)

PIVOTS = 32

# Members farther than this from every pivot go to an outlier region. They are roughly equidistant
# from all pivots, so assigning them to the nearest one would put them on every region boundary.
_PIVOT_SEPARATION_FACTOR = 0.5

# Replication windows are widened by this much so that rounding error never excludes a member.
FLOAT_TOLERANCE = 1e-9

_LAST_BIT = 62
_ROW_BATCH_SIZE = 512
_SHINGLE_BATCH_SIZE = 4096
_MATCHES_AT_ONCE = 500_000


def prune_close_pivots(candidates: pa.Table, threshold: Fraction) -> pa.Table:
    """Drop candidate pivots so close together that their windows would cover every member."""
    distances = _distances(candidates, candidates)
    selected = []
    for candidate in range(len(candidates)):
        if (distances[candidate, selected] > 2 * float(1 - threshold)).all():
            selected.append(candidate)
    return candidates.take(selected)


def voronoi_split(
    members: pa.Table, pivots: pa.Table, threshold: Fraction, bit: int
) -> Iterator[tuple[int, pa.Table]]:
    """Partition members into Voronoi regions, numbered by pivot index.

    Let ``r`` be the maximum distance of a link. If x is linked to a member whose nearest pivot is
    p, then p is at most ``2r`` farther from x than x's own pivot, and at most ``r`` beyond the
    outlier cutoff. Members within this window are replicated only to lower-numbered regions.
    """
    radius = float(1 - threshold) + FLOAT_TOLERANCE
    distances = compute_pivot_distances(members, pivots)
    min_distances = distances.min(axis=1)
    home_regions = np.where(
        min_distances <= _PIVOT_SEPARATION_FACTOR, distances.argmin(axis=1), len(pivots)
    )
    window = np.minimum(min_distances + 2 * radius, _PIVOT_SEPARATION_FACTOR + radius)

    bits = members["guest_bits"].to_numpy()
    col_idx = members.column_names.index("guest_bits")
    for region in range(len(pivots) + 1):
        is_replica = home_regions > region
        if is_replica.any():
            is_replica &= distances[:, region] <= window
        in_region = is_replica | (home_regions == region)
        if in_region.any():
            updated_bits = pa.array(bits | is_replica.astype(np.int64) << bit)
            yield region, members.set_column(
                col_idx, "guest_bits", updated_bits
            ).filter(in_region)


def compute_pivot_distances(members: pa.Table, pivots: pa.Table) -> np.ndarray:
    """Return the Jaccard distance from each member to each pivot."""
    offsets = range(0, len(members), _ROW_BATCH_SIZE)
    return np.vstack(
        [_distances(members.slice(i, _ROW_BATCH_SIZE), pivots) for i in offsets]
    )


def join_region(members: pa.Table, threshold: Fraction, first_bit: int) -> pa.Table:
    """Self-join a region and return one row for each member that has a link in it.

    ``links`` counts the documents that the member is linked to, and ``root`` is the smallest node
    reachable within the region. The pairs, which may be quadratic in number, never leave the task.
    """
    members = members.sort_by("node")
    copies = members["copies"].to_numpy()
    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    indexed = members.append_column("row", pa.array(np.arange(len(members))))
    for left_rows, right_rows in _find_links(indexed, threshold, first_bit):
        np.add.at(link_counts, left_rows, copies[right_rows])
        np.add.at(link_counts, right_rows, copies[left_rows])
        _union_roots(roots, left_rows, right_rows)
    columns = {
        "node": members["node"],
        "first_id": members["first_id"],
        "root": members["node"].take(roots),
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _find_links(
    members: pa.Table, threshold: Fraction, bit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split a region while that reduces comparisons, then yield the linked pairs."""
    if len(members) > PIVOTS and bit <= _LAST_BIT:
        sampled_rows = np.random.default_rng(bit).choice(
            len(members), PIVOTS, replace=False
        )
        pivots = prune_close_pivots(members.take(sampled_rows), threshold)
        regions = [
            region for _, region in voronoi_split(members, pivots, threshold, bit)
        ]
        split_cost = len(members) * PIVOTS + sum(len(region) ** 2 for region in regions)
        if split_cost < len(members) ** 2:
            members = None
            while regions:
                yield from _find_links(regions.pop(), threshold, bit + 1)
            return
    yield from _compare_pairs(members.sort_by("guest_bits"), threshold)


def _compare_pairs(
    members: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batches = [
        members.slice(i, _ROW_BATCH_SIZE)
        for i in range(0, len(members), _ROW_BATCH_SIZE)
    ]
    for left, right in combinations_with_replacement(batches, 2):
        is_candidate = (
            left["guest_bits"].to_numpy()[:, None] & right["guest_bits"].to_numpy()
        ) == 0
        is_candidate = np.triu(is_candidate, 1) if left is right else is_candidate
        if is_candidate.any():
            intersection, union = _compute_overlaps(left, right)
            is_linked = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            left_indices, right_indices = np.nonzero(is_candidate & is_linked)
            yield left["row"].to_numpy()[left_indices], right["row"].to_numpy()[
                right_indices
            ]


def _distances(left: pa.Table, right: pa.Table) -> np.ndarray:
    intersection, union = _compute_overlaps(left, right)
    # A member lists only the shingles that others share, which understates its overlap with itself.
    is_same_node = left["node"].to_numpy()[:, None] == right["node"].to_numpy()
    return np.where(is_same_node, 0, 1 - intersection / union)


def _compute_overlaps(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes between two tables of shingle sets.

    Matches are counted directly when there are few, and by matrix multiplication otherwise.
    """
    (left_shingles, left_rows), (right_shingles, right_rows) = _build_postings(
        left
    ), _build_postings(right)
    starts = right_shingles.searchsorted(left_shingles)
    ends = right_shingles.searchsorted(left_shingles, "right")
    shape = len(left), len(right)
    if (ends - starts).sum() <= _MATCHES_AT_ONCE:
        left_indices, right_indices = expand_ranges(starts, ends)
        flat_indices = left_rows[left_indices] * len(right) + right_rows[right_indices]
        intersection = np.bincount(
            flat_indices, minlength=len(left) * len(right)
        ).reshape(shape)
    else:
        shared_shingles = left_shingles[run_start_mask(left_shingles) & (ends > starts)]
        intersection = np.zeros(shape, np.int64)
        for left_matrix, right_matrix in zip(
            _iter_incidence_matrices(
                left_shingles, left_rows, len(left), shared_shingles
            ),
            _iter_incidence_matrices(
                right_shingles, right_rows, len(right), shared_shingles
            ),
        ):
            intersection += (left_matrix @ right_matrix.T).astype(np.int64)
    return (
        intersection,
        left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection,
    )


def _build_postings(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all of the members' shingles in sorted order, with the row index of each."""
    values = pc.list_flatten(members["shingles"]).to_numpy()
    order = values.argsort()
    return (
        values[order],
        lengths_to_parent_indices(pc.list_value_length(members["shingles"]).to_numpy())[
            order
        ],
    )


def _iter_incidence_matrices(
    values: np.ndarray, rows: np.ndarray, n_rows: int, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded-width matrices marking which of the sorted ``shingles`` each row contains."""
    columns = shingles.searchsorted(values)
    is_match = shingles.take(columns, mode="clip") == values
    rows, columns = rows[is_match], columns[is_match]
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shingles) - start)
        batch_slice = slice(*columns.searchsorted([start, start + width]))
        matrix = np.zeros((n_rows, width), np.float32)
        matrix[rows[batch_slice], columns[batch_slice] - start] = 1
        yield matrix


def _union_roots(
    roots: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> None:
    """Merge linked rows in place (union-find), so each row's root is its smallest reachable row."""
    while (needs_merge := roots[left_rows] != roots[right_rows]).any():
        left_rows = roots[left_rows[needs_merge]]
        right_rows = roots[right_rows[needs_merge]]
        np.minimum.at(
            roots, np.maximum(left_rows, right_rows), np.minimum(left_rows, right_rows)
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]

"""Final stage of the grouped prefix join: per tile pair, filter group pairs, then expand and verify candidates."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.text import is_new, concat_ranges

MEMBER_COLUMNS = ("set_id", "group", "size", "prefix_length", "copies", "shared")
LINKS_SCHEMA = "set_id long, root long, links long"
#: Maximum number of entries in each member-by-shingle incidence matrix used to accumulate overlaps.
_MAX_MATRIX_ENTRIES = 2**21


def join_tiles(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched member's local component ``root`` and number of matching documents (``links``).

    ``cell`` has one row of ``members`` per non-empty tile in the pair. The two tiles are joined to
    each other, or, if ``is_diagonal`` is set, the single tile is self-joined. Matching pairs are
    aggregated locally, so the result has at most one row per member.
    """
    tiles = cell["members"].combine_chunks()
    members = tiles.flatten()
    set_ids, groups, sizes, prefix_lengths, copies = (
        members.field(name).to_numpy() for name in MEMBER_COLUMNS[:-1]
    )
    shingles = members.field("shared").values.to_numpy()
    offsets = members.field("shared").offsets.to_numpy()
    shared_lengths = np.diff(offsets)

    def count_member_overlaps(
        left_rows: np.ndarray, right_rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return _count_overlaps(
            *[
                (shingles[concat_ranges(offsets[rows], lengths[rows])], lengths[rows])
                for rows in (left_rows, right_rows)
            ]
        )

    def meets_threshold(
        overlap: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        union = np.add.outer(sizes[left_rows], sizes[right_rows]) - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    left = np.arange(len(tiles[0]))
    right = (
        left if cell["is_diagonal"][0].as_py() else np.arange(len(left), len(members))
    )
    (left_reps, left_groups), (right_reps, right_groups) = _index_groups(
        left, groups
    ), _index_groups(right, groups)
    group_pairs = meets_threshold(
        np.minimum.outer(shared_lengths[left_reps], shared_lengths[right_reps]),
        left_reps,
        right_reps,
    )
    group_pairs &= count_member_overlaps(left_reps, right_reps, prefix_lengths) > 0

    candidates = group_pairs[left_groups][:, right_groups] & np.less.outer(left, right)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    match_rows, match_columns = np.nonzero(
        candidates[row_mask][:, column_mask]
        & meets_threshold(
            count_member_overlaps(left, right, shared_lengths), left, right
        )
    )

    src, dst = left[match_rows], right[match_columns]
    links = np.bincount(src, copies[dst], len(members)) + np.bincount(
        dst, copies[src], len(members)
    )
    result = {
        "set_id": set_ids,
        "root": set_ids[_find_component_roots(len(members), src, dst)],
        "links": links.astype(np.int64),
    }
    return pa.table(result).filter(links > 0)


def _index_groups(
    members: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative member per group, and each member's group index."""
    _, first_indices, group_indices = np.unique(
        groups[members], return_index=True, return_inverse=True
    )
    return members[first_indices], group_indices


def _count_overlaps(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of two collections of sets, each given as ``(values, lengths)``."""
    values = np.sort(left[0])
    values = values[is_new(values)]
    overlaps = np.zeros((len(left[1]), len(right[1])), np.int64)
    block_width = _MAX_MATRIX_ENTRIES // max(*overlaps.shape, 1)
    for start in range(0, len(values), block_width):
        columns = values[start : start + block_width]
        overlaps += (
            _build_incidence_matrix(*left, columns)
            @ _build_incidence_matrix(*right, columns).T
        ).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    values: np.ndarray, lengths: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
    column_indices = np.searchsorted(columns, values[in_range])
    matrix = np.zeros((len(lengths), len(columns)), np.float32)
    is_match = columns[column_indices] == values[in_range]
    matrix[
        np.repeat(np.arange(len(lengths)), lengths)[in_range[is_match]],
        column_indices[is_match],
    ] = 1
    return matrix


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots

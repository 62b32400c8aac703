"""Two task-local skipping optimizations for exact set-similarity joins (Wang et al., 2017).

Within a posting list, whole blocks and block suffixes are pruned by set size and token position.
Within a family of similar sets, only the leader is intersected. The other members' overlaps are
derived from the leader's overlaps and the few tokens in which they differ from it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotledger.llm.batches import (
    Ragged,
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    run_starts,
)

_PROBES_PER_BATCH = 512
_TOKENS_PER_BATCH = 2048
_LOW_32_MASK = (1 << 32) - 1


def block_skip_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, size_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries in the same posting list whose sizes are within each other's bounds.

    An entry's bound is the size of the largest set that can still be similar to its own, given the
    position of the list's token in its set. Entries must be sorted by list, size and descending
    bound (ascending position); entries of equal size form a block. A probe skips blocks that exceed
    its bound, and in other blocks stops at the first entry whose bound is below the probe's size.
    Skipped entries are never scanned.
    """
    size_bounds = np.clip(size_bounds, 0, _LOW_32_MASK)
    list_keys = np.cumsum(run_starts(list_ids)) << 32
    is_block_start = run_starts(list_keys | sizes)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_keys | sizes)[block_starts]
    entry_keys = block_ids << 32 | _LOW_32_MASK - size_bounds
    all_probes = np.flatnonzero(list_ids[:-1] == list_ids[1:])
    for batch_start in range(0, len(all_probes), _PROBES_PER_BATCH):
        probes = all_probes[batch_start : batch_start + _PROBES_PER_BATCH]
        end_blocks = np.searchsorted(
            block_keys, list_keys[probes] | size_bounds[probes], "right"
        )
        n_blocks = np.maximum(end_blocks - block_ids[probes], 0)
        blocks = concat_ranges(block_ids[probes], n_blocks)
        probes = np.repeat(probes, n_blocks)
        starts = np.maximum(block_starts[blocks], probes + 1)
        ends = np.searchsorted(
            entry_keys, blocks << 32 | _LOW_32_MASK - sizes[probes], "right"
        )
        n_candidates = np.maximum(ends - starts, 0)
        yield np.repeat(probes, n_candidates), concat_ranges(starts, n_candidates)


class Family(NamedTuple):
    """Sorted sets, delta-encoded against a leader as added (sign 1) or removed (-1) tokens."""

    leader: np.ndarray
    changes: Ragged
    signs: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "Family":
        """Build a family whose leader is the set that differs least from the others."""
        packed_sets = Ragged(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )
        _, inverse, counts = np.unique(
            packed_sets.values, return_inverse=True, return_counts=True
        )
        leader = sets[packed_sets.sums(2 * counts[inverse] - len(sets)).argmax()]
        differences = [
            np.setxor1d(tokens, leader, assume_unique=True) for tokens in sets
        ]
        changes = Ragged(
            np.concatenate(differences), lengths_to_offsets(list(map(len, differences)))
        )
        return cls.from_changes(leader, changes)

    @classmethod
    def from_changes(cls, leader: np.ndarray, changes: Ragged) -> "Family":
        """Build a family from a leader and each member's symmetric difference with it."""
        return cls(
            leader, changes, np.where(find_sorted(leader, changes.values) < 0, 1, -1)
        )

    def sizes(self) -> np.ndarray:
        """Return the token count of each member."""
        return len(self.leader) + self.changes.sums(self.signs)

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens``, minus the leader's overlap."""
        return self.changes.sums(
            self.signs * (find_sorted(tokens, self.changes.values) >= 0)
        )

    def sign_matrices(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the members' change signs for the sorted ``tokens`` in dense column batches."""
        columns = find_sorted(tokens, self.changes.values)
        members = self.changes.owners()
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            width = min(_TOKENS_PER_BATCH, len(tokens) - start)
            in_batch = (columns >= start) & (columns < start + width)
            matrix = np.zeros((len(self.changes), width), np.float32)
            matrix[members[in_batch], columns[in_batch] - start] = self.signs[in_batch]
            yield matrix


def intersection_sizes(left: Family, right: Family) -> np.ndarray:
    """Return pairwise intersection sizes of left and right members. Not valid for self-pairs."""
    leader_overlap = np.count_nonzero(find_sorted(right.leader, left.leader) >= 0)
    left_leader_overlaps = leader_overlap + right.gains(left.leader)
    overlaps = left_leader_overlaps + left.gains(right.leader)[:, None]
    if left is right:
        tokens, counts = np.unique(left.changes.values, return_counts=True)
        changed_in_both = tokens[counts > 1]
    else:
        changed_in_both = np.intersect1d(left.changes.values, right.changes.values)
    blocks = (family.sign_matrices(changed_in_both) for family in (left, right))
    for left_signs, right_signs in zip(*blocks):
        overlaps += (left_signs @ right_signs.T).astype(np.int64)
    return overlaps

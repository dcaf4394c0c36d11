"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

NUM_BLOCKS = 4
BLOCK_BITS = 16
BLOCK_VALUES = 2**BLOCK_BITS


def iter_window_fingerprints(hashes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """For each size from 1 to `max_size`, yield the bitwise strict majority of `hashes[i : i + size]` for every `i`.

    Each window has 64 counters tracking how many votes each bit is short of a majority. The counters are
    bit-sliced: `planes[k]` holds bit k of all 64, so a few word-level operations extend every window by one hash,
    and the sign bits form the fingerprint. Windows that run past the end are zero-padded.
    """
    count = len(hashes)
    padded = np.concatenate([hashes, np.zeros(max_size, np.uint64)])
    *planes, signs = np.zeros((max(max_size.bit_length(), 1), count), np.uint64)
    carry = np.empty(count, np.uint64)
    for offset in range(max_size):
        next_hashes = padded[offset : offset + count]
        if offset % 2 == 0:
            # Odd window size: the majority threshold is unchanged, so decrement the counters of set bits.
            carry[:] = next_hashes
            for plane in planes:
                plane ^= carry
                carry &= plane
        else:
            # Even window size: the threshold rises by one, so increment the counters of unset bits.
            np.invert(next_hashes, out=carry)
            for plane in planes:
                next_carry = carry & plane
                plane ^= carry
                carry = next_carry
        signs ^= carry
        yield signs.copy()


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) of 64-bit fingerprints, split into four 16-bit blocks.

    If two fingerprints are within the radius, at least one block differs by at most a quarter of the radius. Each
    block is indexed under all values within that distance, so four exact lookups find every neighbour of a probe.
    A per-block table also stores the distance from any value to the nearest indexed one. The four distances sum to
    a lower bound on the full distance, which exceeds the radius for nearly all probes and prunes them before lookup.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._nearest = np.full((NUM_BLOCKS, BLOCK_VALUES), BLOCK_BITS, np.uint8)
        keys = []
        for blocks in fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS, 1):
            distances = np.bitwise_count(
                blocks ^ np.arange(BLOCK_VALUES, dtype=np.uint16)
            )
            np.minimum(self._nearest, distances, out=self._nearest)
            keys.append(
                np.flatnonzero(distances <= radius // NUM_BLOCKS).astype(np.int32)
            )
        self._keys = np.sort(keys, axis=None)
        self._entries = (np.argsort(keys, axis=None) // len(keys[0])).astype(
            np.min_scalar_type(len(keys))
        )

    def search(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return all (probe index, fingerprint index) pairs within the Hamming radius."""
        blocks = probes.view(np.uint16).reshape(-1, NUM_BLOCKS)
        lower_bounds = sum(
            self._nearest[block].take(blocks[:, block]) for block in range(NUM_BLOCKS)
        )
        candidates = np.flatnonzero(lower_bounds <= self._radius)

        keys = (
            blocks[candidates] + BLOCK_VALUES * np.arange(NUM_BLOCKS, dtype=np.int32)
        ).ravel()
        key_hits = np.flatnonzero(
            self._nearest.take(keys) <= self._radius // NUM_BLOCKS
        )
        ends = self._keys.searchsorted(keys[key_hits], "right")
        lengths = ends - self._keys.searchsorted(keys[key_hits])
        probe_idx = candidates[key_hits // NUM_BLOCKS].repeat(lengths)
        entry_idx = self._entries[
            np.arange(len(probe_idx)) + (ends - lengths.cumsum()).repeat(lengths)
        ]

        within_radius = (
            np.bitwise_count(probes[probe_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return set(
            zip(
                probe_idx[within_radius].tolist(),
                entry_idx[within_radius].tolist(),
                strict=True,
            )
        )

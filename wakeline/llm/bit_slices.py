"""Bit-sliced arithmetic on integer columns stored as one bitmap per bit, least significant first.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). In each bit-sliced array,
the first axis indexes the slices and the last axis indexes the 64-bit words of a bitmap.
"""

from dataclasses import dataclass

import numpy as np

_WORD = np.dtype("<u8")


@dataclass(frozen=True)
class SlicedBlock:
    """Integer vectors stored in ``slices[bit, attribute]`` as deltas from per-attribute minima."""

    slices: np.ndarray
    floors: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "SlicedBlock":
        floors = vectors.min(axis=0)
        deltas = (vectors - floors).T
        bits = range(max(1, int(deltas.max()).bit_length()))
        return cls(
            np.stack([pack_bitmap(deltas >> bit & 1) for bit in bits]),
            floors,
            len(vectors),
        )

    @classmethod
    def from_bytes(
        cls, slices: bytes, floors: np.ndarray, n_rows: int
    ) -> "SlicedBlock":
        shape = (-1, len(floors), -(-n_rows // 64))
        return cls(np.frombuffer(slices, _WORD).reshape(shape), floors, n_rows)

    def top(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        """Return the indices and scores of the top ``k`` eligible rows by inner product.

        Ties are broken by lowest row index.
        """
        # Subtraction equals adding the bitwise complement, up to a constant shared by all rows.
        signed_slices = (
            self.slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
        )
        score_slices = _weighted_sum(signed_slices, np.abs(query))
        rows = _greatest(score_slices, k, pack_bitmap(eligible))
        all_ones = (1 << len(self.slices)) - 1
        pairs = zip(query.tolist(), self.floors.tolist())
        offset = sum(
            weight * (floor + all_ones * (weight < 0)) for weight, floor in pairs
        )
        score_bits = score_slices[:, rows // 64] >> (rows % 64).astype(_WORD) & 1
        score_bytes = np.packbits(score_bits, axis=0, bitorder="little")
        return rows, [
            offset + int.from_bytes(row.tobytes(), "little") for row in score_bytes.T
        ]


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(_WORD)


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the attributes using shift-and-add.

    For each bit position, sum the attributes whose weight has that bit set, then shift and add the
    partial sums.
    """
    has_bit = weights[:, None] >> np.arange(max(1, int(weights.max()).bit_length())) & 1
    attribute_indices = np.argsort(-has_bit, axis=0)[
        : max(1, has_bit.sum(axis=0).max())
    ]
    terms = slices[:, attribute_indices]
    terms[:, np.take_along_axis(has_bit, attribute_indices, axis=0) == 0] = 0
    while terms.shape[1] > 1:
        terms = _add(*np.split(_pad_to_even(terms), 2, axis=1), shift=0)
    terms, shift = terms[:, 0], 1
    while terms.shape[1] > 1:
        terms = _pad_to_even(terms)
        terms = _add(terms[:, ::2], terms[:, 1::2], shift)
        shift = 2 * shift
    return terms[:, 0]


def _pad_to_even(terms: np.ndarray) -> np.ndarray:
    padding = np.zeros_like(terms[:, : terms.shape[1] % 2])
    return np.concatenate([terms, padding], axis=1) if padding.size else terms


def _add(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Compute ``a + (b << shift)`` with a ripple-carry adder over bitmaps. Shapes must match."""
    total = np.zeros((len(a) + shift + 1, *a.shape[1:]), _WORD)
    total[: len(a)] = a
    carry = total[-1]
    for sum_slice, addend in zip(total[shift:], b):
        generated_carry = sum_slice & addend
        sum_slice ^= addend
        propagated_carry = sum_slice & carry
        sum_slice ^= carry
        np.bitwise_or(generated_carry, propagated_carry, out=carry)
    return total


def _greatest(score_slices: np.ndarray, k: int, eligible: np.ndarray) -> np.ndarray:
    """Select the top ``k`` rows, most significant slice first, breaking ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in score_slices[::-1]:
        candidates = selected | tied & bit_slice
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = candidates, tied & ~bit_slice
    return np.concatenate([_set_bit_indices(selected), _set_bit_indices(tied)])[:k]


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

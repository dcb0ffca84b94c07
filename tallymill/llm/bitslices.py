"""Arithmetic on bit-sliced integers.

An integer column is stored in two's complement as one bitmap per bit position, least significant
first. The first axis of every array indexes these slices and the last indexes 64-bit words, so
one machine operation processes one bit of 64 rows (Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic", 2001).
"""

import numpy as np

WORD_DTYPE = np.dtype("<u8")


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(WORD_DTYPE)


def members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap and row indices of all set bits, sorted by bitmap and then row."""
    bitmap_indices, word_indices = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(
            bitmaps[bitmap_indices, word_indices].view(np.uint8), bitorder="little"
        )
    )
    return bitmap_indices[bits >> 6], word_indices[bits >> 6] * 64 + (bits & 63)


def to_bit_slices(columns: np.ndarray) -> np.ndarray:
    """Encode an (attribute, row) integer matrix using the minimum number of bit slices."""
    bit_width = int(np.maximum(columns, ~columns).max(initial=0)).bit_length() + 1
    return np.stack(
        [pack_bitmaps((columns >> bit & 1).astype(bool)) for bit in range(bit_width)]
    )


def values_at(
    slices: np.ndarray, sum_indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given sum and row indices."""
    bits = (
        slices[:, sum_indices, rows >> 6] >> (rows & 63).astype(WORD_DTYPE) & 1
    ).astype(np.int64)
    values = -bits[-1]
    for bit in bits[-2::-1]:
        values = 2 * values + bit
    return values


class CarrySaveAccumulator:
    """A running sum modulo ``2 ** bit_width``, in carry-save form to avoid carry propagation."""

    def __init__(self, *shape: int):
        self._digits = np.zeros(shape, WORD_DTYPE)
        self._carries = np.zeros(shape, WORD_DTYPE)

    def add(self, addend: np.ndarray) -> None:
        """Apply a full adder to all slices at once. Overwrites ``addend``."""
        sum_bits, carries = self._digits, self._carries
        generated_carry = sum_bits[:-1] & addend[:-1]
        sum_bits ^= addend
        np.bitwise_and(sum_bits, carries, out=addend)
        sum_bits ^= carries
        np.bitwise_or(generated_carry, addend[:-1], out=carries[1:])

    def total(self) -> np.ndarray:
        """Propagate the carries and return the bit slices of the sum."""
        result = self._digits ^ self._carries
        carry = np.zeros_like(self._digits[0])
        for partial_sum, generated_carry in zip(result, self._digits & self._carries):
            carry_out = generated_carry | partial_sum & carry
            partial_sum ^= carry
            carry = carry_out
        return result


def multiply_by_weights(
    slices: np.ndarray, weights: np.ndarray, bit_width: int
) -> np.ndarray:
    """Multiply one attribute's bit slices by each weight using shift-and-add."""
    sign_extended = slices[np.minimum(np.arange(bit_width), len(slices) - 1)]
    # Two's complement negation flips every bit above the lowest set bit.
    negated = sign_extended.copy()
    negated[1:] ^= np.bitwise_or.accumulate(sign_extended[:-1])
    signed = np.stack([sign_extended, negated], axis=1)[:, (weights < 0).astype(int)]
    product = CarrySaveAccumulator(*signed.shape)
    magnitudes = np.abs(weights)
    for shift in range(min(int(magnitudes.max()).bit_length(), bit_width)):
        shifted = np.zeros(signed.shape, WORD_DTYPE)
        is_bit_set = magnitudes >> shift & 1 == 1
        shifted[shift:, is_bit_set] = signed[: bit_width - shift, is_bit_set]
        product.add(shifted)
    return product.total()


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and row indices of each sum's ``k`` largest eligible values.

    Starting at the sign bit, each slice splits the rows that are still tied. The greater rows are
    selected if they all fit within ``k``; otherwise they become the only candidates. Rows still
    tied after the last slice equal the cutoff value, and earlier rows are selected first.
    """

    def popcount(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in [~slices[-1], *slices[-2::-1]]:
        greater = tied & bit_slice
        fits = (popcount(selected | greater) <= k)[:, None]
        selected = np.where(fits, selected | greater, selected)
        tied = np.where(fits, tied ^ greater, greater)
    sum_indices, rows = members(tied)
    keep_mask = (
        np.arange(len(sum_indices)) - np.searchsorted(sum_indices, sum_indices)
        < k - popcount(selected)[sum_indices]
    )
    selected_sum_indices, selected_rows = members(selected)
    return np.concatenate(
        [selected_sum_indices, sum_indices[keep_mask]]
    ), np.concatenate([selected_rows, rows[keep_mask]])

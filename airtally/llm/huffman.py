"""Length-limited canonical Huffman codes, packed into independently decodable blocks."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, run_start_mask

MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` for the given symbol counts.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Ties are broken by symbol order.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(counts)} symbols in {max_bits} bits; the limit may be 1 to {MAX_CODE_BITS}"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    count_order = np.argsort(counts, kind="stable")
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[count_order], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(counts))
        packages = weights[order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[count_order[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code: `symbols` sorted by code length (`lengths`), then value, with ascending codewords."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lengths(cls, symbols: np.ndarray, lengths: np.ndarray) -> Self:
        """Build the unique canonical code with the given code lengths."""
        order = np.lexsort([symbols, lengths])
        return cls(symbols[order].astype(np.uint32), lengths[order].astype(np.int64))

    @classmethod
    def from_counts(
        cls, symbols: np.ndarray, counts: np.ndarray, max_bits: int
    ) -> Self:
        """Build the optimal code with at most `max_bits` bits per symbol, independent of input order."""
        order = np.argsort(symbols)
        return cls.from_lengths(
            symbols[order], limited_code_lengths(counts[order], max_bits)
        )

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids MSB-first; return the payload and the bit offset of each block of `block_ids` ids."""
        codes, lengths = (table[ids] for table in self._encoding_tables)
        bit_offsets = lengths_to_offsets(lengths)
        # A codeword starts in one 32-bit word and may overflow into the next.
        shifted_codes = codes >> (bit_offsets[:-1] & 31).astype(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:block_ids],
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode `block_ids` ids from each bit offset, vectorized over blocks. Ids past the payload are undefined."""
        symbols, lengths = self._decoding_tables
        padded = payload + bytes(block_ids * MAX_CODE_BITS // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((block_ids, len(block_offsets)), np.uint32)
        unused_bits = 32 - int(self.lengths[-1])
        for step in range(block_ids):
            table_indices = (
                windows[bit_offsets >> 3] >> (unused_bits - (bit_offsets & 7))
            ) & (len(symbols) - 1)
            ids[step] = symbols[table_indices]
            bit_offsets += lengths[table_indices]
        return ids.T.ravel()

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each symbol to its codeword, left-aligned in 64 bits, and its code length."""
        codes = np.zeros(self.symbols.max() + 1, np.uint64)
        lengths = np.zeros(self.symbols.max() + 1, np.uint8)
        codes[self.symbols] = (
            lengths_to_offsets(1 << (32 - self.lengths))[:-1].astype(np.uint64) << 32
        )
        lengths[self.symbols] = self.lengths
        return codes, lengths

    @cached_property
    def _decoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping the next `max_length` bits to the first symbol they encode and its code length."""
        max_length = self.lengths[-1]
        indices = np.resize(
            np.repeat(np.arange(len(self.symbols)), 1 << (max_length - self.lengths)),
            1 << max_length,
        )
        return self.symbols[indices], self.lengths[indices].astype(np.uint8)

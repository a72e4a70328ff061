"""Token shard file format: a wavelet matrix stored in independently compressed blocks.

Tokens are encoded by frequency rank. Bit plane 0 holds the most significant bit of every code. Each
subsequent plane holds the next bit, after the codes are stably partitioned by the previous plane's
bit, zeros first. Rank and select queries on the planes return the token at a position, or a token's
count and positions, and read only the blocks they need.

All integers are 64-bit little-endian::

    header     "TOKWAVE1", token count, document count, null id count, symbol count, directory bytes
    directory  one zstd frame: the token for each code, the id and length of each document,
               and the popcount and compressed size of each block
    blocks     one zstd frame per 65,536 bits, in plane order
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKWAVE1"
_HEADER = struct.Struct("<8s5q")
_BLOCK_BITS = 1 << 16


def write_shard(
    file: BinaryIO, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> None:
    """Write concatenated document tokens as a shard. Documents with null ids must come first."""
    counts = np.bincount(tokens)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
    token_to_code[symbols] = np.arange(len(symbols))
    codes = token_to_code[tokens]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    blocks, popcounts = [], []
    for weight in _bit_weights(len(symbols)):
        bits = (codes & weight) != 0
        for start in range(0, len(bits), _BLOCK_BITS):
            block = bits[start : start + _BLOCK_BITS]
            blocks.append(compress(np.packbits(block)))
            popcounts.append(np.count_nonzero(block))
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

    sections = [
        symbols,
        doc_ids.fill_null(0).to_numpy(),
        lengths,
        popcounts,
        list(map(len, blocks)),
    ]
    directory = compress(np.concatenate(sections, dtype="<i8").tobytes())
    sizes = len(tokens), len(doc_ids), doc_ids.null_count, len(symbols), len(directory)
    for part in (_HEADER.pack(_MAGIC, *sizes), directory, *blocks):
        file.write(part)


class Shard:
    """Reader for an open shard file. Positions are relative to the shard's first token."""

    def __init__(self, file: BinaryIO):
        magic, *sizes = _HEADER.unpack(file.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.size, num_docs, num_null_ids, num_symbols, directory_bytes = sizes
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        directory = np.frombuffer(self._decompress(file.read(directory_bytes)), "<i8")
        sections = np.split(directory, np.cumsum([num_symbols, num_docs, num_docs]))
        self._symbols, doc_ids, self.lengths, block_stats = sections
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)
        self.starts = np.cumsum(self.lengths) - self.lengths

        self._weights = _bit_weights(num_symbols)
        popcounts, self._stored = block_stats.reshape(2, len(self._weights), -1)
        self._offsets = (
            file.tell()
            + np.cumsum(self._stored).reshape(popcounts.shape)
            - self._stored
        )
        ones_before = np.pad(np.cumsum(popcounts, axis=1), ((0, 0), (1, 0)))
        bits_before = np.minimum(
            np.arange(popcounts.shape[1] + 1) * _BLOCK_BITS, self.size
        )
        # Number of zeros and ones preceding each block, indexed by [bit value, plane, block].
        self._before = np.stack([bits_before - ones_before, ones_before])
        self._zeros = self._before[0, :, -1]

    def tokens(self) -> np.ndarray:
        """Decode all tokens in order by inverting each plane's permutation, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self._symbols)))
        for plane, weight in reversed(list(enumerate(self._weights))):
            bits = np.concatenate(
                [self._block(plane, n) for n in range(self._stored.shape[1])]
            )
            permuted, codes = codes, np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = permuted[: self._zeros[plane]]
            codes[np.flatnonzero(bits)] = permuted[self._zeros[plane] :] | weight
        return self._symbols.astype(np.uint32)[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane, weight in enumerate(self._weights):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            codes += weight * (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._symbols[codes]

    def count(self, token: int) -> int:
        """Count a token's occurrences. Reads at most two blocks per plane."""
        return len(self._descend(token)[1])

    def positions(self, token: int) -> np.ndarray:
        """Return a token's positions in ascending order."""
        code, leaf_range = self._descend(token)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, weight in reversed(list(enumerate(self._weights))):
            bit = int(code & weight > 0)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _descend(self, token: int) -> tuple[int, range]:
        """Return a token's code and the contiguous range it occupies after the last plane."""
        codes = np.flatnonzero(self._symbols == token)
        if not len(codes):
            return 0, range(0)
        bounds = np.array([0, self.size])
        for plane, weight in enumerate(self._weights):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if codes[0] & weight else bounds - ranks
        return int(codes[0]), range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = np.maximum(positions - 1, 0) // _BLOCK_BITS
        ranks = self._before[1, plane, blocks]
        for block, indices in _group_indices_by_value(blocks):
            local_ranks = np.append(0, np.cumsum(self._block(plane, block)))
            ranks[indices] += local_ranks[positions[indices] - block * _BLOCK_BITS]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of ``bit`` for each zero-based rank n."""
        prefix_counts = self._before[bit, plane]
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_value(
            np.searchsorted(prefix_counts, ranks, side="right") - 1
        ):
            offsets = np.flatnonzero(self._block(plane, block) == bit)
            positions[indices] = (
                block * _BLOCK_BITS + offsets[ranks[indices] - prefix_counts[block]]
            )
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        self._file.seek(self._offsets[plane, block])
        packed = self._decompress(self._file.read(self._stored[plane, block]))
        num_bits = min(_BLOCK_BITS, self.size - block * _BLOCK_BITS)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=num_bits).view(bool)


def _bit_weights(num_symbols: int) -> list[int]:
    """Return the bit mask for each plane, most significant first."""
    return [1 << bit for bit in reversed(range(max(1, (num_symbols - 1).bit_length())))]


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, group_starts[1:]))

"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file.

In DataFrames, a text's ids are packed into one binary value as little-endian uint32 integers.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_DTYPE = np.dtype("<u4")

# A worker clears its token id cache once it holds more than this many words.
_REMEMBERED_WORDS = 600_000

# A plain word starts with a space or newline and ends with a visible character.
_PLAIN_WORD = r"(?s)^[ \n].*[!-~\p{L}\p{N}]$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. ``path`` must exist on every executor."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated ids and each text's token count.

        The tokenizer adds no special tokens; ``end_id`` is appended to every text, even if empty.
        """
        ids, ends = _load_encoder(self.path).encode(texts)
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack a flat array of ids into binary values, where value ``i`` holds ``counts[i]`` ids."""
    offsets = np.append(0, np.cumsum(counts, dtype=np.int64)) * TOKEN_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


class _TextEncoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )
        return ids, np.cumsum([len(encoding) for encoding in encodings])


class _WordEncoder:
    """Encoder for byte-level vocabularies that caches token ids per word.

    Produces the same ids as ``_TextEncoder``, several times faster. No token in such a vocabulary
    crosses from a visible character into whitespace, or from a letter into a full stop or comma.
    Texts are split at those boundaries, and only distinct, uncached words are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        vocab = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and all(
                re.fullmatch(r"[\w<>|/]+", token.content, re.ASCII) and not token.rstrip
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_ends = _split_words(texts)
        encoded = words.dictionary_encode()
        data, offsets = _bytes_and_offsets(
            self._spellings(encoded.dictionary).take(encoded.indices)
        )
        return data.view(TOKEN_DTYPE), offsets[text_ends] // TOKEN_DTYPE.itemsize

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def _spellings(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding any cache misses."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._forget()
        # Build the hash table on the smaller side, the input words, and probe it with the cache.
        matches = pc.index_in(self._known, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        plain_idx = misses[is_plain]
        other_idx = misses[~is_plain]
        cache_idx[np.append(plain_idx, other_idx)] = len(self._known) + np.arange(
            len(misses)
        )
        self._learn(words.take(plain_idx), words.take(other_idx))
        return self._known_ids.take(cache_idx)

    def _learn(self, plain_words: pa.Array, other_words: pa.Array) -> None:
        """Encode and cache words, using token byte lengths to recover the word boundaries.

        Plain words are concatenated for speed, which is safe because no token can span two of them.
        """
        joined = map("".join, batched(plain_words.to_numpy(zero_copy_only=False), 64))
        texts = chain(joined, other_words.to_numpy(zero_copy_only=False))
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), TOKEN_DTYPE
        )
        words = pa.concat_arrays([plain_words, other_words])
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            _bytes_and_offsets(words)[1],
            side="right",
        )
        ids_per_word = as_binary(ids, np.diff(ends)).cast(pa.large_binary())
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = pa.concat_arrays([self._known_ids, ids_per_word])


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _TextEncoder | _WordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer)
        if _WordEncoder.suits(tokenizer)
        else _TextEncoder(tokenizer)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries, detected with a one- or two-byte lookbehind.

    Also returns the cumulative word count at the end of each text.
    """
    data, text_offsets = _bytes_and_offsets(texts.cast(pa.large_string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets[1:])


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a large string or binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

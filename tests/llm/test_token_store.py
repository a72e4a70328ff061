"""Check wavelet shards against NumPy arrays and the token store against tokenizer output."""

import io
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from silverpay.llm.token_store import TokenStore
from silverpay.llm.wavelet import Shard, write_shard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    unpack_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import AT_SCALE_CONF, settings, collect_tuples


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def serialize_tokens(tokens):
    file = io.BytesIO()
    write_shard(file, pa.array([1]), np.array([len(tokens)]), tokens)
    return file.getvalue()


@pytest.mark.parametrize("size", [1, 7, 65_536, 65_537, 200_000])
@pytest.mark.parametrize("symbols", [1, 2, 256, 257, 100_000])
def test_access_count_and_positions_match_brute_force(size, symbols):
    rng = np.random.default_rng(size)
    tokens = (3 * rng.integers(symbols, size=size)).astype(np.uint32)
    shard = Shard(io.BytesIO(serialize_tokens(tokens)))
    positions = np.append(rng.integers(size, size=50), [0, size - 1])
    assert np.array_equal(shard.tokens(), tokens)
    assert np.array_equal(shard.access(positions), tokens[positions])
    for token in (tokens[0], tokens[-1], 1):
        assert shard.count(token) == np.count_nonzero(tokens == token)
        assert np.array_equal(shard.positions(token), np.flatnonzero(tokens == token))


def test_shard_size_is_near_entropy_and_count_avoids_full_scan():
    tokens = (np.random.default_rng(0).zipf(1.3, 2_000_000) % 50_000).astype(np.uint32)
    probs = np.unique(tokens, return_counts=True)[1] / len(tokens)
    file = ByteCountingFile(content := serialize_tokens(tokens))
    alphabet_bits = 16 * len(probs)
    entropy_bits = len(tokens) * -(probs @ np.log2(probs))
    assert 8 * len(content) < 1.15 * (alphabet_bits + entropy_bits)
    assert Shard(file).count(77) == np.count_nonzero(tokens == 77)
    assert file.bytes_read < len(content) / 5


def test_corrupt_shard_raises():
    # Corrupted on purpose for the test.
    content = bytearray(serialize_tokens(np.arange(1000, dtype=np.uint32)))
    content[-2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard(io.BytesIO(content)).tokens()
    with pytest.raises(ValueError):
        Shard(io.BytesIO(bytes(100)))


def test_store_round_trips_edge_case_documents_in_id_order(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id)) for doc_id in range(200, 100, -1)),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    with settings(spark, AT_SCALE_CONF):
        TokenStore.write(
            input_df, vocabulary, f"{tmp_path}/with space", shard_tokens=500
        )
    store = TokenStore(spark, f"{tmp_path}/with space")
    actual = store.documents().orderBy("start").collect()

    assert store.manifest.count() > 20
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.token_ids)) for row in actual
    ) == Counter((doc_id, *plain_ids(text)) for doc_id, text, *_ in rows)


def test_lookups_across_shards(spark, vocabulary, plain_ids, tmp_path):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(20)]
    store = TokenStore.write(
        documents(spark, rows), vocabulary, str(tmp_path), shard_tokens=300
    )
    stream = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(plain_ids(text))
    ]
    target_token = stream[5][2]
    expected = [
        (pos, *location)
        for pos, (*location, token) in enumerate(stream)
        if token == target_token
    ]
    assert collect_tuples(store.occurrences(target_token)) == expected
    assert store.count(target_token) == len(expected) and store.count(50_255) == 0

    position_rows = [(pos,) for pos in (None, -1, 0, *range(len(stream) + 1))]
    tokens = [(pos, token) for pos, (*_, token) in enumerate(stream)]
    assert collect_tuples(
        store.tokens_at(make_df(spark, position_rows, "position long"))
    ) == [tokens[0], *tokens]


def test_empty_store_is_readable_and_rejects_overwrite(spark, vocabulary, tmp_path):
    store = TokenStore.write(documents(spark, []), vocabulary, str(tmp_path))
    assert store.documents().collect() == [] and store.count(2) == 0
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), vocabulary, str(tmp_path))

"""Check that word-by-word encoding produces the same token IDs as the tokenizer."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from silverpay.llm import tokens
from silverpay.llm.tokens import Vocabulary
from tests.llm.corpus import generate_text

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "é",
    "я",
    "中",
    "😀",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_STRINGS, "the", "7", ".", ",", "<|endoftext|>"]
) | st.text(max_size=3)


def encode_to_lists(vocabulary, texts):
    ids, counts = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=5)
)
def test_token_ids_match_tokenizer(vocabulary, plain_ids, texts):
    assert encode_to_lists(vocabulary, texts) == list(map(plain_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for text in (
        generate_text(1, 2000),
        generate_text(2, 2000),
        generate_text(1, 2000),
    ):
        assert encode_to_lists(vocabulary, [text]) == [plain_ids(text)]


def test_batches_words_after_newline_or_before_punctuation(vocabulary, plain_ids):
    tokenizer = Mock(wraps=Tokenizer.from_file(vocabulary.path))
    encoder = tokens._WordEncoder(tokenizer)
    text = "".join(f"\nline{number} said{number}!" for number in range(320))
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)[:-1]
    assert tokenizer.encode_batch_fast.call_count == 10


def test_normalizing_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    path = str(Path(vocabulary.path).with_name("word_bpe_49k.json"))
    texts = ["Two  Words\n", "", generate_text(1)]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    assert encode_to_lists(Vocabulary(path, end_id=9), texts) == expected

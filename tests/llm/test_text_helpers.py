"""Test token IDs and word hashes against reference implementations."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedlens.llm import tokens, words
from tests.llm.corpus import ODD_TEXTS, random_prose, token_ids, tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,!'<>1aZé\0\x1c\x85\xa0 　🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokenizer_file().read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["\n\n", "."])
def test_chunked_encoding_preserves_token_ids(encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(texts).split()] == list(
        map(token_ids, texts)
    )


def test_full_cache_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    for seed in (0, 1, 0):
        assert encoder.encode([random_prose(seed)]).values.tolist() == token_ids(
            random_prose(seed)
        )


def test_other_tokenizer_types_encode_without_chunking():
    name = "word_bpe_49k.json"
    text = "It's  a Test, isn't it?"
    encoder = tokens.Encoder(tokenizer_file(name).read_text(encoding="utf-8"))
    assert encoder.encode([text]).values.tolist() == token_ids(text, name)


def test_split_words_ignores_case_and_punctuation_in_any_script():
    text = "“Été”—ÉTÉ x_1, हिन्दी ДОМ"
    assert words.split_words(text) == ["été", "été", "x", "1", "हिन्दी", "дом"]


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [text or "" for text in ODD_TEXTS]
    hashes = words.word_hashes(texts)
    word_lists = [words.split_words(text) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, word_lists))
    all_words = [word for word_list in word_lists for word in word_list]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(np.unique(hashes.values))
    )

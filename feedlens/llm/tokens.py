"""Tokenization with a ``tokenizers`` file, caching the ids of each distinct word per task."""

import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from feedlens.llm.words import Runs, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 64 << 20
_JOINED_CHUNKS = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 4, 8


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder``. The driver reads the file, by default from ``$TOKENIZER_DIR``."""
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """A faster way to get the exact ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a word, so texts are split there and
    only uncached chunks are tokenized. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._classes = _build_byte_classes(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = pa.schema(
            {"chunk": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def __reduce__(self):
        return Encoder, (self._definition,)

    def encode(self, texts: list[str]) -> Runs:
        """Return the token ids of each text."""
        if not any(self._classes):
            encoded = [self._tokenized(text) for text in texts]
            return Runs(
                np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])
            )
        chunks, text_offsets = self._chunks(texts)
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        # Arrow's memory pool would otherwise retain several times the memory in use.
        pa.default_memory_pool().release_unused()
        return Runs(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(np.int64)
        )

    def _chunks(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks and the index of each text's first chunk."""
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_split = _find_safe_split_points(data, self._classes, offsets)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        return chunks.dictionary_encode(), np.searchsorted(splits, offsets)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the ids of distinct chunks, caching new ones. The cache is cleared when full."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        indices = pc.index_in(self._known["chunk"], chunks)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        new_chunks = chunks.take(cache_misses)
        encoded = pa.table({"chunk": new_chunks, "ids": self._new_ids(new_chunks)})
        ids = (
            self._known["ids"].filter(indices.is_valid()).chunks + encoded["ids"].chunks
        )
        self._known = pa.concat_tables([self._known, encoded])
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _new_ids(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, concatenating them at safe split points to reduce call overhead."""
        byte_offsets = sizes_to_offsets(pc.binary_length(chunks))
        data = b"".join(chunks.cast(pa.binary()).to_numpy(zero_copy_only=False))
        is_boundary = ~_find_safe_split_points(data, self._classes, byte_offsets)[
            byte_offsets
        ]
        # Never append to a chunk with trailing whitespace, as that would change how it is split.
        is_boundary[1:] |= ~pc.match_substring_regex(chunks, r"[\pL\pN\pP]$").to_numpy(
            False
        )
        is_boundary[::_JOINED_CHUNKS] = True
        texts = (
            data[start:end].decode()
            for start, end in pairwise(byte_offsets[is_boundary])
        )
        ids = np.concatenate([np.empty(0, np.uint32), *map(self._tokenized, texts)])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _tokenized(self, text: str) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    added_tokens = tokenizer.get_added_tokens_decoder()
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _build_byte_classes(tokenizer: Tokenizer) -> bytes:
    """Build per-byte flags for ``_find_safe_split_points``. All 0 if splitting may be unsafe."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    classes = np.zeros(256, np.uint8)
    classes[0x21:] = _SOLID
    classes[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
    ] = 0
    for flag, chars in (
        (_SPACE, " \n"),
        (_LETTER, string.ascii_letters),
        (_STOP, ".,!?:;"),
    ):
        classes[list(chars.encode())] |= flag

    pre_tokenizer = tokenizer.pre_tokenizer
    flags = bytes(classes)
    is_splittable = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _find_safe_split_points(f"{token.content}a".encode(), flags, 0).any()
            for token in added_tokens
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )
    return flags if is_splittable else bytes(256)


def _find_safe_split_points(
    data: bytes, classes: bytes, starts: np.ndarray | int
) -> np.ndarray:
    """Return a mask of punctuation directly after a letter and the last whitespace before a word.

    The whitespace and the word must be in the same text. ``starts`` holds each text's offset.
    """
    flags = np.frombuffer(data.translate(classes), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (current_flags & _SPACE > 0) & (next_flags & _SOLID > 0)
    is_split[starts - 1] = False
    is_split[1:-1] |= (current_flags & _LETTER > 0) & (next_flags & _STOP > 0)
    return is_split

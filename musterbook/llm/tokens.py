"""Tokenization with a ``tokenizers`` definition, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Approximate memory budget for an encoder's word cache, and the overhead per cache entry.
_MEMORY_BYTES, _BYTES_PER_WORD = 48 << 20, 130
_WORDS_PER_CALL = 512


def _splits_like_gpt2(definition: dict) -> bool:
    """Return whether tokens always split between a word and trailing whitespace, "." or ","."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a GPT-2-style tokenizer always splits."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, bool]:
    """Return the worker's shared tokenizer and whether it supports word-by-word encoding.

    Each discarded tokenizer leaks megabytes, so creating one per task would exhaust the memory
    of a reused worker.
    """
    can_encode_by_word = _splits_like_gpt2(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, can_encode_by_word


class Encoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer, self._by_word = _load_tokenizer(definition)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _learn(self, words: list[bytes]) -> None:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        self._known.update(
            zip(words, (ids[start:end] for start, end in pairwise(offsets.tolist())))
        )
        self._known_bytes += (
            len(ids) + sum(map(len, words)) + _BYTES_PER_WORD * len(words)
        )

    def _make_room(self) -> None:
        """Evict the newest cache entries first, since frequent words tend to be cached early."""
        while self._known_bytes > _MEMORY_BYTES * 3 // 4:
            word, ids = self._known.popitem()
            self._known_bytes -= len(ids) + len(word) + _BYTES_PER_WORD

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if self._known_bytes > _MEMORY_BYTES:
            self._make_room()
        uncached_words = [word for word in words if word not in self._known]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_CALL])
        return pa.array(list(map(self._known.get, words)), pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word or not any(texts):
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = _find_word_boundaries(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        _, id_offsets, ids = self._ids_of(distinct_words).take(words.indices).buffers()
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            np.frombuffer(ids[start:end], ID_TYPE)
            for start, end in pairwise(bounds.tolist())
        ]

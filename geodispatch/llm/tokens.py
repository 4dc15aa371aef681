"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geodispatch.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_SENTENCE_END_PATTERN = r"""[.!?。！？]["')\]»”’]*"""
# The preprocessing pipeline of word-level vocabularies, which encode a word the same way regardless of context or case.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The pipeline splits these words after the last letter. Dotted capital I is excluded: lowercasing adds a combining mark.
_SIMPLE_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[[:punct:]]*$"
_END_OF_WORD_SUFFIX = "</w>"
_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 250


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token id."""

    definition: str = field(repr=False)
    id_bytes: int
    end_id: int
    # Boolean mask of end-of-word token ids, or None if the vocabulary is not word-level.
    ends_word: np.ndarray | None = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the word-level vocabulary in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        is_word_level = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and all(
                re.fullmatch(r"<\S*[a-z]\S*>", token["content"])
                for token in added_tokens
            )
        )
        max_id = max(
            end_id,
            len(config["model"]["vocab"]) - 1,
            *(token["id"] for token in added_tokens),
        )
        word_end_ids = (
            [
                token_id
                for token, token_id in config["model"]["vocab"].items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
            if is_word_level
            else []
        )
        ends_word = (
            np.isin(np.arange(max_id + 1), word_end_ids) if is_word_level else None
        )
        return cls(definition, 2 if max_id < 1 << 16 else 4, end_id, ends_word)

    @property
    def by_word(self) -> bool:
        """Whether a text can be encoded by concatenating the token ids of its words."""
        return self.ends_word is not None

    @property
    def dtype(self) -> str:
        """The dtype of serialized token ids: little-endian uint16 if they fit, otherwise uint32."""
        return f"<u{self.id_bytes}"


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts, each terminated by the end-of-document id."""

    ids: pa.Array
    n_tokens: np.ndarray
    # Token offsets of the sentence and line boundaries within each text, excluding its start and end.
    sentence_ends: pa.Array


class Encoder:
    """Encodes texts. With a word-level vocabulary, each distinct word is tokenized only once."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Tokenize each text in full, without adding special tokens, and append the end-of-document id."""
        ids, offsets, breaks = (
            self._by_word(texts) if self.vocabulary.by_word else self._by_text(texts)
        )
        breaks = breaks[(np.diff(breaks, prepend=0) > 0) & ~np.isin(breaks, offsets)]
        break_offsets = np.searchsorted(breaks, offsets)
        relative_breaks = breaks - np.repeat(offsets[:-1], np.diff(break_offsets))
        output_offsets = offsets + np.arange(len(offsets))
        return EncodedBatch(
            from_byte_buffer(
                np.insert(ids, offsets[1:], self.vocabulary.end_id),
                output_offsets * ids.itemsize,
            ),
            np.diff(output_offsets),
            pa.ListArray.from_arrays(
                break_offsets.astype(np.int32), relative_breaks.astype(np.int32)
            ),
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = pc.split_pattern(texts, "\n")
        words, line_offsets = split_words(lines.flatten())
        words = words.dictionary_encode()
        data, byte_offsets = to_byte_buffer(
            self._word_ids(words.dictionary).take(words.indices)
        )
        token_offsets = byte_offsets // self.vocabulary.id_bytes
        ends_sentence = pc.match_substring_regex(
            words.dictionary, f"{_SENTENCE_END_PATTERN}$"
        ).take(words.indices)
        is_break = np.concatenate(
            [[False], ends_sentence.to_numpy(zero_copy_only=False)]
        )
        is_break[line_offsets] = True
        text_offsets = line_offsets[lengths_to_offsets(lines.value_lengths())]
        return (
            data.view(self.vocabulary.dtype),
            token_offsets[text_offsets],
            token_offsets[is_break],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return serialized ids for distinct words. Case and trailing-punctuation variants share a cache entry."""
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        data, offsets = to_byte_buffer(
            pc.if_else(is_simple, pc.ascii_lower(words), words)
        )
        stems = pc.if_else(is_simple, pc.ascii_rtrim(words, string.punctuation), words)
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(stems).to_numpy()
        parts = (
            from_byte_buffer(data, part_offsets).cast(pa.string()).dictionary_encode()
        )
        ids, id_offsets = to_byte_buffer(
            self._remembered_ids(parts.dictionary).take(parts.indices)
        )
        return from_byte_buffer(ids, id_offsets[::2])

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct ``words``, tokenizing only cache misses. The cache keeps the earliest words, which include the most frequent."""
        match_indices = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self.known_ids,
                *map(
                    self._encode_joined,
                    batched(words.take(alpha_misses).to_pylist(), _ENCODE_BATCH_SIZE),
                ),
                *map(
                    self._encode_each,
                    batched(words.take(other_misses).to_pylist(), _ENCODE_BATCH_SIZE),
                ),
            ]
        )
        self.known = pa.concat_arrays([self.known, words.take(misses)])[
            :_WORD_CACHE_SIZE
        ]
        self.known_ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _encode_joined(self, words: Sequence[str]) -> pa.Array:
        """Encode alphabetic words as one string and split at end-of-word ids. Twice as fast as :meth:`_encode_each`."""
        [encoding] = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.vocabulary.dtype)
        end_offsets = np.flatnonzero(self.vocabulary.ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return from_byte_buffer(ids, np.append(0, end_offsets) * ids.itemsize)

    def _encode_each(self, words: Sequence[str]) -> pa.Array:
        ids_per_word = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                list(words), add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_word), self.vocabulary.dtype)
        return from_byte_buffer(
            ids, lengths_to_offsets(list(map(len, ids_per_word))) * ids.itemsize
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets, breaks = [], [0], []
        for text in texts.to_pylist():
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [
                match.end()
                for match in re.finditer(rf"{_SENTENCE_END_PATTERN}(?=\s)|\n", text)
            ]
            breaks.extend(
                len(ids)
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], sentence_ends
                )
            )
            ids.extend(encoding.ids)
            offsets.append(len(ids))
        return (
            np.array(ids, self.vocabulary.dtype),
            np.array(offsets),
            np.array(breaks, np.int64),
        )


class EncoderCache:
    """Holds one :class:`Encoder` per Python worker, so that its word cache is reused across tasks.

    A worker loads a broadcast value once and keeps it while its tasks use it, so an empty broadcast list acts as the cache.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._held = spark.sparkContext.broadcast([])

    def own(self) -> Encoder:
        """Return the current worker's encoder, creating it on first use."""
        if not self._held.value:
            self._held.value.append(Encoder(self._vocabulary))
        return self._held.value[0]


def ids_crc32(ids_col: str, vocabulary: Vocabulary) -> Column:
    """Compute the CRC-32 of token ids as little-endian 32-bit integers, so it does not depend on the serialized width."""
    if vocabulary.id_bytes == 4:
        return F.crc32(ids_col)

    @F.arrow_udf("bigint")
    def widened_crc32(column: pa.Array) -> pa.Array:
        widened = (
            np.frombuffer(value.as_buffer(), "<u2").astype("<u4") for value in column
        )
        return pa.array(map(zlib.crc32, widened), pa.int64(), size=len(column))

    return widened_crc32(ids_col)

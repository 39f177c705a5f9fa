"""A two-stage BPE tokenizer that runs the expensive merge step once per distinct pre-token.

A pre-token is the output of the normaliser and pre-tokenizer: a word, a digit, a run of punctuation
or a special token. Merges never cross pre-token boundaries, so a text's token ids are the
concatenated ids of its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridclim.llm.tasks import Batches, text_slices
from gridclim.llm.words import SPACE, Words

# Larger than the default slice size, because the fraction of distinct words falls as a slice grows.
_SLICE_BYTES = 4 << 20

# Normaliser and pre-tokenizer config for tokenizers that lowercase and drop whitespace. These
# process each word independently of its position, so each distinct word is split only once.
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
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

# Fast path: Latin-1 letters followed by punctuation split at that boundary without ``tokenizers``.
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]*[{re.escape(_PUNCTUATION)}]*$"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A ``tokenizers`` JSON definition, broadcast so that executors need no access to the file."""

    definition: Broadcast
    wordwise: bool
    id_type: np.dtype

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
        if any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ):
            raise ValueError(
                f"{path}: only added tokens that match literally are supported"
            )
        wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_SPLITTERS
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                for token in config["added_tokens"]
            )
        )
        vocab_size = len(config["model"]["vocab"]) + len(config["added_tokens"])
        return cls(
            spark.sparkContext.broadcast(definition),
            wordwise,
            np.min_scalar_type(vocab_size),
        )

    def split_slices(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, PreTokens]]:
        """Yield each slice of a task's documents with its pre-tokens."""
        tokenizer_parts = None
        for batch in text_slices(batches, _SLICE_BYTES):
            tokenizer_parts = tokenizer_parts or self.load()
            pre_tokens = tokenizer_parts.split(batch["text"])
            # Arrow's pool would otherwise retain the split's memory while Python allocates more.
            pa.default_memory_pool().release_unused()
            yield batch, pre_tokens

    def load(self) -> TokenizerParts:
        return TokenizerParts(self.definition.value, self.wordwise)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: each text is an ordered list of indices into ``distinct``."""

    distinct: pa.Array
    of_texts: pa.ListArray
    parts: TokenizerParts


class TokenizerParts:
    """The two tokenizer stages: ``split`` texts into pre-tokens, then ``encode`` them as ids."""

    def __init__(self, definition: str, wordwise: bool):
        tokenizer = Tokenizer.from_str(definition)
        self._wordwise = wordwise
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._splitter = (
            tokenizer.pre_tokenizer[0] if wordwise else tokenizer.pre_tokenizer
        )
        self._model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: [token_id] for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> PreTokens:
        if not self._wordwise:
            lists = pa.array(
                map(self._split_one, texts.to_pylist()), pa.list_(pa.string())
            )
            return PreTokens(*_numbered(lists), self)
        words, word_indices = _numbered(_word_lists(texts))
        distinct, pre_token_indices = _numbered(
            self._split_words(pc.ascii_rtrim(words, " "))
        )
        return PreTokens(
            distinct, flat_map_lists(word_indices, pre_token_indices), self
        )

    def encode(self, pre_tokens: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""
        get_special_ids = self._special_ids.get
        tokenize = self._model.tokenize
        for pre_token in _to_byte_level(pre_tokens) if self._wordwise else pre_tokens:
            yield get_special_ids(pre_token) or [
                piece.id for piece in tokenize(pre_token)
            ]

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        delimited = pc.binary_join_element_wise(
            letters, pc.utf8_ltrim(words, _LETTERS), " "
        )
        needs_fallback = pc.invert(pc.match_substring_regex(words, _PLAIN_WORD))
        fallback = [
            " ".join(self._split_one(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        delimited = pc.replace_with_mask(
            delimited, needs_fallback, pa.array(fallback, delimited.type)
        )
        return pc.split_pattern(pc.ascii_trim(delimited, " "), " ")

    def _split_one(self, text: str) -> list[str]:
        pre_tokens = []
        for segment in filter(None, self._specials.split(text)):
            if segment in self._special_ids:
                pre_tokens.append(segment)
            else:
                splits = self._splitter.pre_tokenize_str(self._normalize(segment))
                pre_tokens += [pre_token for pre_token, _ in splits]
        return pre_tokens


def flat_map_lists(lists: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace every element ``i`` of each list with all elements of ``replacements[i]``."""
    gathered = replacements.take(lists.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lists.offsets), gathered.values
    )


def _numbered(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode the lists, returning the distinct values and lists of indices into them."""
    encoded = lists.values.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(lists.offsets, encoded.indices)


def _word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, keeping their trailing spaces to avoid a copy."""
    words = Words.as_written(texts)
    offsets = np.append(words.starts, len(words.data)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(words.data)
    values = pa.StringArray.from_buffers(len(words.starts), *buffers)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), values)


def _to_byte_level(pre_tokens: list[str]) -> list[str]:
    """Map space-free pre-tokens to the byte-level alphabet: one printable character per byte."""
    alphabet = np.arange(256, dtype="<u2")
    unprintable = (
        (alphabet <= 32) | ((alphabet >= 127) & (alphabet <= 160)) | (alphabet == 173)
    )
    alphabet[unprintable] = 256 + np.arange(unprintable.sum())
    alphabet[SPACE] = SPACE
    code_points = alphabet[np.frombuffer(" ".join(pre_tokens).encode(), np.uint8)]
    return code_points.tobytes().decode("utf-16-le").split(" ")[: len(pre_tokens)]

"""Detect documents that contain a verbatim or paraphrased benchmark item.

Candidates are generated by comparing each document window with the benchmark passages, using cosine
similarity in a latent space. A candidate is confirmed if the surrounding text shares a long
subsequence with the item and, unless that covers nearly the whole item, also contains its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gridclim.frames import union_all
from gridclim.llm.latent_space import LatentSpace
from gridclim.llm.tasks import (
    PortableBroadcast,
    clean_text,
    select_id_and_text,
    map_text,
)
from gridclim.llm.words import Words
from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint, checkpoint_with_count

# Minimum word overlap that counts as evidence of a leak. Shorter items are never reported.
MIN_WORDS = 8

# Passages of at least _FILLS_WIDE words are matched against wide windows, the rest against narrow.
_WIDE, _NARROW, _FILLS_WIDE = 32, 16, 14

_PASSAGE_BATCH_SIZE = 1024
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "common_share": pa.float64(),
            "answer_share": pa.float64(),
            "near_word": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for candidate generation (``cosine``) and leak verification.

    A candidate is a leak if the longest common subsequence covers the fraction ``copy`` of the
    item's words, or covers ``paraphrase`` with the fraction ``answer`` of the answer words nearby.
    """

    cosine: float = 0.38
    copy: float = 0.8
    paraphrase: float = 0.5
    answer: float = 0.6


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` for every input row.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Items without an answer fall
    back to the rarest third of their words, which survive paraphrasing but rarely match by chance.
    Each leak records the item id, the matched fractions of the item and its answer, and the
    approximate word offset.

    The benchmark is broadcast in blocks of about ``block_bytes``. Documents are scanned twice, plus
    once per block. Matching ignores case and punctuation. Null and empty texts are never flagged,
    duplicate documents each get a row, and duplicate items count once. Texts are not truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    leaks_df = _with_leaks(
        documents.select("doc_id", "text"), benchmark, thresholds, block_bytes
    )
    return leaks_df.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns."""
    leaks_df = _with_leaks(documents, benchmark, thresholds, block_bytes)
    return leaks_df.where(size("leaks") == 0).select("row.*")


class LeakEvidence(NamedTuple):
    common_share: float
    answer_share: float


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item with its text (``words``) and ``answer`` stored as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray

    @property
    def _positions(self) -> dict[int, int]:
        position_masks: dict[int, int] = {}
        for position, word in enumerate(self.words.tolist()):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks

    def verify(
        self, region: list[int], thresholds: LeakThresholds
    ) -> LeakEvidence | None:
        """Return the best evidence in spans of twice the item's length, or None if insufficient."""
        n_words = len(self.words)
        position_masks = self._positions
        min_lcs = max(MIN_WORDS, min(thresholds.paraphrase, thresholds.copy) * n_words)
        if lcs_length(position_masks, n_words, region) < min_lcs:
            return None
        starts = range(0, max(len(region) - n_words, 1), n_words // 2)
        best_lcs = max(
            lcs_length(position_masks, n_words, region[start : start + 2 * n_words])
            for start in starts
        )
        answer_share = len(set(self.answer.tolist()).intersection(region)) / len(
            self.answer
        )
        is_confirmed = (
            best_lcs >= thresholds.copy * n_words or answer_share >= thresholds.answer
        )
        return (
            LeakEvidence(best_lcs / n_words, answer_share)
            if best_lcs >= min_lcs and is_confirmed
            else None
        )


def lcs_length(
    position_masks: dict[int, int], reference_length: int, words: list[int]
) -> int:
    """Return the length of the longest common subsequence of ``words`` and a reference sequence.

    ``position_masks`` maps each reference word to a bitmask of its positions. A single integer
    holds a full row of the dynamic programming table
    (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    unmatched = full_mask = (1 << reference_length) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return reference_length - unmatched.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items, with their passage embeddings and item indices keyed by window width."""

    space: LatentSpace
    items: list[BenchmarkItem]
    passages: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, space: LatentSpace, table: pa.Table) -> BenchmarkIndex:
        texts, answers = (
            _hash_words(table[name].combine_chunks()) for name in ("text", "answer")
        )
        items = [
            BenchmarkItem(
                item_id,
                words,
                np.unique(answer) if len(answer) else _rarest_third(words, space),
            )
            for item_id, words, answer in zip(
                table["item_id"].to_pylist(), texts, answers
            )
            if len(words) >= MIN_WORDS
        ]
        passages_by_width: dict[int, list] = {}
        for item_idx, item in enumerate(items):
            for words in np.array_split(item.words, -(-len(item.words) // _WIDE)):
                width = _WIDE if len(words) >= _FILLS_WIDE else _NARROW
                passages_by_width.setdefault(width, []).append((words, item_idx))
        passages = {}
        for width, entries in passages_by_width.items():
            words, item_indices = zip(*entries)
            vectors = space.embed(
                np.concatenate(words), np.array(list(map(len, words)))
            )
            passages[width] = vectors, np.array(item_indices)
        return cls(space, items, passages)

    def candidates(
        self, hashes: np.ndarray, word_counts: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, word offset, width) for windows similar to a passage."""
        for width, (vectors, item_indices) in self.passages.items():
            for text_indices, starts, window_vectors in self.space.windows(
                hashes, word_counts, width
            ):
                for offset in range(0, len(item_indices), _PASSAGE_BATCH_SIZE):
                    similarities = (
                        window_vectors
                        @ vectors[offset : offset + _PASSAGE_BATCH_SIZE].T
                    )
                    window, passage = np.divmod(
                        np.flatnonzero(similarities >= min_similarity),
                        similarities.shape[1],
                    )
                    matches = np.column_stack(
                        [
                            text_indices[window],
                            item_indices[offset + passage],
                            starts[window],
                        ]
                    )
                    yield from ((*candidate, width) for candidate in matches.tolist())

    def search(self, texts: pa.Array, thresholds: LeakThresholds) -> pa.Array:
        """Return the leaks in each text, keeping the strongest evidence per benchmark item."""
        words = Words.normalised(texts)
        hashes = words.hashes()
        offsets = words.bounds.tolist()
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, start, width in self.candidates(
            hashes, words.counts, thresholds.cosine
        ):
            item = self.items[item_idx]
            text_hashes = hashes[offsets[text_idx] : offsets[text_idx + 1]]
            margin = len(item.words) * 3 // 2
            region = text_hashes[
                max(start - margin, 0) : start + width + margin
            ].tolist()
            if evidence := item.verify(region, thresholds):
                best_matches[text_idx][item_idx] = max(
                    best_matches[text_idx].get(item_idx, ()), (*evidence, start)
                )
        leaks = [
            [(self.items[i].item_id, *matches[i]) for i in sorted(matches)]
            for matches in best_matches
        ]
        return pa.array(leaks, _LEAKS_TYPE)


def _with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks`` array."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        clean_text().alias("text"),
        clean_text(answer).alias("answer"),
    )
    # Fit on the items too, so the latent space covers words that appear only in the benchmark.
    space = LatentSpace.fit(
        select_id_and_text(documents).union(items.select("item_id", "text"))
    )
    item_bytes = octet_length("text") + octet_length("answer") + 16
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1

    def find_block_leaks(block: int) -> Column:
        in_block = pmod(xxhash64(*items.columns), lit(n_blocks)) == block
        index = BenchmarkIndex.build(space, items.where(in_block).distinct().toArrow())
        broadcast_index = PortableBroadcast(index)
        return_type = from_arrow_type(_LEAKS_TYPE).simpleString()
        return map_text(
            "text",
            lambda texts: broadcast_index.value.search(texts, thresholds),
            return_type,
        )

    rows = documents.select(
        struct("*").alias("row"), "text", md5("text").alias("digest")
    )
    leaks = find_block_leaks(0)
    if n_blocks > 1:
        # A task holds one block at a time, so each additional block needs a separate scan.
        matches = union_all(
            checkpoint(
                rows.select("digest", explode(find_block_leaks(block)).alias("leak"))
            )
            for block in range(1, n_blocks)
        )
        agg_exprs = collect_set("leak").alias("further"), count("*").alias("count")
        rows = join_lookup(
            rows,
            *checkpoint_with_count(matches.groupBy("digest").agg(*agg_exprs)),
            "digest",
        )
        leaks = concat(leaks, coalesce("further", array()))
    return rows.select("row", sort_array(leaks).alias("leaks"))


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words.normalised(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _rarest_third(words: np.ndarray, space: LatentSpace) -> np.ndarray:
    unique_words = np.unique(words)
    sorted_by_idf = unique_words[np.argsort(-space.rarity(unique_words), kind="stable")]
    return sorted_by_idf[: -(-len(unique_words) // 3)]

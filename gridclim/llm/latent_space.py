"""Latent semantic embeddings for passages, from a randomised SVD of the corpus's TF-IDF matrix.

The matrix A has one row per passage and is never materialised. The first pass accumulates document
frequencies and a sketch Aᵀ Ω, where Ω has one random sign per row. The sketch's columns give a
basis Q for the dominant subspace. A second pass accumulates (A Q)ᵀ (A Q), whose eigenvectors rotate
Q into the right singular vectors.
See Halko et al., "Finding Structure with Randomness" (SIAM Review 2011).

Power iterations are deliberately omitted: they would suppress the rare words that identify a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridclim.llm.arrays import sizes_to_offsets, combine_hashes, segment_indices
from gridclim.llm.tasks import Batches, sum_arrays, text_slices
from gridclim.llm.words import Words

# Number of feature hashing buckets. One extra term with weight 0 pads the ends of texts.
N_TERMS = 1 << 14
PASSAGE_WORDS = 32

_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TermBlocks:
    """Fixed-width rows of ``terms``, each with its ``text`` index and position in it (``place``).

    Terms are deduplicated within a row so that a repeated word cannot dominate it.
    """

    terms: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def cut(
        cls, hashes: np.ndarray, word_counts: np.ndarray, width: int, at_least: int = 0
    ) -> TermBlocks:
        """Split concatenated word hashes into padded rows, with ``at_least`` or more per text."""
        n_rows = np.maximum(-(-word_counts // width), at_least)
        shift = (sizes_to_offsets(n_rows) * width - sizes_to_offsets(word_counts))[
            :-1
        ].repeat(word_counts)
        terms = np.full(n_rows.sum() * width, N_TERMS, np.int32)
        terms[np.arange(len(hashes)) + shift] = hashes & np.uint64(N_TERMS - 1)
        terms = np.sort(terms.reshape(-1, width), axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = N_TERMS
        return cls(terms, *segment_indices(n_rows))

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each row."""
        sums = np.zeros((len(self.terms), term_vectors.shape[1]), np.float32)
        for start in range(0, len(sums), _ROW_BATCH_SIZE):
            batch_sums = sums[start : start + _ROW_BATCH_SIZE]
            for column in self.terms[start : start + _ROW_BATCH_SIZE].T:
                batch_sums += term_vectors.take(column, axis=0)
        return sums


@dataclass(frozen=True)
class LatentSpace:
    """Embeds a passage as the sum of its words' ``term_vectors``, which are IDF-weighted."""

    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, rank: int = 128) -> LatentSpace:
        """Fit the SVD on all passages of ``texts`` (``doc_id``, ``text``) in two scans."""
        sketch_dim = rank + _OVERSAMPLING
        sums = sum_arrays(
            texts, _add_sketch, (N_TERMS + 1, sketch_dim + 1), np.float32
        ).astype(float)
        doc_freq, n_passages = sums[:, -1], sums[-1, -1]
        idf = np.log((n_passages + 1) / (doc_freq + 0.5))[:, None]
        idf[N_TERMS] = 0
        basis, _ = np.linalg.qr(idf * sums[:, :-1])
        broadcast_basis = texts.sparkSession.sparkContext.broadcast(
            (idf * basis).astype(np.float32)
        )

        def add_products(total: np.ndarray, batches: Batches) -> None:
            for _, passages in _iter_passages(batches):
                projected = passages.project(broadcast_basis.value)
                total += projected.T @ projected

        eigenvalues, eigenvectors = np.linalg.eigh(
            sum_arrays(texts, add_products, (sketch_dim, sketch_dim), float)
        )
        singular_values = np.sqrt(eigenvalues[::-1][:rank].clip(min=1e-9))
        # Downweight the top components, which only capture the language of a passage.
        damping = (np.median(singular_values) / singular_values).clip(0.2, 1)
        vectors = idf * basis @ eigenvectors[:, ::-1][:, :rank] * damping
        return cls(idf[:, 0], vectors.astype(np.float32), singular_values)

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[hashes & np.uint64(N_TERMS - 1)]

    def embed(self, hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Embed short texts, given as concatenated word hashes, into unit vectors."""
        blocks = TermBlocks.cut(
            hashes, word_counts, word_counts.max(initial=1), at_least=1
        )
        return _l2_normalise(blocks.project(self.term_vectors))

    def windows(
        self, hashes: np.ndarray, word_counts: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, word offsets, unit vectors) for 50%-overlap windows."""
        half_windows = TermBlocks.cut(hashes, word_counts, width // 2, at_least=2)
        batch_size = 8 * _ROW_BATCH_SIZE
        for start in range(0, len(half_windows.text) - 1, batch_size - 1):
            rows = slice(start, start + batch_size)
            batch = TermBlocks(
                half_windows.terms[rows],
                half_windows.text[rows],
                half_windows.place[rows],
            )
            sums = batch.project(self.term_vectors)
            window_starts = np.flatnonzero(batch.text[:-1] == batch.text[1:])
            vectors = _l2_normalise((sums[:-1] + sums[1:])[window_starts])
            yield batch.text[window_starts], batch.place[window_starts] * (
                width // 2
            ), vectors


def _iter_passages(batches: Batches) -> Iterator[tuple[np.ndarray, TermBlocks]]:
    for batch in text_slices(batches):
        words = Words.normalised(batch["text"])
        doc_ids = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
        yield doc_ids, TermBlocks.cut(words.hashes(), words.counts, PASSAGE_WORDS)


def _add_sketch(total: np.ndarray, batches: Batches) -> None:
    """Add each passage's terms, with a random sign, to a random sketch column of ``total``.

    The last column is reserved for the number of passages containing each term. Its entry for the
    padding term holds the total passage count.
    """
    n_columns = total.shape[1]
    for doc_ids, passages in _iter_passages(batches):
        hashes = (
            combine_hashes(doc_ids[passages.text], passages.place.view(np.uint64)) >> 1
        ).view(np.int64)
        column = (hashes >> 1) % (n_columns - 1)
        sign = 2 * (hashes & 1) - 1
        flat_indices = passages.terms * n_columns + column[:, None]
        np.add.at(
            total.reshape(-1),
            flat_indices.ravel(),
            sign.astype(total.dtype).repeat(PASSAGE_WORDS),
        )
        doc_freq = np.bincount(passages.terms.ravel(), minlength=N_TERMS + 1)
        doc_freq[N_TERMS] = len(passages.terms)
        total[:, -1] += doc_freq


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-12)[:, None]
    return vectors

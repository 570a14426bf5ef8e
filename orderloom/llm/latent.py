"""Latent semantic analysis of a whole corpus by distributed randomised SVD."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.batches import sum_arrays
from orderloom.llm.passages import TERMS, Passages, SparseMatrix

# Larger vocabularies share columns modulo this limit, which bounds the size of every broadcast matrix.
MAX_COLUMNS = 2**15 - 1
OVERSAMPLING = 16


@dataclass(frozen=True)
class TfIdf:
    """IDF weights for hashed terms, and each term's column index (-1 for out-of-vocabulary terms)."""

    idf: np.ndarray
    columns: np.ndarray

    @classmethod
    def over(cls, idf: np.ndarray, terms: np.ndarray) -> TfIdf:
        """Build a TF-IDF weighting whose vocabulary is restricted to ``terms``.

        Other terms cannot contribute to a dot product with these, so they only affect the vector norms.
        """
        columns = np.full(TERMS, -1, np.int16)
        terms = np.unique(terms)
        columns[terms] = np.arange(len(terms)) % MAX_COLUMNS
        return cls(idf, columns)

    def unit_vectors(self, counts: SparseMatrix) -> SparseMatrix:
        """Return sublinear TF-IDF rows, L2-normalised before out-of-vocabulary terms are dropped."""
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        norms = np.sqrt(np.bincount(counts.rows, weights * weights)).astype(np.float32)
        columns = self.columns[counts.columns]
        in_vocab_idx = np.flatnonzero(columns >= 0)
        rows = counts.rows[in_vocab_idx]
        return SparseMatrix(
            counts.height,
            rows,
            columns[in_vocab_idx],
            weights[in_vocab_idx] / norms[rows],
        )


def compute_idf(texts: DataFrame, passage_words: int) -> tuple[np.ndarray, int]:
    """Return the smoothed passage-level IDF of every hashed term in ``text``, and the number of passages."""

    def count_passage_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = Passages.cut(batch["text"], passage_words, passage_words).term_counts()
        return np.append(np.bincount(counts.columns, minlength=TERMS), counts.height)

    totals = sum_arrays(texts, count_passage_frequencies, [TERMS + 1])
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32), int(
        totals[-1]
    )


def randomised_svd(
    texts: DataFrame,
    passage_words: int,
    tfidf: TfIdf,
    focus_rows: SparseMatrix,
    focus_weight: float,
    rank: int,
    power_passes: int = 0,
) -> np.ndarray:
    """Compute the top right singular vectors of the corpus passage matrix stacked on ``focus_rows``.

    Each focus row has the weight of ``focus_weight`` passages. The random test matrix first goes through
    two power iterations on the focus rows alone, which need no corpus scan. Tasks then multiply it by
    the Gram matrix of their passages, and the single-pass Nystrom method recovers the vectors from the
    sum (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
    """
    num_columns = int(tfidf.columns.max()) + 1
    sketch = np.random.default_rng(0).standard_normal(
        (num_columns, min(num_columns, rank + OVERSAMPLING))
    )
    for _ in range(2):
        sketch = focus_rows.gram_times(sketch) + 0.01 * sketch
    for _ in range(1 + power_passes):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_corpus_gram(
            texts, passage_words, tfidf, basis
        ) + focus_weight * focus_rows.gram_times(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    above_tolerance = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


def _multiply_corpus_gram(
    texts: DataFrame, passage_words: int, tfidf: TfIdf, dense: np.ndarray
) -> np.ndarray:
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
        (tfidf, np.ascontiguousarray(dense, np.float32))
    )

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        local_tfidf, matrix = broadcast_inputs.value
        chunks = Passages.cut(batch["text"], passage_words, passage_words).in_steps()
        return sum(
            local_tfidf.unit_vectors(passages.term_counts()).gram_times(matrix)
            for passages in chunks
        )

    product = sum_arrays(texts, multiply_batch, dense.shape)
    broadcast_inputs.destroy()
    return product

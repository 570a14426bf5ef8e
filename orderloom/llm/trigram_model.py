"""Language identification with naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, try_element_at, xxhash64

from orderloom.llm.batches import bytes_and_offsets, map_batches, sanitize_utf8

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# The model takes a megabyte per language and is broadcast.
MAX_LANGUAGES = 200
SMOOTHING = 1e-2

_LETTER_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log probabilities of each trigram bucket, and a mask of the buckets seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's normalized likelihoods and the fraction of its trigrams seen in training."""
        buckets, offsets = _hash_trigrams(texts)
        lengths = np.diff(offsets)

        def sum_per_text(table: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(lengths))
            sums[lengths > 0] = np.add.reduceat(
                table.take(buckets), offsets[:-1][lengths > 0]
            )
            return sums

        # Divide by three because every byte contributes to three overlapping trigrams.
        log_likelihoods = (
            np.column_stack([sum_per_text(table) for table in self.log_probabilities])
            / 3
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True), sum_per_text(
            self.seen
        ) / np.maximum(lengths, 1)


def fit_trigram_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> TrigramModel:
    """Fit a model on about ``texts_per_language`` full texts per label, sampled by a hash of their id.

    Rows with a null label or text are skipped. If no rows remain, the model treats every trigram as unseen.
    """
    sample_key = (pmod(xxhash64(id_col), lit(1 << 40)) / (1 << 40)).alias("draw")
    df = docs.select(
        col(label_col).cast("string").alias("label"),
        sanitize_utf8(text_col).alias("text"),
        sample_key,
    )
    label_counts = dict(
        df.dropna().groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} languages")
    languages = sorted(label_counts) or ["und"]
    fractions = [
        lit(item)
        for lang in languages
        for item in (lang, texts_per_language / label_counts.get(lang, 1))
    ]
    sample = df.filter(col("draw") < try_element_at(create_map(*fractions), "label"))

    def count_trigrams(batch: pa.RecordBatch) -> Sequence:
        buckets, offsets = _hash_trigrams(batch["text"])
        lang_ids = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        return np.unique(
            np.repeat(lang_ids, np.diff(offsets)) * BUCKETS + buckets.astype(np.int32),
            return_counts=True,
        )

    indices, totals = (
        map_batches(sample, count_trigrams, "cell int, times bigint")
        .groupBy("cell")
        .sum("times")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    counts.ravel()[indices.to_numpy()] = totals.to_numpy()
    # Apply the same uniform smoothing to every language so unseen trigrams do not favour those with little data.
    probs = (1 - SMOOTHING) * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + SMOOTHING / BUCKETS
    return TrigramModel(
        tuple(languages), np.log(probs), counts.any(axis=0).astype(np.float32)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into that array."""
    data, offsets = bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    letters = b" " + data.tobytes().translate(_LETTER_BYTE_TABLE) + b"   "
    positions = np.flatnonzero(np.frombuffer(letters, np.uint8, offset=1) != ord(" "))
    trigrams = (
        np.ndarray(len(data), "<u4", letters, strides=1) << np.uint32(8) >> np.uint32(8)
    )
    return (trigrams * _HASH_MULTIPLIER >> np.uint32(32 - BUCKET_BITS))[
        positions
    ].astype(np.intp), np.searchsorted(positions, offsets)

"""Detect verbatim and paraphrased benchmark contamination in a corpus using latent semantic retrieval."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, pmod, struct, xxhash64

from orderloom.llm import latent
from orderloom.llm.batches import rows_to_columns, map_batches, store, sanitize_utf8
from orderloom.llm.passages import Passages, SparseMatrix, hash_words

# Approximate text size of a benchmark shard. Each shard is collected, broadcast and searched independently.
SHARD_BYTES = 4 * 1024**2
ITEM_PASSAGE_WORDS = 64
ITEM_PASSAGE_STRIDE = 48
ITEMS_PER_STEP = 128
TRAILING_WORDS = 4

LEAKS_SCHEMA = "id bigint, item_id bigint, kind string, cosine double, common_share double, answer_found boolean"


@dataclass(frozen=True)
class LeakRules:
    """Passage retrieval settings and leak detection thresholds.

    Attributes:
        passage_words: Corpus passage length in words. The sliding window's stride is half of this.
        rank: Number of dimensions in the latent space.
        min_cosine: Minimum cosine similarity for a candidate, as a fraction of what a verbatim copy would
            score. Low enough to retrieve an excerpt of ``verbatim_words`` words.
        verbatim_words: Consecutive matching words required for a verbatim leak. Shorter items must match in full.
        min_common_words: Minimum longest common subsequence (LCS) length for a paraphrase, in words.
        min_common_share: Minimum fraction of the item's passage that the LCS must also cover.
        min_common_share_with_answer: Replaces ``min_common_share`` when the item's answer appears nearby.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.2
    verbatim_words: int = 13
    min_common_words: int = 8
    min_common_share: float = 0.7
    min_common_share_with_answer: float = 0.5


@dataclass(frozen=True)
class _Shard:
    """A shard of benchmark passages and the latent space used to search for them."""

    item_ids: list[int]
    passages: Passages
    answers: list[bytes]
    weighting: latent.TfIdf
    vectors: SparseMatrix
    basis: np.ndarray
    targets: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find documents that contain an item from ``benchmark``, which must have ``item_id`` and ``text`` columns.

    The latent space is fitted on the TF-IDF vectors of all corpus and benchmark passages, with both
    sets given equal total weight so that the corpus does not dominate. Every corpus passage is projected
    into it. When a passage has high cosine similarity to an item, its surrounding words are compared with
    the item's. An item with no answer in ``answer_col`` is treated as a completion task, with its
    trailing words as the answer.

    Case and punctuation are ignored. Texts and items that are null or contain no words never match, and
    documents with a null id are dropped. Duplicate rows are reported once, other columns are ignored,
    and either table may be empty.

    Returns:
        One row per document and item: ``id_col``, ``item_id``, ``kind`` (``verbatim`` or ``paraphrase``),
        and the best passage's ``cosine``, ``common_share`` and ``answer_found``.
    """
    spark = docs.sparkSession
    corpus = docs.select(
        col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    ).dropna(subset="id")
    answer = sanitize_utf8(answer_col) if answer_col else lit("")
    items = benchmark.select(
        "item_id", sanitize_utf8("text").alias("text"), answer.alias("answer")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0)
        / shard_bytes
    )
    idf, passage_count = latent.compute_idf(corpus, rules.passage_words)

    leak_dfs = [spark.createDataFrame([], LEAKS_SCHEMA).limit(0)]
    for shard_idx in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard_idx
        ).toArrow()
        if shard := _fit_shard(
            corpus, shard_items.sort_by("text"), idf, passage_count, rules
        ):
            leak_dfs.append(_search_shard(corpus, shard, rules))
    best_match = F.max(struct("kind", "common_share", "answer_found", "cosine")).alias(
        "best"
    )
    leaks = reduce(DataFrame.union, leak_dfs).groupBy("id", "item_id").agg(best_match)
    return leaks.select(
        col("id").alias(id_col),
        "item_id",
        "best.kind",
        "best.cosine",
        "best.common_share",
        "best.answer_found",
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the longest common subsequence length. Bit-parallel, with one bit per element of ``left``."""
    word_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word_mask in filter(None, map(word_masks.get, right)):
        matches = unmatched & word_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _fit_shard(
    corpus: DataFrame,
    items: pa.Table,
    idf: np.ndarray,
    passage_count: int,
    rules: LeakRules,
) -> _Shard | None:
    passages = Passages.cut(
        items["text"].combine_chunks(), ITEM_PASSAGE_WORDS, ITEM_PASSAGE_STRIDE
    )
    counts = passages.term_counts()
    if not counts.height or not passage_count:
        return None
    tfidf = latent.TfIdf.over(idf, counts.columns)
    vectors = tfidf.unit_vectors(counts)
    basis = latent.randomised_svd(
        corpus,
        rules.passage_words,
        tfidf,
        vectors,
        passage_count / counts.height,
        rules.rank,
    )
    projected = vectors.times(basis)
    # Divide by the squared norm to compensate for the part of each item vector lost in the projection.
    targets = projected / np.maximum((projected**2).sum(axis=1, keepdims=True), 1e-3)
    answer_words, answer_offsets = hash_words(items["answer"].combine_chunks())
    answer_text_pairs = zip(
        np.split(answer_words, answer_offsets[1:-1]),
        np.split(passages.words, passages.offsets[1:-1]),
    )
    answers = [
        (answer if len(answer) else words[-TRAILING_WORDS:]).tobytes()
        for answer, words in answer_text_pairs
    ]
    return _Shard(
        items["item_id"].to_pylist(), passages, answers, tfidf, vectors, basis, targets
    )


def _search_shard(corpus: DataFrame, shard: _Shard, rules: LeakRules) -> DataFrame:
    broadcast_shard = corpus.sparkSession.sparkContext.broadcast(shard)
    window_size = rules.passage_words

    def search_batch(batch: pa.RecordBatch) -> Sequence:
        doc_ids = batch["id"].to_pylist()
        passages = Passages.cut(batch["text"], window_size, window_size // 2)
        return rows_to_columns(
            (
                row
                for chunk in passages.in_steps()
                for row in _find_passage_leaks(
                    chunk, doc_ids, broadcast_shard.value, rules
                )
            ),
            6,
        )

    leaks = store(map_batches(corpus, search_batch, LEAKS_SCHEMA), "leaks")
    broadcast_shard.destroy()
    return leaks


def _retrieve_candidates(
    passages: Passages, shard: _Shard, rules: LeakRules
) -> Iterator[tuple[int, int, float]]:
    """Yield the corpus passage index, item passage index and cosine similarity of each candidate pair.

    The threshold is scaled by the length ratio, which limits the cosine when one passage contains the other.
    With more items than dimensions, latent cosines are noisy, so hits are confirmed on the full vectors.
    """
    vectors = shard.weighting.unit_vectors(passages.term_counts())
    projected = vectors.times(shard.basis)
    length_ratio = (shard.passages.end - shard.passages.start) / rules.passage_words
    thresholds = (
        rules.min_cosine * np.sqrt(np.minimum(length_ratio, 1 / length_ratio))
    ).astype(np.float32)
    for start in range(0, len(thresholds), ITEMS_PER_STEP):
        chunk = slice(start, start + ITEMS_PER_STEP)
        hits = np.flatnonzero(
            shard.targets[chunk] @ projected.T >= thresholds[chunk, None]
        )
        target_idx = start + hits // len(projected)
        row_idx = hits % len(projected)
        cosines = vectors.row_products(row_idx, shard.vectors, target_idx)
        confirmed = cosines >= thresholds[target_idx]
        yield from zip(
            row_idx[confirmed].tolist(),
            target_idx[confirmed].tolist(),
            cosines[confirmed].tolist(),
        )


def _find_passage_leaks(
    passages: Passages, doc_ids: Sequence[int], shard: _Shard, rules: LeakRules
) -> Iterator[tuple]:
    item_passages = shard.passages
    for passage_idx, target_idx, cosine in _retrieve_candidates(passages, shard, rules):
        doc_idx = passages.text[passage_idx]
        item_idx = item_passages.text[target_idx]
        item_words = item_passages.words[
            item_passages.start[target_idx] : item_passages.end[target_idx]
        ]
        start = max(
            passages.offsets[doc_idx], passages.start[passage_idx] - len(item_words)
        )
        end = min(
            passages.offsets[doc_idx + 1], passages.end[passage_idx] + len(item_words)
        )
        lcs_length = common_subsequence_length(
            item_words.tolist(), passages.words[start:end].tolist()
        )
        ngram_size, lcs_ratio = min(
            rules.verbatim_words, len(item_words)
        ), lcs_length / len(item_words)
        if lcs_length < min(ngram_size, rules.min_common_words):
            continue
        context = passages.words[
            start : min(passages.offsets[doc_idx + 1], end + ITEM_PASSAGE_WORDS)
        ].tobytes()
        answer_found = shard.answers[item_idx] in context
        min_lcs_ratio = (
            rules.min_common_share_with_answer
            if answer_found
            else rules.min_common_share
        )
        if any(
            item_words[i : i + ngram_size].tobytes() in context
            for i in range(len(item_words) - ngram_size + 1)
        ):
            yield doc_ids[doc_idx], shard.item_ids[
                item_idx
            ], "verbatim", cosine, lcs_ratio, answer_found
        elif lcs_length >= rules.min_common_words and lcs_ratio >= min_lcs_ratio:
            yield doc_ids[doc_idx], shard.item_ids[
                item_idx
            ], "paraphrase", cosine, lcs_ratio, answer_found

"""Exact substring deduplication: use a suffix array to remove all repeated passages of a minimum length.

Sorting one suffix per byte would shuffle about 100 times the corpus size. Two steps shrink the suffix
array without losing matches, and a third restores byte-level precision:

1. Candidate regions. Every repeated window contains a sampled substring of half its length that also
   repeats. Only the text around those samples is retained, and identical regions are deduplicated.
2. Phrases. Regions are split at content-defined landmarks, so identical passages split the same way. The
   63-bit phrase hashes form the suffix array's alphabet. Common prefixes of adjacent suffixes are repeats.
3. Boundaries. A window that extends into a phrase where adjacent suffixes differ is resolved by its own
   128-bit digest, as is the rare window with no complete phrase. Among the suffixes that share a
   window's complete phrases, each variant of the two surrounding phrases is adjacent to another variant
   somewhere, so every potential match emits a digest.

Word-level repeats use the same pipeline, with each word replaced by its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from orderloom.llm import landmarks, suffix_array
from orderloom.llm.batches import (
    bytes_and_offsets,
    rows_to_columns,
    expand_counts,
    items_and_offsets,
    map_batches,
    iter_rows,
    store,
    store_outcome,
    text_or_empty,
)

WINDOWS_PER_REGION = 1 << 16
# Periodic text needs one digest per byte, so the hashing stages process text in small batches.
STEP_BYTES = 1 << 19
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_WORD_HASH_BYTES = 8
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# The smaller side of these joins grows with the corpus, so it is never broadcast. A shuffle hash join
# avoids sorting the texts.
_HASH_JOIN_HINT = "shuffle_hash"

# A document span. It is a repeat if its digest occurs more than once, or is null (already confirmed).
_EVIDENCE_SCHEMA = "doc bigint, start int, end int, digest binary"
_REGIONS_SCHEMA = "doc bigint, start int, text binary, digest binary"
_PHRASES_SCHEMA = (
    "doc bigint, start int, text binary, cuts array<int>, symbols array<bigint>"
)


@dataclass(frozen=True)
class _WindowParams:
    """Size parameters derived from the window length. Windows start at multiples of ``unit``."""

    window: int
    unit: int = 1

    @property
    def sample(self) -> int:
        return self.window // 2

    @property
    def radius(self) -> int:
        return self.window // 10

    @property
    def landmark(self) -> int:
        return 2 * self.radius + landmarks.NGRAM_BYTES

    @property
    def depth(self) -> int:
        """Maximum number of phrases needed to cover a window: its maximum landmark count plus one."""
        return (self.window - self.landmark) // (self.radius + 1) + 2


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Find the byte spans covered by substrings of length ``min_bytes`` that occur more than once.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences may be in the same document
    and may overlap, but never cross documents. All are reported, including the first. Rows with a null id
    are ignored. Duplicate rows count as repeats, and rows with the same id share their spans.

    If ``min_words`` is set, any repeated run of that many words also counts, regardless of its byte
    length. Words are split on ASCII whitespace, which may differ between occurrences.

    Returns:
        ``id_col`` and ``spans`` for each document with repeats. Spans are maximal and sorted, with byte
        offsets ``start`` (inclusive) and ``end`` (exclusive).
    """
    if min_bytes < 20:
        raise ValueError("min_bytes must be at least 20")
    if min_words is not None and min_words < 3:
        raise ValueError("min_words must be at least 3")
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    texts = texts.filter(col("doc").isNotNull())
    find_byte_spans = partial(_find_repeated_spans, texts, _WindowParams(min_bytes))

    def find_all_spans() -> DataFrame:
        byte_spans = store_outcome(spark, find_byte_spans, "repeated-bytes").select(
            "doc", inline("spans")
        )
        return _merge_into_spans(
            byte_spans.union(_find_repeated_words(texts, min_words)), 1
        )

    find_spans = find_byte_spans if min_words is None else find_all_spans
    return store_outcome(spark, find_spans, "repeats").withColumnRenamed("doc", id_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each row's text.

    Returns:
        One row per input row: ``row``, a struct of the input columns (to avoid name collisions); ``spans``,
        empty if nothing is removed; ``kept_bytes``, the exact remaining bytes; and ``kept_text``, which also
        drops characters split by a span boundary.
    """
    rows = docs.select(struct("*").alias("row"))
    repeated_spans = find_repeats(docs, min_bytes, id_col, text_col, min_words).toDF(
        "doc", "spans"
    )
    joined = rows.join(
        repeated_spans.hint(_HASH_JOIN_HINT),
        rows["row"][id_col] == repeated_spans["doc"],
        "left",
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    text = coalesce(col("row")[text_col], lit("")).cast("binary")
    return joined.select(
        "row",
        spans.alias("spans"),
        _remove_spans(text, spans, whole_characters=False)
        .cast("binary")
        .alias("kept_bytes"),
        _remove_spans(text, spans, whole_characters=True).alias("kept_text"),
    )


def _find_repeated_spans(texts: DataFrame, scale: _WindowParams) -> DataFrame:
    """Return each document's maximal spans covered by repeated windows, in units of ``scale.unit`` bytes."""
    texts = texts.filter(length("text") >= scale.window)
    evidence = store_outcome(
        texts.sparkSession, lambda: _compute_suffix_evidence(texts, scale), "evidence"
    )
    unit_bounds = {
        "start": ceil(col("start") / scale.unit),
        "end": floor(col("end") / scale.unit),
    }
    return _merge_into_spans(
        _filter_repeated(evidence).withColumns(unit_bounds), scale.window // scale.unit
    )


def _find_repeated_words(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one byte span per maximal run of repeated words, from its first word through its last."""

    def find_word_spans() -> DataFrame:
        hashed_texts = store(
            map_batches(texts, _hash_words, "doc bigint, text binary"), "hashed-words"
        )
        return _find_repeated_spans(
            hashed_texts, _WindowParams(min_words * _WORD_HASH_BYTES, _WORD_HASH_BYTES)
        )

    word_spans = store_outcome(texts.sparkSession, find_word_spans, "repeated-words")
    return map_batches(
        texts.join(word_spans.hint(_HASH_JOIN_HINT), "doc"),
        _word_spans_to_byte_spans,
        "doc bigint, start bigint, end bigint",
    )


def _hash_words(batch: pa.RecordBatch) -> Sequence:
    return batch["doc"], [
        b"".join(map(xxh3_64_digest, text.split()))
        for text in batch["text"].to_pylist()
    ]


def _word_spans_to_byte_spans(batch: pa.RecordBatch) -> Sequence:
    byte_spans = []
    for doc, text, spans in iter_rows(batch):
        word_bounds = np.flatnonzero(
            np.diff(
                _IS_WORD_BYTE[np.frombuffer(text, np.uint8)],
                prepend=False,
                append=False,
            )
        )
        runs = (
            word_bounds.reshape(-1, 2)[span["start"] : span["end"]] for span in spans
        )
        # A span from another row with the same id may be out of range for this row.
        byte_spans += [(doc, run[0, 0], run[-1, 1]) for run in runs if len(run)]
    return rows_to_columns(byte_spans, 3)


def _compute_suffix_evidence(texts: DataFrame, scale: _WindowParams) -> DataFrame:
    def find_candidate_spans() -> DataFrame:
        # Sample very long texts in chunks. The overlaps yield false positives, which the suffix array filters out.
        starts = explode(
            sequence(lit(0), length("text") - scale.window, lit(STEP_BYTES))
        )
        chunk_text = substring("text", col("start") + 1, STEP_BYTES + scale.window - 1)
        chunks = texts.withColumn("start", starts).withColumn("text", chunk_text)
        samples = store(
            map_batches(
                chunks, partial(_sample_substrings, scale), _EVIDENCE_SCHEMA, STEP_BYTES
            ),
            "samples",
        )
        return _merge_into_spans(_filter_repeated(samples), scale.window)

    candidates = texts.join(
        store_outcome(texts.sparkSession, find_candidate_spans, "suspects").hint(
            _HASH_JOIN_HINT
        ),
        "doc",
    )
    regions = store(
        map_batches(candidates, partial(_extract_regions, scale), _REGIONS_SCHEMA),
        "regions",
    )
    distinct_regions = map_batches(
        regions.dropDuplicates(["digest"]),
        partial(_split_into_phrases, scale),
        _PHRASES_SCHEMA,
    )
    sequences = store(
        distinct_regions.withColumn("seq", monotonically_increasing_id()), "phrases"
    )
    matches = suffix_array.compare_adjacent(
        suffix_array.sort_suffixes(sequences, scale.depth), scale.depth
    )
    matches_by_region = matches.groupBy("seq").agg(
        collect_list(struct(*matches.columns[1:])).alias("matches")
    )
    regions_with_matches = sequences.drop("symbols").join(
        matches_by_region.hint(_HASH_JOIN_HINT), "seq", "left"
    )
    # Append a marker byte so that a region exactly one window long does not match that window's own digest.
    region_evidence = regions.select(
        "doc", "start", col("start") + length("text"), concat("digest", lit(b"R"))
    )
    return map_batches(
        regions_with_matches,
        partial(_classify_windows, scale),
        _EVIDENCE_SCHEMA,
        STEP_BYTES,
    ).union(region_evidence)


def _sample_substrings(scale: _WindowParams, batch: pa.RecordBatch) -> Sequence:
    """Hash each sampled substring and pair it with the span in which it is the only complete sample."""
    data, offsets = bytes_and_offsets(batch["text"])
    starts, text_idx = landmarks.filter_within_texts(
        landmarks.find_closed_syncmers(data, scale.sample), scale.sample, offsets
    )
    span_starts = np.maximum(np.append(0, starts + 1)[:-1], offsets[text_idx])
    span_ends = np.minimum(
        np.append(starts + scale.sample - 1, len(data))[1:], offsets[text_idx + 1]
    )
    digests = _compute_digests(xxh3_64_digest, data, starts, starts + scale.sample)
    return _build_evidence_rows(
        batch["doc"],
        offsets,
        batch["start"].to_numpy(),
        np.stack([span_starts, span_ends]),
        digests,
    )


def _extract_regions(scale: _WindowParams, batch: pa.RecordBatch) -> Sequence:
    """Extract each candidate span's text, splitting long spans into overlapping regions that share no window."""
    data, offsets = bytes_and_offsets(batch["text"])
    spans, span_offsets = items_and_offsets(batch["spans"])
    row_idx = expand_counts(np.diff(span_offsets))[0]
    starts = spans.field("start").to_numpy()
    ends = np.minimum(spans.field("end"), np.diff(offsets)[row_idx])
    span_idx, region_idx = expand_counts(
        np.maximum((ends - starts - scale.window) // WINDOWS_PER_REGION + 1, 0)
    )
    row_idx = row_idx[span_idx]
    starts = starts[span_idx] + region_idx * WINDOWS_PER_REGION
    ends = np.minimum(ends[span_idx], starts + WINDOWS_PER_REGION + scale.window - 1)
    slice_args = data, offsets[row_idx] + starts, offsets[row_idx] + ends
    return (
        batch["doc"].take(row_idx),
        starts,
        _compute_digests(bytes, *slice_args),
        _compute_digests(xxh3_128_digest, *slice_args),
    )


def _split_into_phrases(scale: _WindowParams, batch: pa.RecordBatch) -> Sequence:
    """Split each region into phrases and hash them.

    A phrase runs from the start of one landmark to the end of the next. Region boundaries count as landmarks.
    """
    data, offsets = bytes_and_offsets(batch["text"])
    landmark_starts, _ = landmarks.filter_within_texts(
        landmarks.find_local_minima(data, scale.radius), scale.landmark, offsets
    )
    landmark_offsets = np.searchsorted(landmark_starts, offsets)
    starts = np.insert(landmark_starts, landmark_offsets[:-1], offsets[:-1])
    ends = np.insert(
        landmark_starts + scale.landmark, landmark_offsets[1:], offsets[1:]
    )
    symbols = np.frombuffer(
        b"".join(_compute_digests(xxh3_64_digest, data, starts, ends)), np.int64
    ) & (2**63 - 1)
    list_offsets = landmark_offsets + np.arange(len(offsets))
    cut_points = starts - np.repeat(offsets[:-1], np.diff(list_offsets))
    list_columns = [
        pa.LargeListArray.from_arrays(list_offsets, values)
        for values in (cut_points, symbols)
    ]
    return batch["doc"], batch["start"], batch["text"], *list_columns


def _classify_windows(scale: _WindowParams, batch: pa.RecordBatch) -> Sequence:
    """Return the repeats confirmed by adjacent suffixes, plus digests for the unresolved windows."""
    data, offsets = bytes_and_offsets(batch["text"])
    cut_points, list_offsets = items_and_offsets(batch["cuts"])
    # Compute the start and end of each landmark, with a sentinel landmark at both ends of each region.
    starts = np.insert(
        cut_points.to_numpy() + np.repeat(offsets[:-1], np.diff(list_offsets)),
        list_offsets[1:],
        offsets[1:],
    )
    list_offsets = list_offsets + np.arange(len(list_offsets))
    region_idx, idx_in_region = expand_counts(np.diff(list_offsets))
    ends = np.minimum(starts + scale.landmark, offsets[region_idx + 1])

    matches, match_offsets = items_and_offsets(batch["matches"])
    pos, prefix_lengths, same_before = (
        field.to_numpy(zero_copy_only=False) for field in matches.flatten()
    )
    landmark_idx = np.repeat(list_offsets[:-1], np.diff(match_offsets)) + pos
    confirmed_spans = np.stack(
        [starts[landmark_idx], ends[landmark_idx + prefix_lengths]]
    )
    confirmed_spans = confirmed_spans[
        :, confirmed_spans[1] - confirmed_spans[0] >= scale.window
    ]

    # Add a zero-length match for every landmark to cover windows that contain no complete phrase.
    zeros = np.zeros(len(starts), int)
    landmark_idx = np.append(landmark_idx, np.arange(len(starts)))
    prefix_lengths = np.append(prefix_lengths, zeros)
    match_region = region_idx[landmark_idx]
    next_idx = landmark_idx + prefix_lengths + 1
    # A window is unresolved if its first landmark is ``landmark_idx`` and all its complete phrases match.
    min_start = np.where(
        idx_in_region[landmark_idx] > 1,
        starts[landmark_idx - 1] + 1,
        offsets[match_region],
    )
    min_start = np.where(
        np.append(same_before, zeros),
        np.maximum(min_start, ends[landmark_idx + prefix_lengths] - scale.window + 1),
        min_start,
    )
    max_end = np.where(
        next_idx < list_offsets[match_region + 1] - 1,
        ends.take(next_idx, mode="clip") - 1,
        offsets[match_region + 1],
    )
    ranges = np.stack(
        [min_start, np.minimum(starts[landmark_idx], max_end - scale.window) + 1]
    )
    ranges = _merge_intervals(
        ranges[:, (idx_in_region[landmark_idx] > 0) & (ranges[0] < ranges[1])]
    )
    range_idx, offset_in_range = expand_counts(ranges[1] - ranges[0])
    doc_offsets = batch["start"].to_numpy()
    window_starts = ranges[0, range_idx] + offset_in_range
    doc_shift = (doc_offsets - offsets[:-1])[
        np.searchsorted(offsets, ranges[0], side="right") - 1
    ]
    windows = window_starts[
        (window_starts + doc_shift[range_idx]) % scale.unit == 0
    ] + np.array([[0], [scale.window]])
    digests = _compute_digests(xxh3_128_digest, data, *windows)
    return _build_evidence_rows(
        batch["doc"], offsets, doc_offsets, windows, digests, confirmed_spans
    )


def _build_evidence_rows(
    doc_ids: pa.Array,
    offsets: np.ndarray,
    doc_offsets: np.ndarray,
    spans: np.ndarray,
    digests: list[bytes],
    *confirmed_spans: np.ndarray,
) -> Sequence:
    """Build ``_EVIDENCE_SCHEMA`` rows for spans of texts that start at ``doc_offsets`` in their documents.

    Digests are deduplicated per batch. Spans that repeat within the batch are confirmed here and merged.
    """
    encoded = pa.array(digests, pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_idx = np.empty(len(encoded.dictionary), int)
    representative_idx[codes] = np.arange(len(codes))
    repeated_spans = _merge_intervals(
        np.hstack([spans[:, np.bincount(codes)[codes] > 1], *confirmed_spans])
    )
    starts, ends = np.hstack([spans[:, representative_idx], repeated_spans])
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    doc_shift = doc_offsets[text_idx] - offsets[text_idx]
    digest_column = pa.concat_arrays(
        [encoded.dictionary, pa.nulls(repeated_spans.shape[1], pa.binary())]
    )
    return doc_ids.take(text_idx), starts + doc_shift, ends + doc_shift, digest_column


def _filter_repeated(evidence: DataFrame) -> DataFrame:
    has_digest = col("digest").isNotNull()
    duplicate_digests = (
        evidence.filter(has_digest).groupBy("digest").count().filter(col("count") > 1)
    )
    duplicate_digests = store(
        duplicate_digests.select("digest"), "repeated-digests"
    ).hint(_HASH_JOIN_HINT)
    return evidence.filter(~has_digest).unionByName(
        evidence.join(duplicate_digests, "digest", "left_semi")
    )


def _merge_into_spans(intervals: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals, keeping spans of at least ``min_bytes``."""

    def merge_batch(batch: pa.RecordBatch) -> Sequence:
        items, list_offsets = items_and_offsets(batch["stretches"])
        # Extend ends by one so adjacent intervals merge. The row index in the high bits keeps rows separate.
        bounds = np.stack([items.field("start"), items.field("end")]) + np.array(
            [[0], [1]]
        )
        merged = _merge_intervals(
            bounds + (expand_counts(np.diff(list_offsets))[0] << 32)
        )
        starts, ends = merged[:, merged[1] - merged[0] > min_bytes]
        row_idx, span_offsets = np.unique(starts >> 32, return_index=True)
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, (ends - 1) & 0xFFFFFFFF], ["start", "end"]
        )
        return batch["doc"].take(row_idx), pa.LargeListArray.from_arrays(
            np.append(span_offsets, len(starts)), spans
        )

    intervals_by_doc = intervals.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("stretches")
    )
    return map_batches(intervals_by_doc, merge_batch, f"doc bigint, spans {SPANS_TYPE}")


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals. Input and output each have one row of starts and one row of ends."""
    starts, ends = np.sort(intervals, axis=1)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def _compute_digests(
    digest_fn: Callable[[bytes], bytes],
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[bytes]:
    content = data.tobytes()
    return [
        digest_fn(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return ``text`` without ``spans`` as a string. Valid UTF-8 is only guaranteed with ``whole_characters``."""

    def extract_remaining_segments(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            aligned = offset + 3 * step
            for pos in (offset + 2 * step, offset + step, offset):
                aligned = when(
                    substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), aligned
                ).otherwise(pos)
            return aligned if whole_characters else offset

        starts = transform(
            concat(array(lit(0)), spans["end"]), lambda offset: align_offset(offset, 1)
        )
        ends = transform(
            concat(spans["start"], array(length(data))),
            lambda offset: align_offset(offset, -1),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the text to a lambda variable so Spark does not copy it out of the row for every segment.
    return array_join(transform(array(text), extract_remaining_segments)[0], "")

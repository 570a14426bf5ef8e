"""Token counts and token ids that match the ``tokenizers`` library at a fraction of the cost.

Texts are split into chunks, roughly words, at boundaries that no token can span. Most chunks in a corpus
are duplicates, so each distinct chunk is tokenized once per worker and then cached.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from orderloom.llm.batches import bytes_and_offsets, map_batches, text_or_empty

# Larger batches contain fewer distinct chunks per byte.
TEXT_BATCH_BYTES = 4 * 1024**2
MEMORY_BYTES = 48 * 1024**2
CHUNKS_PER_CALL = 512
RECENT_WORDS = 65_536

# The second-to-last byte of every non-ASCII whitespace character in UTF-8.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "It's 1,024  tokens.\n\n Über\tall (right) "

# With these normalizers and pre-tokenizers, a plain word and its trailing punctuation are one pre-token each,
# unchanged except for lowercasing.
_PLAIN_WORD_PATTERN = re.compile(r"[ \n]*([A-Za-z]+)([.,;:!?]*)")
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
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


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens in each text, without truncation, using a byte-level BPE tokenizer.

    Pre-tokens found by ``find_single_token_strings`` are counted directly; BPE merges run only on the
    rest. No special tokens are added, and one that appears literally in a text counts as one token.

    Returns:
        ``id_col``, ``n_bytes`` and ``n_tokens``, one row per input row, including duplicates and null
        ids. Both counts are 0 for a null or empty text. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(definition, find_single_token_strings(_load(definition)))
    )

    def count_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["id"],
            np.diff(bytes_and_offsets(batch["text"])[1]),
            counter_bc.value.count(batch["text"]),
        )

    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    counts = map_batches(
        texts,
        count_batch,
        "id bigint, n_bytes bigint, n_tokens bigint",
        TEXT_BATCH_BYTES,
    )
    return counts.withColumnRenamed("id", id_col)


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token on their own.

    Being in the vocabulary does not guarantee this: a higher-priority merge can consume a symbol
    that the entry's own merge needs.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )


@dataclass
class Encoder:
    """Encodes batches of texts as token ids. Broadcast it so that a worker's cache lives only as long as the job."""

    definition: str

    @classmethod
    def from_file(cls, tokenizer_path: str) -> Encoder:
        """Load a tokenizer file, raising ``ValueError`` if its tokens span word boundaries."""
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        expected_ids = (
            _load(definition).encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        if cls(definition).encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                f"{tokenizer_path} does not encode the words of a text independently"
            )
        return cls(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the total length."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        data, byte_offsets = bytes_and_offsets(self._memory.recall(chunks))
        return data.view("<u4"), byte_offsets[chunk_offsets] // 4

    @cached_property
    def _memory(self) -> _ChunkCache:
        return _build_encoding_cache(self.definition)


@dataclass
class _TokenCounter:
    definition: str
    whole: frozenset[str]

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        return np.diff(
            np.append(0, np.cumsum(self._memory.recall(chunks)))[chunk_offsets]
        )

    @cached_property
    def _memory(self) -> _ChunkCache:
        return _build_count_cache(self.definition, self.whole)


class _ChunkCache:
    """Arrow-backed cache of results by chunk. Above ``MEMORY_BYTES`` it evicts entries not in the current batch."""

    def __init__(
        self, compute_fn: Callable[[list[str]], list], kind: pa.DataType
    ) -> None:
        self.work_out, self.kind = compute_fn, kind
        self.known = pa.schema({"chunk": pa.binary(), "result": kind}).empty_table()

    def recall(self, chunks: pa.DictionaryArray) -> pa.Array:
        distinct_chunks = chunks.dictionary.cast(pa.binary())
        match_indices = pc.index_in(self.known["chunk"], distinct_chunks)
        hits = self.known.filter(match_indices.is_valid())
        is_miss = np.ones(len(distinct_chunks), bool)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss[hit_indices] = False
        new_entries = self._worked_out(distinct_chunks.filter(is_miss))
        self.known = pa.concat_tables(
            [self.known if self.known.nbytes <= MEMORY_BYTES else hits, new_entries]
        )
        sort_indices = np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        return (
            pa.concat_tables([hits, new_entries])["result"]
            .combine_chunks()
            .take(sort_indices)
            .take(chunks.indices)
        )

    def _worked_out(self, chunks: pa.Array) -> pa.Table:
        results = []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks.slice(start, CHUNKS_PER_CALL).to_numpy(zero_copy_only=False)
            results.append(
                pa.array(
                    self.work_out([chunk.decode(errors="replace") for chunk in batch]),
                    self.kind,
                )
            )
        return pa.table(
            [chunks, pa.chunked_array(results, self.kind).combine_chunks()],
            schema=self.known.schema,
        )


def _build_count_cache(
    definition: str, single_token_strings: frozenset[str]
) -> _ChunkCache:
    tokenizer = _load(definition)
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    added = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    added_token_pattern = re.compile("|".join(map(re.escape, added)) or "(?!)")

    def count_chunk_tokens(chunk: str) -> int:
        segments = added_token_pattern.split(chunk)
        total = len(segments) - 1
        for segment in segments:
            for pre_token, _ in pre_tokenize(segment):
                total += (
                    1 if pre_token in single_token_strings else len(tokenize(pre_token))
                )
        return total

    return _ChunkCache(lambda chunks: list(map(count_chunk_tokens, chunks)), pa.int64())


def _build_encoding_cache(definition: str) -> _ChunkCache:
    tokenizer = _load(definition)
    tokenize = tokenizer.model.tokenize
    ignores_whitespace = not tokenizer.encode(" \n", add_special_tokens=False).ids

    def encode(chunks: list[str]) -> list[bytes]:
        if ignores_whitespace:
            # Encoding one long text is much faster than encoding many short ones.
            encoding = tokenizer.encode(" ".join(chunks), add_special_tokens=False)
            chunk_ends = np.cumsum(np.fromiter(map(len, chunks), np.int64) + 1)
            end_indices = np.searchsorted(
                [start for start, _ in encoding.offsets], chunk_ends
            )
        else:
            encoding = tokenizer.encode(
                chunks, is_pretokenized=True, add_special_tokens=False
            )
            end_indices = np.searchsorted(
                encoding.word_ids, np.arange(len(chunks)), side="right"
            )
        id_bytes = np.array(encoding.ids, "<u4").tobytes()
        return [
            id_bytes[start:end]
            for start, end in pairwise([0, *(4 * end_indices).tolist()])
        ]

    @lru_cache(RECENT_WORDS)
    def apply_bpe(pre_token: str) -> bytes:
        ids = [token.id for token in tokenize(pre_token)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_words(chunks: list[str]) -> list[bytes]:
        # Fast path: plain words can skip normalization and pre-tokenization, which cost more than the BPE merges.
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, chunks))
        fallback_ids = iter(
            encode([chunk for chunk, match in zip(chunks, matches) if not match])
        )
        return [
            (
                apply_bpe(match[1].lower()) + apply_bpe(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    return _ChunkCache(
        encode_words if _preserves_plain_words(json.loads(definition)) else encode,
        pa.binary(),
    )


def _preserves_plain_words(definition: dict) -> bool:
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all("<" in token["content"] for token in definition["added_tokens"])
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space or line feed that follows a non-whitespace character.

    Also returns the index of each text's first chunk, followed by the total number of chunks.
    """
    data, offsets = bytes_and_offsets(texts)
    separator_indices = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev = data[separator_indices - 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[separator_indices] = np.where(
        prev < 0x80, prev > ord(" "), ~_WIDE_SPACE_BYTES[data[separator_indices - 2]]
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return chunks.dictionary_encode(), np.searchsorted(splits, offsets)


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_span_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\S\s", token["content"])
        for token in definition["added_tokens"]
    )
    if (
        definition["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or added_tokens_span_chunks
    ):
        raise ValueError(
            "token counts need a byte-level BPE tokenizer that neither normalises nor adds spaces"
        )

"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from orderloom.llm.batches import map_batches, store, store_outcome, text_or_empty
from orderloom.llm.pigeonhole import find_hamming_edges
from orderloom.operators.graphs import connected_components

SHINGLE_SEED = 42
SHINGLES_PER_STEP = 65_535


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Rows with a null id are dropped,
    and duplicate input rows produce duplicate output rows. Other columns are ignored.

    Returns:
        ``id_col``, ``fingerprint`` (64 bits in a bigint) and ``component_id``, the group's smallest id.
    """

    def compute_groups() -> DataFrame:
        doc_fingerprints = store(
            fingerprints(docs, shingle_words, id_col, text_col), "fingerprints"
        )
        nodes = store(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node")),
            "distinct-fingerprints",
        )
        components = connected_components(find_hamming_edges(nodes, max_distance))
        labelled_docs = doc_fingerprints.join(
            nodes.join(components, "node", "left"), "fingerprint"
        )
        return labelled_docs.select(
            "id", "fingerprint", coalesce("component", "node").alias("component_id")
        )

    return store_outcome(
        docs.sparkSession, compute_groups, "near-duplicates"
    ).withColumnRenamed("id", id_col)


def fingerprints(
    docs: DataFrame,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``id`` and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII whitespace,
    with A-Z lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["id"], [
            _compute_fingerprint(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]

    texts = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")
    )
    return map_batches(
        texts.filter(col("id").isNotNull()),
        fingerprint_batch,
        "id bigint, fingerprint bigint",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = 0
    for _ in range(0, num_shingles, SHINGLES_PER_STEP):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16).astype(np.int64)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

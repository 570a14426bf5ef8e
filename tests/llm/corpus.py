"""Test helpers for generating synthetic text, building small corpus tables and validating token IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderloom.llm import queries, tokens
from tests.support import create_df

SYLLABLES = "ka lo mi ne ru sa ti vo bel dor fen gal hum jor lin mar nor pel qui ras é ü".split()


def words(seed, num_words):
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate a string of space-separated synthetic words."""
    return " ".join(words(seed, num_words))


def create_documents_df(spark, texts, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs or from plain texts, which are numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_extra_columns(df, *column_names):
    """Add dummy columns to test for collisions with an operator's internal column names."""
    return df.withColumns({name: lit("extra") for name in column_names})


def get_reference_token_ids(tokenizer_name, texts):
    """Return the token IDs of each text, computed directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_packing_and_get_lengths(chunks, texts, capacity):
    """Assert that chunks cover documents and sequences without gaps or overlaps; return the sequence lengths."""
    expected_ids = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            texts, get_reference_token_ids(queries.PACKING_TOKENIZER, texts.values())
        )
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(
            expected_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(expected_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(token_ids.tobytes())
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())

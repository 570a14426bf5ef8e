"""Exact self-join on strings at edit distance 1, with cost proportional to the output size.

Each string is expanded into wildcard patterns ``head ? tail``, one per character and one per
insertion point. Two distinct strings share a pattern if and only if they differ by the insertion,
deletion or substitution of one code point. The join therefore yields no false candidates and needs
no cap on block size. A pattern matches at most one string per character of the alphabet, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from orderloom.operators.joins import get_shuffle_partitions
from orderloom.sources.scratch import materialize

BLOCK_LENGTH = 512


def find_one_edit_pairs(texts_df: DataFrame) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``text`` values at edit distance 1."""
    patterns_df = materialize(_shared_patterns(texts_df), "patterns")
    pairs_df = patterns_df.withColumnRenamed("text", "a").join(
        patterns_df.withColumnRenamed("text", "b"), ["head", "tail"]
    )
    return pairs_df.filter(col("a") < col("b")).select("a", "b").distinct()


def find_one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Return a connectivity-preserving subset of the pairs, linking each text to the minimum text per pattern."""
    min_text = F.min("text").over(Window.partitionBy("head", "tail"))
    edges_df = _shared_patterns(texts_df).select(
        min_text.alias("a"), col("text").alias("b")
    )
    return edges_df.filter(col("a") != col("b"))


def _wildcard_span() -> tuple[Column, Column]:
    """Return the zero-based ``[start, end)`` offsets of the wildcard for ``slot``. Even slots are insertion points."""
    return shiftright("slot", 1), shiftright(col("slot") + 1, 1)


def _shared_patterns(texts_df: DataFrame) -> DataFrame:
    """Return ``text``, ``head`` and ``tail`` for a superset of the patterns that match multiple texts.

    Patterns are shuffled as hashes, so shuffle size is linear in text length. The few shared
    patterns are then rebuilt as strings, so hash collisions cannot cause false matches.
    """
    # The join below needs this shuffle anyway. Repartitioning first parallelizes the far more expensive hashing.
    keyed_df = texts_df.withColumn("text_id", xxhash64("text")).repartition(
        get_shuffle_partitions(texts_df), "text_id"
    )
    counts_df = _pattern_hashes(keyed_df).withColumn(
        "fits", count("*").over(Window.partitionBy("pattern"))
    )
    shared_df = counts_df.filter(col("fits") > 1).join(keyed_df, "text_id")
    start, end = _wildcard_span()
    return shared_df.select(
        "text", left("text", start).alias("head"), substr("text", end + 1).alias("tail")
    )


def _pattern_hashes(keyed_df: DataFrame) -> DataFrame:
    """Return ``text_id``, ``slot`` and the ``pattern`` hash for every pattern of every text.

    Hashing each head and tail in full would be quadratic in text length. Instead, the full blocks
    at the start of the head and the end of the tail are hashed once for all slots in a block, and
    each slot adds only the characters near its wildcard.
    """
    block_size = BLOCK_LENGTH
    length = col("length")
    offset = col("offset")
    blocks_df = keyed_df.withColumn("length", F.length("text")).withColumn(
        "offset", explode(sequence(lit(0), length, lit(block_size)))
    )
    remainder = (length - offset) % block_size
    suffix_length = length - offset - remainder
    slots_df = blocks_df.withColumns(
        {
            "opening": xxhash64(left("text", offset)),
            "nearby": substr("text", offset + 1, lit(2 * block_size)),
            "ending": xxhash64(right("text", suffix_length)),
            "shorter_ending": xxhash64(right("text", suffix_length - block_size)),
        }
    ).withColumn(
        "slot",
        explode(sequence(2 * offset, least(2 * (offset + block_size) - 1, 2 * length))),
    )
    start, end = _wildcard_span()
    pattern_hash = xxhash64(
        "opening",
        left("nearby", start - offset),
        substr("nearby", end - offset + 1, (length - end) % block_size),
        when(end - offset <= remainder, col("ending")).otherwise(col("shorter_ending")),
    )
    return slots_df.select("text_id", "slot", pattern_hash.alias("pattern"))

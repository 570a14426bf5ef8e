"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, including any extra ones. Rows with a null ``doc_id`` are dropped by
the first two stages, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, size, struct, when, xxhash64

from orderloom.llm import decontamination, language, packing, repeats, simhash
from orderloom.llm.batches import store, store_outcome
from orderloom.llm.queries import PACKING_TOKENIZER, with_checksums
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.trigram_model import fit_trigram_model


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including those with null or empty text."""
    model = fit_trigram_model(read_corpus_table(spark, sf_dir, "documents"))
    predictions = language.identify_languages(
        language.compute_text_evidence(docs, model), model.languages
    )
    return _exclude_rejected(
        docs.dropna(subset="doc_id"), predictions.filter(~col("accepted"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row with the smallest ``doc_id``, even if that id is repeated."""
    groups = simhash.group_near_duplicates(docs, shingle_words=4, max_distance=4)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return (
        canonical_docs.groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 400 bytes or 50 words, and drop documents left blank as a result."""
    deduplicated = repeats.remove_repeats(docs, min_bytes=400, min_words=50)
    is_unchanged = size("spans") == 0
    row = col("row")
    text = col("kept_text")
    updated_row = row.withField("text", text).withField(
        "n_chars", length(text).cast("bigint")
    )
    remaining = deduplicated.filter(is_unchanged | text.rlike(r"\S"))
    return remaining.select(
        when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item.

    Passage deduplication may have removed an item quoted by several documents while leaving its answer in place.
    """
    texts = docs.select("doc_id", "text")
    texts = texts.union(
        _get_originals_of_changed_docs(
            texts, read_corpus_table(spark, sf_dir, "documents")
        )
    )
    return _exclude_rejected(
        docs,
        decontamination.find_leaks(
            texts, read_corpus_table(spark, sf_dir, "benchmark")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk with its token ids."""
    return with_checksums(
        packing.pack_documents(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=2048
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read back."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        # Each intermediate table is created in the next stage's scope, so it is deleted once that stage is written.
        return store_outcome(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def _get_originals_of_changed_docs(docs: DataFrame, originals: DataFrame) -> DataFrame:
    new_hashes, old_hashes = (
        df.select("doc_id", xxhash64("text").alias("digest"))
        for df in (docs, originals)
    )
    changed_ids = store(
        new_hashes.join(old_hashes, new_hashes.columns, "left_anti").select("doc_id"),
        "changed",
    )
    return store(
        originals.select("doc_id", "text").join(changed_ids, "doc_id", "left_semi"),
        "originals",
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Materialize the ids so Spark knows their size and shuffles the documents only if there are too many to broadcast.
    rejected_ids = store(rejected.select("doc_id"), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )

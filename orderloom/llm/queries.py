"""Predefined corpus jobs that take ``(spark, data_dir)`` and process entire tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring_index,
)

from orderloom.llm import (
    bit_slices,
    decontamination,
    language,
    packing,
    repeats,
    simhash,
    templates,
    tokens,
    warc,
)
from orderloom.llm.batches import store
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.trigram_model import fit_trigram_model
from orderloom.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = fit_trigram_model(docs)
    evidence = language.compute_text_evidence(docs, model)
    evidence = evidence.unionByName(
        language.compute_page_evidence(pages, model), allowMissingColumns=True
    )
    return language.identify_languages(evidence, model.languages)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_checksums(
        packing.pack_documents(docs, tokens.resolve_tokenizer_path(PACKING_TOKENIZER))
    ).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of the token ids to each packed chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector id, find the top 10 other vectors by quantised inner product."""
    vectors = store(
        bit_slices.quantise(read_corpus_table(spark, data_dir, "embeddings")),
        "quantised",
    )
    return bit_slices.search(
        bit_slices.build_index(vectors), vectors.filter(col("id") % 100 == 0), k=10
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    output_dir = output_dir or create_scratch_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a verbatim or paraphrased benchmark item, along with the matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and connected component (Hamming distance <= 4)."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a SHA-256 of the rest."""
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "row.doc_id",
        coalesce(octet_length("row.text"), lit(0)).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing site template boilerplate."""
    articles = templates.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def count_document_tokens(
    spark: SparkSession, data_dir: str, max_tokens: int = 512
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed ``max_tokens``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = tokens.count_tokens(
        docs, tokens.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > max_tokens)

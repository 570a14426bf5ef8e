"""Extract main text by inferring each site's template from token equivalence classes.

A token is a tag or text block, qualified by its role in the page. Tokens that a template emits together
occur equally often on every page of a host, so they share an occurrence vector. Such an equivalence class
is valid if its tokens always appear in the same order and nest within the other classes. The valid classes
form the template, and the content between their tokens is data (Arasu and Garcia-Molina, "Extracting
Structured Data from Web Pages", 2003).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    exists,
    explode,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.addresses import extract_host
from orderloom.llm.article import extract_article_text, map_blocks_to_containers
from orderloom.llm.batches import (
    rows_to_columns,
    map_batches,
    iter_rows,
    store,
    store_outcome,
    sanitize_utf8,
)
from orderloom.llm.html_blocks import END, START, TEXT, parse_page

_TOKENISED_SCHEMA = (
    "page bigint, host string, tokens array<bigint>, counts map<bigint, int>, "
    "blocks array<struct<token: bigint, slot: bigint, chars: int>>"
)
_TOKEN_STATS_SCHEMA = "host string, token bigint, ordering bigint, sound boolean, occurrences bigint, chars bigint"


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract article text from rows of ``page_id``, ``url`` and ``html``, with one text block per line.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default. Hosts
    without a template are handled page by page. Each input row produces one output row, including
    duplicates and null ids. Null or empty HTML yields empty text, and pages without a URL are treated as
    one host. Other columns are ignored.

    Returns:
        ``page_id``, ``url`` and ``text``.
    """

    def extract_batch(batch: pa.RecordBatch) -> Sequence:
        rows = iter_rows(batch.select(["html", "fixed", "slots"]))
        texts = [
            extract_article_text(parse_page(html), set(fixed or ()), dict(slots or ()))
            for html, fixed, slots in rows
        ]
        return batch["page_id"], batch["url"], texts

    templates = infer_templates(pages) if templates is None else templates
    pages_with_templates = _with_host(pages).join(templates, "host", "left")
    return map_batches(
        pages_with_templates, extract_batch, "page_id bigint, url string, text string"
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_fraction: float = 0.1
) -> DataFrame:
    """Infer each host's template from all of its pages.

    Template tokens must appear on at least ``min_pages`` pages and ``min_fraction`` of the host's pages.
    This limits a template to ``1 / min_fraction`` times the average page size. Occurrence vectors and
    validation results are aggregates, so a host's pages never need to be collected in one place.

    Returns:
        ``host``, ``fixed`` (the template's boilerplate text tokens) and ``slots`` (a map from each template
        element's token to the mean number of content characters it holds).
    """

    def build_templates() -> DataFrame:
        keyed_pages = _with_host(pages).select(
            xxhash64("page_id", "url", "html").alias("page"), "host", "html"
        )
        tokenised_pages = store(
            map_batches(keyed_pages, _tokenise, _TOKENISED_SCHEMA), "page-tokens"
        )
        classes = _find_frequent_classes(tokenised_pages, min_pages, min_fraction)
        classes_by_host = store(
            classes.groupBy("host").agg(collect_list("members").alias("classes")),
            "host-classes",
        )
        batch_stats = map_batches(
            tokenised_pages.drop("page", "counts").join(classes_by_host, "host"),
            _compute_token_stats,
            _TOKEN_STATS_SCHEMA,
        )
        token_stats = batch_stats.groupBy("host", "token").agg(
            (every("sound") & (F.min("ordering") == F.max("ordering"))).alias("valid"),
            (F.sum("chars") / F.sum("occurrences")).alias("usual_size"),
        )
        is_text = col("token") % 4 == TEXT
        return (
            token_stats.filter("valid")
            .groupBy("host")
            .agg(
                collect_list(when(is_text, col("token"))).alias("fixed"),
                map_from_entries(
                    collect_list(when(~is_text, struct("token", "usual_size")))
                ).alias("slots"),
            )
        )

    return store_outcome(pages.sparkSession, build_templates, "templates")


def validate_equivalence_classes(
    tokens: Sequence[int], classes: Sequence[Sequence[int]]
) -> dict[int, tuple[tuple[int, ...], bool]]:
    """Map the index of each class on a page to its token order and whether it is properly ordered and nested.

    Each occurrence of a class must end before its enclosing class continues. ``classes`` lists start tags
    and text tokens; the matching end tags are included implicitly.
    """
    class_by_token = _map_tokens_to_classes(classes)
    class_sizes = Counter(class_by_token.values())
    orderings = defaultdict(set)
    misnested = set()
    open_classes: dict[int, list[int]] = {}
    for token in tokens:
        if (class_id := class_by_token.get(token)) is None:
            continue
        open_classes.setdefault(class_id, []).append(token)
        while next(reversed(open_classes)) != class_id:
            misnested.add(open_classes.popitem()[0])
        if len(open_classes[class_id]) == class_sizes[class_id]:
            orderings[class_id].add(tuple(open_classes.pop(class_id)))
    misnested.update(open_classes)
    return {
        class_id: (
            min(orderings[class_id], default=()),
            len(orderings[class_id]) == 1 and class_id not in misnested,
        )
        for class_id in orderings.keys() | misnested
    }


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        sanitize_utf8("html").alias("html"),
    )


def _tokenise(batch: pa.RecordBatch) -> Sequence:
    rows = []
    for page in map(parse_page, batch["html"].to_pylist()):
        counts = Counter(token for token in page.tokens if token % 4 != END)
        blocks = [
            (block.token, slot.token, block.unlinked_chars)
            for block, slot in map_blocks_to_containers(page).items()
        ]
        rows.append((page.tokens, list(counts.items()), blocks))
    return batch["page"], batch["host"], *rows_to_columns(rows, 3)


def _find_frequent_classes(
    tokenised_pages: DataFrame, min_pages: int, min_fraction: float
) -> DataFrame:
    """Return the ``members`` of each host's frequent classes that include a tag. Recurring text alone is not a template."""
    occurrences = tokenised_pages.select(
        "host", "page", explode("counts").alias("token", "times")
    )
    # Identify an occurrence vector by its support and the sum of the hashes of its non-zero entries.
    vectors = occurrences.groupBy("host", "token").agg(
        F.count("*").alias("support"), F.sum(F.hash("page", "times")).alias("vector")
    )
    page_counts = store(tokenised_pages.groupBy("host").count(), "host-sizes")
    frequent_tokens = vectors.filter(col("support") >= min_pages).join(
        page_counts, "host"
    )
    return (
        frequent_tokens.filter(col("support") >= min_fraction * col("count"))
        .groupBy("host", "support", "vector")
        .agg(collect_list("token").alias("members"))
        .filter(exists("members", lambda token: token % 4 == START))
    )


def _compute_token_stats(batch: pa.RecordBatch) -> Sequence:
    """Count occurrences and content characters per template token and class validation result."""
    occurrences, char_counts = Counter(), Counter()
    for host, tokens, blocks, classes in iter_rows(batch):
        token_counts = Counter(tokens)
        slot_chars = Counter()
        template_tokens = {token for members in classes for token in members}
        for block in blocks:
            slot_chars[block["slot"]] += (
                0 if block["token"] in template_tokens else block["chars"]
            )
        for class_id, (ordering, is_valid) in validate_equivalence_classes(
            tokens, classes
        ).items():
            for token in classes[class_id]:
                key = host, token, hash(ordering), is_valid
                occurrences[key] += token_counts[token]
                char_counts[key] += slot_chars[token]
    return rows_to_columns(
        (
            (*key, count, char_counts[key])
            for key, count in occurrences.items()
            if count
        ),
        6,
    )


def _map_tokens_to_classes(classes: Sequence[Sequence[int]]) -> Mapping[int, int]:
    class_by_token = {
        token: class_id for class_id, members in enumerate(classes) for token in members
    }
    return class_by_token | {
        token | END: class_id
        for token, class_id in class_by_token.items()
        if token % 4 == START
    }

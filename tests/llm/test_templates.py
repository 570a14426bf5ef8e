"""Tests for template inference and main-text extraction on synthetic sites."""

import html
import re

import pytest

from orderloom.llm import queries, templates
from orderloom.llm.article import extract_article_text
from orderloom.llm.html_blocks import parse_page
from orderloom.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_rows_equal, create_df


def make_page_without_semantic_markup(page_id):
    """Return a page's HTML and article text. No markup distinguishes the article from the boilerplate."""
    blocks = [
        generate_text(f"title {page_id}", 4),
        *(
            generate_text(f"{page_id} {p}", 3 if page_id == 5 else 40)
            for p in range(1 + page_id % 4)
        ),
    ]
    comments = "".join(
        f'<div class="r"><p>{generate_text(f"{page_id} r{r}", 15)}</p></div>'
        for r in range(page_id % 7)
    )
    promo_banner = (
        '<div class="s"><p>Our summer offer ends soon</p></div>' if page_id % 2 else ""
    )
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    page = (
        f"<div><p>{generate_text('about', 200)}</p></div><div><h1>{blocks[0]}</h1>{promo_banner}{body}<p>Tell a friend</p></div>"
        f'<div>{generate_text(f"offer {page_id}", 20)}</div><div class="q">{comments}</div>'
    )
    return page, "\n".join(blocks)


def test_template_inference_extracts_article_without_semantic_markup(spark):
    samples = [make_page_without_semantic_markup(page_id) for page_id in range(12)]
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [
            (n, f"https://Site.example:80/{n}", page)
            for n, (page, _) in enumerate(samples)
        ],
    )
    extracted_df = templates.extract_main_text(pages_df.repartition(3))
    assert_rows_equal(
        extracted_df.select("page_id", "text"), enumerate(text for _, text in samples)
    )
    assert all(extract_article_text(parse_page(page)) != text for page, text in samples)


def test_equivalence_classes_must_be_ordered_and_nested():
    a, b, c, text = 4, 8, 12, 18

    def validate(tokens, *classes):
        return {
            class_id: is_valid
            for class_id, (_, is_valid) in templates.validate_equivalence_classes(
                tokens, classes
            ).items()
        }

    assert validate([a, b, text, b + 1, b, text, b + 1, a + 1], [a], [b, text]) == {
        0: True,
        1: True,
    }
    assert validate([b, text, b + 1, text, b, b + 1], [b, text]) == {0: False}
    assert validate([a, b, b + 1, text, c, c + 1, a + 1], [a, text], [b, c]) == {
        0: True,
        1: False,
    }


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "plain  text\n&amp; more &#233;&eacute; &lt;b&gt; 1 < 2",
            "plain text & more éé <b> 1 < 2",
        ),
        (
            "<P>o<B>n</b>e<br>two<p title='a>b'>three</div><!-- <p>no --><script>'</p>'</SCRIPT>",
            "one\ntwo\nthree",
        ),
        ("<title>no</title><p>yes<style>unclosed", "yes"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p>and the text",
            "a\nb\nc\nd\nand the text",
        ),
        (
            "<div><p>offer</p></div><div><div>the first</div><div>the second</div></div>",
            "the first\nthe second",
        ),
        (
            "<div>offer</div><h1>T</h1><p>the story</p><p>|</p><div class=x>legal</div>",
            "T\nthe story\n|",
        ),
        (
            "<h1>T</h1><div><p>the story</p></div><div><p>one remark<p>and another</div>",
            "T\nthe story",
        ),
        (
            "<h1>T</h1><p>lead</p><div><p>the very much longer story</div>",
            "T\nlead\nthe very much longer story",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        (
            "<header><h1>Site</h1></header><div class='cookie-bar'>a long notice</div>"
            "<article><header><h1>T</h1></header>"
            "<p>a <span class=ad>buy <span>it</span></span><a>link</a></p><aside>more</aside><form>join</form>"
            "<div id=comments><article>a much longer remark</article></div><p hidden>x</p></article>",
            "T\na link",
        ),
        (
            "<form><div class='has-sidebar'><main><h1>T</h1><section>one</section><section>two</section></main>",
            "T\none\ntwo",
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><h1>T</h1><div class=text><p>the story</p></div>",
            "T\nthe story",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";" + "<a href='" * 20_000,
            "deep \ufffd",
            id="hostile",
        ),
    ],
)
def test_extracts_article_text_from_single_page(page, text):
    assert extract_article_text(parse_page(page)) == text


def test_handles_edge_case_rows_and_duplicate_articles(spark):
    long_text = generate_text(1, 200_000)
    duplicates = [
        (
            n,
            "http://copies/",
            f"<div>{n}</div><article><p>same</p><p>story</p></article>",
            "same\nstory",
        )
        for n in range(9)
    ]
    rows = [
        (10, None, None, ""),
        (11, "", "", ""),
        (None, "x", f"<p>{long_text}", long_text),
        *duplicates,
        duplicates[0],
    ]
    rows += [
        (n, "http://near/", f"<p>the same story<p>{n}", f"the same story\n{n}")
        for n in range(20, 29)
    ]
    pages_df = with_extra_columns(
        create_df(spark, SCHEMAS["pages"], rows), "host", "text", "slots"
    )
    assert_rows_equal(
        templates.extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_empty_table(spark):
    assert (
        templates.extract_main_text(create_df(spark, SCHEMAS["pages"], [])).count() == 0
    )


def test_job_extracts_every_sample_article(spark, medium_dir):
    def get_expected_text(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    expected = [
        (page_id, url, get_expected_text(page_html), len(get_expected_text(page_html)))
        for page_id, url, page_html in pages
    ]
    assert_rows_equal(queries.extract_articles(spark, medium_dir), expected)

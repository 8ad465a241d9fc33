"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.html_tokens import tokenize
from shelfscope.llm.jobs import main_texts
from shelfscope.llm.main_text import (
    TokenWeights,
    find_max_sum_span,
    extract_main_text,
    label_by_markup,
    train_token_weights,
)
from shelfscope.llm.tables import read_corpus_table
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    make_random_text,
    read_rows,
    table,
)

LAYOUTS = {
    "elements": "<header><h1>{site}</h1><nav>{menu}</nav></header><div role=alert>{notice}</div><main><article>"
    "{article}<form>{notice}<input></form></article><section id=comments>{comments}</section></main>"
    "<aside><article><p>{teaser}</p></article></aside><footer><p>{notice}</p></footer>",
    "classes": "<body class='has-sidebar'><div class=topMenu>{menu}</div><div class='wrap with-sidebar'>"
    "<div class='entry-content'>{article}</div><div class=post-comments>{comments}</div>"
    "<div id=sidebar><p>{teaser}</p></div></div><div class='cookie-notice'><p>{notice}</p></div>",
    "form around all": "<form><div class=menu>{menu}</div><div>{article}</div><div class=foot>{notice}</div></form>",
    "no marks": "<div><div>{site}</div>{menu}</div><div>{notice}</div><div><div>{article}</div>"
    "<div>{menu}</div></div><div><div>{notice}</div></div>",
    "table": "<table><tr><td>{menu}<td>{article}<td><div>{teaser}</div>{menu}</table><div>{notice}</div>",
    "announced comments": "<div>{menu}</div><div>{article}</div><div><h3>4 Comments</h3>{comments}</div>",
    "comments in the main box": "<main>{article}<h2>Kommentare <span>(4)</span></h2><div>{comments}</div></main>",
    "signed comments": "<div>{menu}</div><div>{article}<ol>{signed}</ol></div>",
    "custom elements": "<site-header>{menu}</site-header><cookie-banner>{notice}</cookie-banner>{article}"
    "<amp-ad>{teaser}</amp-ad><reader-comments>{comments}</reader-comments><site-footer>{notice}</site-footer>",
    "header never closed": "<body><header>{site}<nav>{menu}</nav><article>{article}</article>"
    "<section id=comments>{comments}</section><footer>{notice}</footer></body>",
    "self-closed scripts": "<head><title/><script src='a.js'/></head><nav>{menu}</nav><article>{article}</article>"
    "<script>var text = '{notice}'</script>",
}


def make_page_and_expected_text(layout, seed):
    rng = random.Random(seed)

    def random_words(min_words, max_words):
        return make_random_text(rng.random(), rng.randint(min_words, max_words))

    title = random_words(3, 8)
    heading = random_words(2, 5)
    link_text = random_words(2, 3)
    intro, before_link, after_link, conclusion = (
        random_words(20, 80) for _ in range(4)
    )
    items = [random_words(5, 12) for _ in range(3)]
    article = (
        f"<h1>{title}</h1>\n<p>{intro}</p><div class='ad-slot'><a href=/x>{random_words(5, 9)}</a></div><h2>{heading}</h2>"
        f"<p>{before_link} <a href='/y'>{link_text}</a>\n {after_link}<ul><li>{'<li>'.join(items)}</ul><p><em>{conclusion}</em></p>"
    )
    page = LAYOUTS[layout].format(
        site=random_words(1, 3),
        menu="<ul>"
        + "".join(f"<li><a href='/{n}'>{random_words(1, 3)}</a></li>" for n in range(6))
        + "</ul>",
        notice=random_words(8, 25),
        teaser=random_words(15, 40),
        comments="".join(
            f"<div><b>{random_words(1, 2)}</b><p>{random_words(30, 200)}</p></div>"
            for _ in range(4)
        ),
        signed="".join(
            f"<li><cite>{random_words(1, 2)}</cite> says:<p>{random_words(30, 200)}</p></li>"
            for _ in range(3)
        ),
        article=article,
    )
    return page, "\n".join(
        [
            title,
            intro,
            heading,
            f"{before_link} {link_text} {after_link}",
            *items,
            conclusion,
        ]
    )


def collect_extracted_texts(spark, pages, weights):
    result_df = extract_main_text(
        table(spark, list(enumerate(pages)), page_id="int64", html="string"), weights
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return train_token_weights(
        label_by_markup(read_corpus_table(spark, sample_dir, "pages"))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    span_sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_sum_span(scores)]) == max(span_sums)


def test_words_score_positive_and_tags_negative(weights):
    tokens = [
        token
        for layout in LAYOUTS
        for token in tokenize(make_page_and_expected_text(layout, 0)[0])
        if token.size
    ]
    assert all(
        weights.score(token) < 0 if token.text is None else weights.score(token) > 0
        for token in tokens
    )


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(text.replace("<b>", "")).split())
                    for text in blocks
                ),
            )
        )

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(
        map(tuple, main_texts(spark, sample_dir, sample_pages=50).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, weights, layout):
    pages, texts = zip(
        *[make_page_and_expected_text(layout, seed) for seed in range(40)]
    )
    assert collect_extracted_texts(spark, pages, weights) == list(texts)


def test_keeps_article_sections_that_resemble_comments(spark, weights):
    intro, first, second = (make_random_text(seed, 90) for seed in range(3))
    endings = {
        f"<h2>Comments</h2><p>{first}</p>": ["Comments", first],
        f"<h2>Teas</h2><ul><li><b>Green</b><p>{first}<li>Black<p>{second}</ul>": [
            "Teas",
            "Green",
            first,
            "Black",
            second,
        ],
        f"<ul><li>The mayor says:<p>{first}</ul><p>{second}": [
            "The mayor says:",
            first,
            second,
        ],
    }
    pages = [f"<h1>Title</h1><p>{intro}</p>{ending}" for ending in endings]
    assert collect_extracted_texts(spark, pages, weights) == [
        "\n".join(["Title", intro, *lines]) for lines in endings.values()
    ]
    interview = f"<article><h1>Title</h1><ul><li>A says:<p>{first}<li>B says:<p>{second}</ul></article>"
    assert collect_extracted_texts(spark, [interview], weights) == [
        f"Title\nA says:\n{first}\nB says:\n{second}"
    ]


def test_training_on_manual_labels_overrides_priors(spark):
    def make_labeled_page(seed):
        return (
            f"<li>{make_random_text(seed, 30)}</li><p>{make_random_text(-seed, 60)}</p>",
            make_random_text(seed, 30),
        )

    training_rows = [make_labeled_page(seed) for seed in range(1, 60)] + [
        (None, "text"),
        ("<p>page", None),
    ]
    trained_weights = train_token_weights(
        table(spark, training_rows, html="string", text="string")
    )
    pages, texts = zip(*map(make_labeled_page, range(100, 110)))
    separated_pages = [page.replace("</li>", "</li><div></div>") for page in pages]
    assert (
        collect_extracted_texts(spark, separated_pages, trained_weights)
        == list(texts)
        != collect_extracted_texts(spark, separated_pages, TokenWeights())
    )


def test_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        " \n": "",
        "<nav><a>Home</a></nav><footer>All rights reserved</footer>": "",
        "no markup, 1 < 2 & 3 > 2": "no markup, 1 < 2 & 3 > 2",
        "<article><p>a&nbsp; b&amp;amp; &#x1F331;&lt;p&gt;\r\n\tun<b>cut</b><br>next": "a b&amp; 🌱<p> uncut\nnext",
        "<ARTICLE><P title='a>b'>one<!-- <p>no --><script>'</p>'</script> two</P></b></article>": "one two",
        "<article><p>kept</p><p hidden>no</p><p style='display: none'>no</p><svg/><p>too<style>cut off": "kept\ntoo",
        "<article><header><h1>Title</h1></header><p>text</p><footer>tags</footer></article>": "Title\ntext",
        f"<p>&#{'9' * 5000}; &#xD800;": "� �",
        "<div>first</div><div>again</div>": "first",
        "<article>"
        + "<p>many words here</p>" * 50_000: "\n".join(["many words here"] * 50_000),
    }
    assert collect_extracted_texts(spark, list(cases), weights) == list(cases.values())


def test_malformed_markup_and_hidden_text(spark, weights):
    first = make_random_text(1, 40)
    second = make_random_text(2, 40)
    full_text = f"{first}\n{second}"
    cases = {
        f"<article><p>{first}</br>{second}": full_text,
        f"<article><div>{first}</p>{second}": full_text,
        f"<article><h1>{first}</h2>{second}": full_text,
        f"<article><p>{first}</p><video><source src=a>No video here</video><noframes>None</noframes><p>{second}": full_text,
        f"<article><p>{first}<p style='DISPLAY :None'>no<p style='visibility: hidden'>no<p>{second}": full_text,
        f"<article><p>{first}<p style='backface-visibility:hidden'>{second}": full_text,
        f"<article><p>{first} <time-ago>today</time-ago> {second}": f"{first} today {second}",
        f"<article><p>{first}<iframe src=http://frames.example/>No frames</iframe><p>{second}": full_text,
        f"<form><nav><a>Home</a></nav><article><h2>{first}</h2><p>{second}</article></form>": full_text,
        f"<nav><a>Home</a> <a>About</a><main><p>{first}<p>{second}</main>": full_text,
        f"<aside><article><p>{first}</article></aside>": "",
        f"<p>{first}</p><section id=comments><article><p>{second} {second}": first,
    }
    assert collect_extracted_texts(spark, list(cases), weights) == list(cases.values())


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        "<!--",
        "</x>",
        "<b><p>",
        '<a x="',
        "<script>",
        "&#",
        "<p class=a-",
    ],
)
def test_tokenizes_unclosed_markup_in_linear_time(piece):
    start = time.process_time()
    tokenize(piece * 100_000)
    assert time.process_time() - start < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                *"< > / ' = & a p li br <p> </p> <a> <li> <td> <nav> <article> <h1>".split(),
            ]
        )
    )
)
def test_tokenizes_arbitrary_markup(fragments):
    assert all(token.size >= 0 for token in tokenize("".join(fragments)))


def test_duplicates_conflicting_columns_and_empty_tables(spark):
    columns = {"page_id": "int64", "html": "string", "text": "string"}
    pages_df = table(
        spark, [(1, "<p>same", "old")] * 2 + [(None, "<p>no id", None)], **columns
    )
    result_df = extract_main_text(
        pages_df, train_token_weights(label_by_markup(pages_df))
    )
    assert sorted(row.text for row in result_df.collect()) == ["no id", "same", "same"]
    assert result_df.columns == [*columns, *CONFLICTING_COLUMN_NAMES]
    empty_df = table(spark, [], **columns)
    assert train_token_weights(label_by_markup(empty_df)) == TokenWeights()
    assert extract_main_text(empty_df, TokenWeights()).isEmpty()

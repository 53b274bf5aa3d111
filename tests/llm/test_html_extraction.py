"""Tests for main text extraction on synthetic pages outside the decision tree's training set."""

import html
import random
import re
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import html_blocks, queries
from orderlake.llm.decision_tree import fit_tree
from orderlake.llm.html_blocks import Block, ElementContext, extract_blocks
from orderlake.llm.html_extraction import MainTextExtractor
from tests.llm.corpus import create_docs_df, with_sequential_ids
from tests.support import frame, read_records, collect_sorted_rows

LONG_PARAGRAPH = " ".join(
    ["A sentence that goes on for a while, as those of an article do."] * 3
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Start", "Shop", "Contact us")
)

CASES = {
    "furniture": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{MENU_HTML}</nav>"
        f'<div id="cookieBanner">{LONG_PARAGRAPH}</div><article><header><h1>Title</h1></header><p>Short.'
        f'<div class="ad-slot">{LONG_PARAGRAPH}</div><p>{LONG_PARAGRAPH}<form><p>{LONG_PARAGRAPH}</form><footer>Tags</footer>'
        f'</article><section id="comments"><article><p>{LONG_PARAGRAPH}</article></section>'
        f"<aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>",
        f"Title\nShort.\n{LONG_PARAGRAPH}",
    ),
    "unnamed text beside an article": (
        f"<div>Notice</div><div>{LONG_PARAGRAPH}</div><div>Buy</div><article><p>{LONG_PARAGRAPH}</article><div>{LONG_PARAGRAPH}",
        LONG_PARAGRAPH,
    ),
    "no names at all": (
        f"<ul>{MENU_HTML}</ul><h1>Title</h1><div>{LONG_PARAGRAPH}</div><div>A short one.</div><div>{LONG_PARAGRAPH}</div>"
        f"<ul>{MENU_HTML}</ul><div>Legal</div>",
        f"Title\n{LONG_PARAGRAPH}\nA short one.\n{LONG_PARAGRAPH}",
    ),
    "references and white space": (
        "<main><p> a&amp;b &lt;p&gt;&#233;&#x1F4E6; &amp;amp;\n\t<b>bo</b>ld<br>on<br> <br>new",
        "a&b <p>é\N{PACKAGE} &amp; bold on\nnew",
    ),
    "code and hidden parts": (
        '<body class="has-sidebar"><article><script>x = "</p>";</script><style>p {}</style>'
        '<!-- <p>old</p> --><p title="a > b">Seen<button>Like</button><p hidden>Unseen',
        "Seen",
    ),
    "broken markup": (
        "</div><article><![odd[x]]><p><b>One<br><p><a href=x>Two</p><p>Three</i><div/><p>Four <a h",
        "One\nThree\nFour",
    ),
    "a form around the page": (
        f"<form><div>Menu</div><main><p>{LONG_PARAGRAPH}</main></form>",
        LONG_PARAGRAPH,
    ),
    "names that describe the page": (
        '<div class="page with-sidebar"><div id="content" class="has-comments"><p>Yes.<p>No.</div>',
        "Yes.\nNo.",
    ),
    "a role on the body": (
        '<body role="main" class="sidebar"><p>Yes.<p>No.',
        "Yes.\nNo.",
    ),
    "only links": (f"<ul>{MENU_HTML}</ul>", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(name):
    page, expected = CASES[name]
    assert MainTextExtractor.default().extract(page) == expected


def test_simple_tags_use_parser_fast_path(monkeypatch):
    def fail_on_fallback(parser, offset):
        pytest.fail(f"The general parser was given {parser.rawdata[offset:]}")

    monkeypatch.setattr(HTMLParser, "parse_starttag", fail_on_fallback)
    monkeypatch.setattr(HTMLParser, "parse_endtag", fail_on_fallback)
    page = '<div class="post" data-x="a > b"><h1>Title</h1><p>Read <a href="">this</a></p></div>'
    assert extract_blocks(page) == [
        Block("Title", 1, 0, ElementContext(is_heading=True, in_article=True)),
        Block("Read this", 2, 0.5, ElementContext(in_article=True)),
    ]


def test_fast_path_matches_stdlib_parser_on_fuzzed_markup(monkeypatch):
    rng = random.Random(1)
    tags = "a A p br div h1 li nav main body x-y script style title textarea iframe xmp".split()
    attributes = [
        *(
            ' href="x"',
            ' href=""',
            ' class="ad"',
            ' class="post"',
            ' CLASS="ad"',
            ' id="&#97;d"',
        ),
        *(
            " id=ad",
            " id='ad'",
            ' title="<p id=ad>"',
            ' title="',
            " hidden",
            ' hidden=""',
            *"/ ",
        ),
    ]
    texts = [
        "word",
        " two words ",
        "\n",
        "&amp;",
        "&",
        "<",
        ">",
        '"',
        "<!--",
        "-->",
        "</",
        "\x00",
    ]

    def generate_fragment() -> str:
        tag = rng.choice(tags)
        attrs = "".join(rng.choices(attributes, k=rng.randint(0, 2)))
        return rng.choice(
            [f"<{tag}{attrs}>", f"</{tag}>", f"</{tag}{attrs}>", *rng.sample(texts, 2)]
        )

    pages = ["".join(generate_fragment() for _ in range(25)) for _ in range(2000)]
    actual = [extract_blocks(page) for page in pages]
    for method_name in ("parse_starttag", "parse_endtag", "updatepos"):
        monkeypatch.setattr(
            html_blocks._BlockParser, method_name, getattr(HTMLParser, method_name)
        )
    assert actual == [extract_blocks(page) for page in pages]


def test_preserves_pages_with_null_or_duplicate_ids(spark, work):
    page = "<main><p>Text"
    rows = [
        (1, "a", page),
        (1, "a", page),
        (2, "b", None),
        (3, "c", ""),
        (None, None, page),
    ]
    pages_df = frame(spark, "page_id bigint, url string, html string", rows)
    pages_df.write.parquet(work / "pages.parquet")
    assert collect_sorted_rows(queries.page_main_texts(spark, work / "")) == [
        (1, "a", "Text", 4),
        (1, "a", "Text", 4),
        (2, "b", "", 0),
        (3, "c", "", 0),
        (None, None, "Text", 4),
    ]


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    nested_page = "<main>" + "<div>" * 20_000 + "deep"
    long_page = "<main>" + f"<p>{LONG_PARAGRAPH}" * 20_000
    pages_df = create_docs_df(
        spark, with_sequential_ids([None, "", nested_page, long_page])
    )
    actual = collect_sorted_rows(
        pages_df.select("doc_id", MainTextExtractor.default().main_text(F.col("text")))
    )
    assert actual == with_sequential_ids(
        ["", "", "deep", "\n".join([LONG_PARAGRAPH] * 20_000)]
    )


def test_extracts_exact_article_text_from_sample_pages(spark, large_corpus):
    expected = []
    for page in read_records(large_corpus, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_texts(spark, large_corpus)) == sorted(
        expected
    )


def test_fits_extractor_on_custom_labels(spark):
    training_rows = [
        (f"<p>{LONG_PARAGRAPH}<p>x<ul>{MENU_HTML}</ul>", "Start\nShop\nContact us"),
        (None, None),
    ]
    schema = "html string, main_text string"
    page = f"<p>{LONG_PARAGRAPH}<p><a href=x>Link"
    assert (
        MainTextExtractor.fit(frame(spark, schema, training_rows)).extract(page)
        == "Link"
    )
    assert MainTextExtractor.fit(frame(spark, schema, [])).extract(page) == ""


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = fit_tree(features[:300], labels[:300], max_depth=2, min_leaf=2)
    assert (tree.predict(features[300:]) == labels[300:]).mean() > 0.97

"""Tests for min-cut against brute force and for text extraction on synthetic page layouts."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from siftwell.llm.extraction import extract_main_text, extract_page_text
from siftwell.llm.min_cut import min_cut_source_side
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

LONG_PARAGRAPH = (
    "The river rose through the night and by morning the lower town stood in brown water. "
    * 3
)
EXPECTED_BLOCKS = [
    "Flood & ruin",
    LONG_PARAGRAPH.strip(),
    "Yes.",
    f"See the map. {LONG_PARAGRAPH}".strip(),
]
ARTICLE_HTML = f"<p>{LONG_PARAGRAPH}</p><p>Yes.</p><p>See <a href='/m'>the</a>\n <b>m</b>ap. {LONG_PARAGRAPH}</p>"
TITLE_HTML = "<h1>Flood &amp; ruin</h1>"
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>All the news</a></ul>"
COMMENT_TEXT = "I was there and I must say that the town had it coming for years."
LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p {{}}</style><script>"</p>"</script></head>
        <header><h1>The Daily</h1></header><nav>{NAV_HTML}</nav><main><article><header>{TITLE_HTML}</header>
        {ARTICLE_HTML}<footer>Share this</footer></article><section id="comments"><article><p>{COMMENT_TEXT * 20}
        </p></article></section></main><aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Us</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{COMMENT_TEXT}</p></div>
        <div class="with-sidebar"><div class="post">{TITLE_HTML}<div class="ad-slot">{COMMENT_TEXT}</div>
        <div class="text">{ARTICLE_HTML}</div></div><div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "unnamed": f"""<body><div>{NAV_HTML}</div><div><p>{COMMENT_TEXT}</p></div><div><div>{TITLE_HTML}{ARTICLE_HTML}</div>
        <div><div><p>{COMMENT_TEXT}</p></div><div><p>{COMMENT_TEXT}</p></div></div></div><div>© Us</div>""",
    "table": f"<table><tr><td>{NAV_HTML}<td>{TITLE_HTML}{ARTICLE_HTML}<tr><td>© Us</table>",
    "in a form": f"""<form><div class="menu">{NAV_HTML}</div><div>{TITLE_HTML}{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}
        <p style="display: none">No</p><button>Send</button></div></form>""",
    "unclosed": f"<nav>{NAV_HTML}<article>{TITLE_HTML}{ARTICLE_HTML.replace('</p>', '')}<!-- cut off",
}


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-6, 6) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 4)) for _ in range(12)]

    def objective(side):
        cut_weight = sum(weight for u, v, weight in edges if (u in side) != (v in side))
        return sum(gains[node] for node in side) - cut_weight

    sides = [set(side) for size in range(9) for side in combinations(range(8), size)]
    assert min_cut_source_side(gains, edges) == max(sides, key=objective)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == EXPECTED_BLOCKS


def test_prefers_short_article_over_long_unmarked_sibling():
    page = f"<div><article>{TITLE_HTML}<p>Yes.</p></article><div><p>{COMMENT_TEXT * 9}</p></div></div>"
    assert extract_page_text(page) == "Flood & ruin\nYes."


def test_smoothing_keeps_link_heavy_block_between_content_blocks():
    page = f"<article>{ARTICLE_HTML}<p><a href='/r'>The full report is</a> out</p>{ARTICLE_HTML}</article>"
    assert "The full report is out" in extract_page_text(page)
    assert "The full report is out" not in extract_page_text(page, smoothness=0)


FRAGMENTS = "<p> </p> <li> <a href=x> </a> <![x]> <!-- <svg/> </html> <td> & &#xD800; < é \0 \xa0"


@given(st.lists(st.sampled_from([*FRAGMENTS.split(" "), " ", "&#" + "9" * 5_000])))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_and_very_large_pages(spark):
    schema = pa.schema({"page_id": pa.int64(), "html": pa.string(), "text": pa.int64()})
    nested_html = "<div>" * 5_000 + "<p>Deep down.</p>" * 20_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"<nav>{NAV_HTML}</nav>"),
        (3, "😀"),
        (4, nested_html),
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, rows, schema))
    ).collect()
    expected = ["", "", "", "", "😀", "\n".join(["Deep down."] * 20_000)]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(table(spark, [], schema)).collect() == []

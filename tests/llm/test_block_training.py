"""Tests for the fitted block classifier on held-out pages and layouts."""

import html
import re

import pyarrow as pa
import pytest

from siftwell.llm import queries
from siftwell.llm.block_training import LABEL_TAGS, fit_block_weights
from siftwell.llm.extraction import BLOCK_WEIGHTS, extract_page_text
from siftwell.llm.recipe import read_table
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.llm.test_extraction import EXPECTED_BLOCKS, LAYOUTS

PAGE_SCHEMA = pa.schema({"html": pa.string()})


def mask_semantic_attributes(page):
    page = re.sub(rf"<(/?)({'|'.join(LABEL_TAGS)})\b", r"<\1div", page)
    return re.sub(r"\b(class|id|role)=", "data-was=", page)


def test_fit_from_zero_prior_generalizes_to_pages_without_semantic_markup(
    spark, sample
):
    pages = read_table(spark, sample, "pages")
    zero_prior = dict.fromkeys(BLOCK_WEIGHTS, 0.0)
    weights = fit_block_weights(
        pages.filter("page_id % 2 = 0"), 60, zero_prior, stiffness=0.001
    )
    held_out = [row.html for row in pages.filter("page_id % 2 = 1").collect()]
    num_correct = sum(
        extract_page_text(mask_semantic_attributes(page), weights)
        == extract_page_text(page)
        != ""
        for page in held_out
    )
    assert num_correct > 0.9 * len(held_out)


def test_fit_on_one_layout_does_not_regress_other_layouts(spark, sample):
    weights = fit_block_weights(read_table(spark, sample, "pages"))
    assert weights != BLOCK_WEIGHTS
    assert all(
        extract_page_text(page, weights).split("\n") == EXPECTED_BLOCKS
        for page in LAYOUTS.values()
    )


def test_fit_ignores_invalid_pages_duplicates_and_row_order(spark):
    pages = [(page,) for page in LAYOUTS.values()]
    noisy_df = with_conflicting_columns(
        table(spark, [*zip(EDGE_CASE_TEXTS), *pages[::-1], pages[0]], PAGE_SCHEMA)
    )
    assert fit_block_weights(noisy_df) == fit_block_weights(
        table(spark, pages, PAGE_SCHEMA)
    )


@pytest.mark.parametrize("pages", [[], EDGE_CASE_TEXTS])
def test_fit_returns_prior_without_article_markup(spark, pages):
    assert fit_block_weights(table(spark, zip(pages), PAGE_SCHEMA)) == BLOCK_WEIGHTS


def test_extracted_text_matches_article_ignoring_whitespace(spark, sample):
    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, sample).collect()
    }
    for page in read_table(spark, sample, "pages").collect():
        article = re.search(r"(?s)<article.*</article>", page.html)[0]
        expected = html.unescape(re.sub(r"<[^>]*>", "", article))
        assert "".join(text_by_page_id[page.page_id].split()) == "".join(
            expected.split()
        )

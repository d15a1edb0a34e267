"""Test quality metrics against a Python reference and rules against labels. Bad text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from siftwell.llm import queries, recipe
from siftwell.llm.quality import QualityRule, assess_quality, filter_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        duplicate_line_count,
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "😀# ", "\n", "\r\n", " \n", "ab\t", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    long_doc_words = random_words(rng, 150_000)
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(long_doc_words + long_doc_words[:50_000]),
    ]
    rows = assess_quality(
        with_conflicting_columns(table(spark, enumerate(texts)))
    ).collect()
    assert [row.quality.measures[:6] for row in rows] == [
        reference_counts(t or "") for t in texts
    ]
    assert_conflicting_columns_preserved(rows)


def test_each_rule_flags_only_its_target_defect(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("bcdfgh", k=6)) for _ in range(100)]
    lines = [f"the {' '.join(words[n : n + 5])}" for n in range(0, 100, 5)]
    failing_lines_by_rule = {
        "n_words": lines[:8],
        "mean_word_length": [f"{line}{'x' * 50}" for line in lines],
        "symbols_per_word": [f"{line}#" for line in lines],
        "stop_word_share": words,
        "letter_share": [f"{line}{'1' * 25}" for line in lines],
        "capital_share": [f"The{line[3:].upper()}" for line in lines],
        "repeat_word_share": [" ".join(lines * 2)],
        "dup_line_share": [part for line in lines for part in (line, "yes")]
        + ["yes"] * 3,
        "bullet_line_share": [f"- {line}" for line in lines],
        "ellipsis_line_share": [f"{line}... " for line in lines],
    }
    rows = [
        (0, "\n".join(doc_lines), rule)
        for rule, doc_lines in {**failing_lines_by_rule, None: lines}.items()
    ]
    result_df = assess_quality(table(spark, rows)).select(
        "lang", "quality.failed_rules"
    )
    assert collect_rows(result_df) == [
        *((rule, (rule,)) for rule in failing_lines_by_rule),
        (None, ()),
    ]


def test_filter_uses_inclusive_bounds_and_leaves_rows_unchanged(spark):
    documents_df = table(spark, enumerate(["a", "a b", "a b c", "a b c d", None]))
    documents_df = with_conflicting_columns(documents_df).withColumn(
        "quality", F.lit(1)
    )
    assert (
        collect_rows(filter_quality(documents_df, [QualityRule("n_words", 2, 3)]))
        == collect_rows(documents_df)[1:3]
    )
    assert filter_quality(table(spark, [])).collect() == []


def test_sample_verdicts_match_labels_in_single_native_pass(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert not re.search("Exchange|Python|Generate|Join", physical_plan(verdicts_df))
    rows = verdicts_df.join(
        recipe.read_table(spark, sample, "labels"), "doc_id"
    ).collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    assert sum(
        row.kept == (row.quality and not row.base_failed) for row in rows
    ) > 0.99 * len(rows)

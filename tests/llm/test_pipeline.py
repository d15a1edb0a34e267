"""End-to-end tests for the corpus pipeline, from synthetic documents to packed sequences."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from siftwell.sources.scratch import materialize
from tests.llm.support import table, with_conflicting_columns
from tests.llm.test_language import generate_text


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, "soft", 20)
    rows = [
        (n, f"{generate_text(rng, 'soft', 200)}\n{boilerplate}", "a", f"s{n % 3}")
        for n in range(30)
    ]
    rows += [
        rows[1],
        (30, f"la {rows[0][1]}", "a", "s0"),
        (None, generate_text(rng, "soft")),
    ]
    rows += [
        (40, None, "a", "s0"),
        (41, "12", "a", "s0"),
        (42, generate_text(rng, "unseen"), None, "s0"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.collect())
    language_filtered, line_deduped, near_deduped, mixed, sequences = outputs

    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*range(31), 1, None]
    )
    assert len(line_deduped) == len(language_filtered)
    assert [row.doc_id for row in line_deduped if boilerplate in row.text] == [30]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert Counter(row.doc_id for row in near_deduped) == Counter([*range(30), None])
    word_counts = [
        sum(len(row.text.split()) for row in output) for output in (near_deduped, mixed)
    ]
    assert (
        set(mixed) <= set(near_deduped)
        and 1.45 < word_counts[1] / word_counts[0] < 1.55
    )
    packed_doc_counts = Counter(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    )
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

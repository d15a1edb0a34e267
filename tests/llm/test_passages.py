"""Tests for compact windows against a reference Cartesian tree and passage search against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from siftwell.llm import frames
from siftwell.llm.compact_windows import (
    PassageSearch,
    SourceIndex,
    PassageVerifier,
    find_cartesian_subtrees,
    minhash_windows,
    select_probe_shingles,
)
from siftwell.llm.hashing import ShingleHasher, word_hashes
from siftwell.llm.passages import (
    remove_passages,
    drop_duplicate_passages,
    find_duplicate_passages,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    ascii_lower,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, settings, shuffled_columns


@pytest.mark.parametrize("width", [1, 7, 46])
def test_subtrees_match_reference_cartesian_trees(width):
    hashes = np.random.default_rng(width).integers(2**64, size=900, dtype=np.uint64)

    def iter_subtrees(start, end):
        if end - start >= width:
            root = start + int(hashes[start:end].argmin())
            yield from [
                (start, root, end),
                *iter_subtrees(start, root),
                *iter_subtrees(root + 1, end),
            ]

    actual = find_cartesian_subtrees(
        hashes, np.array([0, 400, 410]), np.array([400, 403, 900]), width
    )
    assert sorted(zip(*actual)) == sorted(
        [*iter_subtrees(0, 400), *iter_subtrees(400, 403), *iter_subtrees(410, 900)]
    )


def shingles(text):
    words = WORD_PATTERN.findall(ascii_lower(text))
    assert len(words) >= 50
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def test_finds_all_exact_duplicates_without_false_positives(spark):
    rng = random.Random(1)
    # Each part first appears in its own document, where it is below the minimum passage length.
    parts = [random_words(rng, rng.randint(15, 48)) for _ in range(8)]
    texts = [random_words(rng, 30) + part + random_words(rng, 30) for part in parts]
    texts += [
        sum(rng.choices(parts, k=3), random_words(rng, rng.randrange(9)))
        for _ in range(120)
    ]
    texts = [" ".join(words) for words in [*texts, ["ha"] * 300, ["HA"] * 70]]
    matches = find_duplicate_passages(table(spark, enumerate(texts))).collect()

    covered = [np.zeros(len(text), bool) for text in texts]
    for match in matches:
        doc_shingles = shingles(texts[match.doc_id][match.start : match.end])
        source_shingles = shingles(
            texts[match.source_id][match.source_start : match.source_end]
        )
        assert match.source_id < match.doc_id
        assert (
            match.similarity
            == len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles)
            >= 0.8
        )
        covered[match.doc_id][match.start : match.end] = True

    first_doc_by_window = {}
    for doc_id, text in enumerate(texts):
        words = list(WORD_PATTERN.finditer(ascii_lower(text)))
        for first, last in zip(words, words[49:]):
            window = ascii_lower(text[first.start() : last.end()])
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                assert covered[doc_id][first.start() : last.end()].all()


def mutate_words(words, *positions):
    return [f"{word}x" if n in positions else word for n, word in enumerate(words)]


def detect_passage_words(spark, texts, search=PassageSearch()):
    """Return (doc_id, position) for each word in a detected passage, asserting each match's similarity."""
    texts, duplicate_words = [" ".join(words) for words in texts], set()
    for match in find_duplicate_passages(
        table(spark, enumerate(texts)), search
    ).collect():
        text = texts[match.doc_id]
        doc_shingles = shingles(text[match.start : match.end])
        source_shingles = shingles(
            texts[match.source_id][match.source_start : match.source_end]
        )
        assert match.source_id < match.doc_id
        assert (
            match.similarity
            == len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles)
            >= 0.8
        )
        first, last = (
            text.count(" ", 0, offset) for offset in (match.start, match.end)
        )
        duplicate_words.update(
            (match.doc_id, position) for position in range(first, last + 1)
        )
    return duplicate_words


def brute_force_duplicate_words(texts):
    """Return (doc_id, position) for each word in a near-duplicate 50-word window, by brute force.

    A window counts if an earlier document has a similar one with the same first and last five words.
    """
    windows_by_endpoints, duplicate_words = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            window = words[start : start + 50]
            current, candidates = shingles(
                " ".join(window)
            ), windows_by_endpoints.setdefault((*window[:5], *window[-5:]), [])
            if any(
                n < doc_id and len(current & previous) / len(current | previous) >= 0.8
                for n, previous in candidates
            ):
                duplicate_words.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
            candidates.append((doc_id, current))
    return duplicate_words


def test_earlier_documents_sharing_a_line_do_not_mask_near_duplicates(spark):
    rng, texts = random.Random(3), []
    for _ in range(40):
        line = random_words(rng, 40)
        passage = line + random_words(rng, 10)
        for part in (line, line, line, passage, mutate_words(passage, 42)):
            texts.append(random_words(rng, 30) + part + random_words(rng, 30))
    expected = brute_force_duplicate_words(texts)
    assert len(expected) == 40 * 50
    # With one hash per band, every such pair shares a signature, so LSH has no false negatives.
    assert (
        detect_passage_words(spark, texts, PassageSearch(bands=5, hashes_per_band=1))
        == expected
    )


def test_finds_source_among_hundreds_of_partial_matches(spark):
    rng, texts = random.Random(4), []
    passages = [random_words(rng, 50) for _ in range(6)]
    for passage in passages:
        texts += [
            random_words(rng, 6) + passage[:44] + random_words(rng, 6)
            for _ in range(400)
        ]
        texts += [
            random_words(rng, 6) + passage[6:] + random_words(rng, 6)
            for _ in range(400)
        ]
    texts += [*passages, *(mutate_words(passage, 25) for passage in passages)]
    actual = detect_passage_words(
        spark, texts, PassageSearch(bands=5, hashes_per_band=1)
    )
    assert actual == {
        (n, position)
        for n in range(len(texts) - 6, len(texts))
        for position in range(50)
    }


@pytest.mark.parametrize("length", [40, 45, 49])
def test_short_common_line_alone_yields_no_probes(length):
    rng = random.Random(5)
    line = random_words(rng, length)
    keys = (
        ShingleHasher(5)(word_hashes(" ".join(line).encode())).view(np.int64).tolist()
    )
    text = " ".join(random_words(rng, 30) + line + random_words(rng, 30)).encode()
    assert (
        select_probe_shingles(
            text, dict.fromkeys(keys, 10**6), np.array([]), PassageSearch()
        )
        == []
    )


def shingle_keys(words):
    return (
        ShingleHasher(5)(word_hashes(" ".join(words).encode())).view(np.int64).tolist()
    )


def test_near_duplicate_does_not_probe_frequent_shingles_around_rare_edits():
    original = random_words(random.Random(10), 200)
    copy = mutate_words(original, 100, 104, 108)
    text = " ".join(copy).encode()
    search = PassageSearch()
    covered_spans = np.array(
        [
            match[:2]
            for match in PassageVerifier(search)(text, " ".join(original).encode())
        ]
    )
    assert len(covered_spans) == 2
    doc_freqs = dict.fromkeys(shingle_keys(original), 10**6)
    assert select_probe_shingles(text, doc_freqs, covered_spans, search) == []

    rare_keys = set(shingle_keys(mutate_words(original, 100))) & set(
        shingle_keys(copy)
    ) - set(doc_freqs)
    assert (
        set(
            select_probe_shingles(
                text, doc_freqs | dict.fromkeys(rare_keys, 2), covered_spans, search
            )
        )
        == rare_keys
    )


def test_probing_and_filtering_cover_same_words_as_exhaustive_verification():
    rng, search = random.Random(11), PassageSearch()
    original, texts = random_words(rng, 400), []
    for _ in range(60):
        copy = mutate_words(original, *rng.sample(range(400), 9))
        deletion_start = rng.randrange(400)
        texts.append(
            " ".join(
                copy[:deletion_start] + copy[deletion_start + rng.randrange(20) :]
            ).encode()
        )

    def get_covered_word_offsets(text, passages):
        starts = [word.start() for word in WORD_PATTERN.finditer(text.decode())]
        return {
            offset
            for start, end, *_ in passages
            for offset in starts
            if start <= offset < end
        }

    verifier = PassageVerifier(search)
    source_index = SourceIndex(texts, search)
    doc_freqs = Counter()
    for n_sources, text in enumerate(texts[1:], 1):
        doc_freqs.update(set(shingle_keys(texts[n_sources - 1].decode().split())))
        covered_spans = [match[:2] for match in verifier(text, texts[0])][:1]
        probes = select_probe_shingles(text, doc_freqs, np.array(covered_spans), search)
        new_passages = [
            passage
            for _, passage in source_index.passages(
                text, covered_spans, probes, n_sources
            )
        ]
        expected = [
            passage
            for source in texts[:n_sources]
            for passage in verifier(text, source)
        ]
        assert get_covered_word_offsets(
            text, covered_spans + new_passages
        ) == get_covered_word_offsets(text, expected)


def test_covered_words_are_not_rematched_against_every_source(spark):
    rng = random.Random(12)
    original = random_words(rng, 160)
    texts = [original[:80] + [f"own{n}"] * 4 + original[84:] for n in range(80)]
    texts += [mutate_words(original, *rng.sample(range(160), 4)) for _ in range(80)]
    matches = find_duplicate_passages(table(spark, enumerate(map(" ".join, texts))))
    assert len(texts) <= matches.count() < 8 * len(texts)


def test_common_passage_does_not_materialize_one_row_per_window(spark, monkeypatch):
    rng = random.Random(13)
    row_counts = []
    original_materialize = frames.materialize

    def materialize_and_count(df, path):
        materialized = original_materialize(df, path)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(frames, "materialize", materialize_and_count)
    passage = random_words(rng, 120)
    texts = [[f"before{n}", *passage, f"after{n}"] for n in range(1500)]
    matches = find_duplicate_passages(
        table(spark, enumerate(map(" ".join, texts))).repartition(4)
    )
    actual = [
        (
            row.doc_id,
            row.source_id,
            " ".join(texts[row.doc_id])[row.start : row.end].split(),
        )
        for row in matches.collect()
    ]
    assert sorted(actual) == [(n, 0, passage) for n in range(1, len(texts))]
    assert max(row_counts) < 3 * len(texts)


def test_search_shuffles_corpus_once_and_reuses_materialized_partitioning(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(14)
    steps = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        steps.append((physical_plan(df), shuffled_columns(df)))
        original_init(writer, df)

    passage = random_words(rng, 50)
    texts = [
        random_words(rng, 6) + part + random_words(rng, 6)
        for part in [passage[:44], passage[6:]] * 4
    ]
    texts += [passage, mutate_words(passage, 25)]
    corpus_path = str(tmp_path / "corpus.parquet")
    table(spark, enumerate(map(" ".join, texts))).write.parquet(corpus_path)
    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = find_duplicate_passages(
            spark.read.parquet(corpus_path), PassageSearch(hashes_per_band=1)
        )
    assert [(row.doc_id, row.source_id) for row in matches.collect()] == [(9, 8)]

    shuffles = [columns for _, step_shuffles in steps for columns in step_shuffles]
    assert sum("corpus.parquet" in plan and "Join" in plan for plan, _ in steps) == 1
    # Three kinds of windows are shuffled to their buckets and back to their documents.
    # For two kinds, the windows of some keys are shuffled back a second time.
    assert sum("windows" in columns for columns in shuffles) == 3 * 2 + 2
    # Excerpts are shuffled to their sources. Only those that are still unmatched or are
    # candidate sources are assigned to tiles.
    assert sum("text" in columns for columns in shuffles) == 3


def test_finds_masked_source_with_shared_ids_nulls_and_duplicate_rows(spark):
    rng = random.Random(15)
    rows = [(None, None), (99, None), (99, "")]
    expected = []
    for source_id in range(0, 12, 2):
        passage = random_words(rng, 50)
        parts = [passage[:44], passage[6:]] * 30
        texts = [
            passage,
            *(random_words(rng, 6) + part + random_words(rng, 6) for part in parts),
        ]
        copy = " ".join(mutate_words(passage, 25))
        rows += [(source_id, " ".join(words)) for words in texts]
        rows += [(source_id + 1, copy), (source_id + 1, copy), (None, copy)]
        expected += [(source_id + 1, "", len(copy))] * 2
    deduplicated = drop_duplicate_passages(
        table(spark, rows), PassageSearch(hashes_per_band=1)
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n_removed_chars)
        for row in deduplicated
        if row.removed
    ]
    assert (len(deduplicated), sorted(actual)) == (len(rows), expected)


def get_verified_passages(words, source_words):
    text = " ".join(words)
    matches = PassageVerifier(PassageSearch())(
        text.encode(), " ".join(source_words).encode()
    )
    return [
        (text[start:end].split(), similarity) for start, end, *_, similarity in matches
    ]


def test_adjacent_passages_from_distant_source_spans_are_verified_separately():
    rng = random.Random(6)
    left, gap, right = (random_words(rng, n_words) for n_words in (80, 100, 80))
    copies = [mutate_words(left, 40), mutate_words(right, 40)]
    for first, second in (copies, copies[::-1]):
        actual = get_verified_passages(first + second, left + gap + right)
        assert actual == [(first, 71 / 81), (second, 71 / 81)]


def test_distant_repeated_phrase_in_source_does_not_mask_passage():
    rng = random.Random(7)
    passage = random_words(rng, 50)
    source = (
        passage[:10]
        + random_words(rng, 100)
        + passage
        + random_words(rng, 100)
        + passage[-10:]
    )
    assert get_verified_passages(mutate_words(passage, 25), source) == [
        (mutate_words(passage, 25), 41 / 51)
    ]


def test_finds_passage_within_span_below_similarity_threshold():
    source = random_words(random.Random(8), 66)
    copy = mutate_words(source, 10, 55)
    matched_words = {
        word for words, _ in get_verified_passages(copy, source) for word in words
    }
    assert (
        matched_words
        == {
            copy[position]
            for _, position in brute_force_duplicate_words([source, copy])
        }
        == set(copy)
    )


def test_minhash_recall_is_high_at_minimum_length_and_similarity():
    def compute_signatures(passages):
        texts = [" ".join(words) for words in passages]
        columns = {
            "doc_id": range(len(texts)),
            "variant": [0] * len(texts),
            "text": texts,
        }
        windows = minhash_windows(pa.record_batch(columns), PassageSearch())
        return set(windows[["doc_id", "key"]].tolist())

    rng = random.Random(9)
    passages = [random_words(rng, 50) for _ in range(4000)]
    shared = compute_signatures(passages) & compute_signatures(
        mutate_words(passage, 25) for passage in passages
    )
    assert len({doc_id for doc_id, _ in shared}) >= 0.99 * len(passages)


def test_removes_later_occurrences_and_preserves_other_text(spark):
    rng = random.Random(2)
    passage, short, long = (
        " ".join(random_words(rng, n_words)) for n_words in (50, 49, 60_000)
    )
    original = random_words(rng, 240)
    near_duplicate = " ".join(
        "changed" if n % 49 == 20 else word for n, word in enumerate(original)
    )
    cases = [
        (0, f"one {short} two", None),
        (1, f"😀 {passage} three", None),
        (
            2,
            f"é\t{passage.replace('w', 'W').replace(' ', '  ')}\n{short}",
            f"é\t\n{short}",
        ),
        (3, " ".join(original), None),
        (4, f"Retold: {near_duplicate}", "Retold: "),
        (5, long, None),
        (5, f"same id {long}", None),
        *[(6, f"{long} end", " end")] * 2,
        (None, passage, None),
        *((10 + n, text, text or "") for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    rows = [(doc_id, text, str(n)) for n, (doc_id, text, _) in enumerate(cases)]
    actual = drop_duplicate_passages(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    actual.sort(key=lambda row: int(row.lang))
    for row, (doc_id, text, expected_text) in zip(actual, cases, strict=True):
        assert (row.doc_id, row.text) == (
            doc_id,
            text if expected_text is None else expected_text,
        )
        assert row.n_removed_chars == len(text or "") - len(row.text)
    support.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, [])
    assert (
        remove_passages(documents, find_duplicate_passages(documents)).collect() == []
    )

"""Tests that tokenization matches the reference tokenizer and packing respects its constraints."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from siftwell.llm import hashing, queries, recipe, tokenizing
from siftwell.llm.packing import BestFitConfig, BinPacker, pack_documents
from siftwell.llm.tokenizing import Vocabulary, tokenize_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZER_EDGE_CASES = [
    "It's Dr. O'Neil's, isn't it?! YES... 42,5",
    "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b J\u030c \u0301 ΟΔΟΣ İ\x1cx\x85y",
]


def reference_chunks(vocabulary, rows, chunk_size):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    vocabulary = Vocabulary.load(name, end_id=7, wordwise=name.startswith("word"))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]),
        (None, "no id"),
        (3, "one"),
        (99, "a " * 15),
    ]
    actual = tokenize_pieces(
        with_conflicting_columns(table(spark, rows)), vocabulary, 16
    )
    assert_same_rows(actual.drop("repeat"), reference_chunks(vocabulary, rows, 16))


def test_token_ids_are_unchanged_by_small_batches_and_frequent_cache_resets(
    spark, monkeypatch
):
    monkeypatch.setattr(hashing, "TEXT_BYTES_PER_STEP", 40)
    monkeypatch.setattr(tokenizing, "LEXICON_BYTES", 600)
    rows = list(
        enumerate(
            random.Random(3).choices(
                [*EDGE_CASE_TEXTS[:-1], *TOKENIZER_EDGE_CASES], k=200
            )
        )
    )
    actual = tokenize_pieces(
        table(spark, rows).coalesce(1), recipe.load_vocabulary(), 16
    )
    assert_same_rows(
        actual.drop("repeat"), reference_chunks(recipe.load_vocabulary(), rows, 16)
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_places_each_chunk_in_best_bin_that_fits_all_dimensions(rule):
    config = BestFitConfig(128, 4, 8_192, weights=(1.0, 0.5, 2.0), rule=rule)
    rng, packer, residuals = random.Random(1), BinPacker(config), []

    def cost(residual, demand):
        terms = zip(config.weights, residual, demand, config.capacity)
        if rule == "dot":
            return -sum(w * r * d / c**2 for w, r, d, c in terms)
        return sum(w * (r - d) ** 2 / c**2 for w, r, d, c in terms)

    for length in sorted(
        (rng.randint(1, config.longest_piece) for _ in range(400)), reverse=True
    ):
        demand = (length, 1, length**2)
        feasible_bins = [
            n
            for n, residual in enumerate(residuals)
            if all(map(int.__ge__, residual, demand))
        ]
        best_bin = min(
            feasible_bins,
            key=lambda n: cost(residuals[n], demand),
            default=len(residuals),
        )
        residuals += [config.capacity] * (not feasible_bins)
        assert packer.place(length) == (
            best_bin,
            config.max_tokens - residuals[best_bin][0],
        )
        residuals[best_bin] = tuple(map(int.__sub__, residuals[best_bin], demand))


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        BinPacker(BestFitConfig(max_attention=100)).place(11)


def test_closes_fullest_bin_when_max_open_is_exceeded():
    packer = BinPacker(BestFitConfig(max_tokens=10), max_open=2)
    placements = [packer.place(length) for length in (9, 7, 6, 1)]
    assert placements == [(0, 0), (1, 0), (2, 0), (1, 7)]


def test_heavily_duplicated_row_does_not_skew_packing_pools(spark):
    rows = [(None, "the same row")] * 3_000 + [(n, f"row {n}") for n in range(1_000)]
    sequences = pack_documents(
        table(spark, rows), recipe.load_vocabulary(), BestFitConfig(64), 200
    ).collect()
    assignments = [
        (row.sequence_id % 20, doc_id) for row in sequences for doc_id in row.doc_ids
    ]
    assert Counter(doc_id for _, doc_id in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(pool for pool, _ in assignments).values()) < 400


def test_packs_each_chunk_once_within_capacity_limits(spark):
    rng = random.Random(2)
    vocabulary = recipe.load_vocabulary()
    config = BestFitConfig(64, 3, 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(30))) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (None, None), (3, "one"), (3, "one")]
    sequences = pack_documents(table(spark, rows), vocabulary, config, 20).collect()

    unpacked = []
    for sequence in sequences:
        ends = [*sequence.offsets[1:], sequence.n_tokens]
        chunks = [
            sequence.input_ids[start:end] for start, end in zip(sequence.offsets, ends)
        ]
        used_capacity = (
            sequence.n_tokens,
            len(chunks),
            sum(len(chunk) ** 2 for chunk in chunks),
        )
        assert all(map(int.__le__, used_capacity, config.capacity))
        unpacked += zip(
            sequence.doc_ids,
            (struct.pack(f"<{len(chunk)}I", *chunk) for chunk in chunks),
        )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    expected = reference_chunks(vocabulary, rows, config.longest_piece)
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])
    assert pack_documents(table(spark, []), vocabulary).collect() == []


def test_packs_sample_contiguously_with_high_utilization(spark, sample):
    actual = collect_rows(queries.packed_pieces(spark, sample))
    documents = collect_rows(
        recipe.read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = reference_chunks(recipe.load_vocabulary(), documents, 2048)
    assert_same_rows(
        [row[:5] for row in actual],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(
        1.005 * sum(sequence_lengths.values()) / 2048
    )

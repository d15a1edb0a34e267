"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from siftwell.llm.frames import select_keyed_texts
from siftwell.llm.hashing import split_batches

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, repeat long"
)
TOKEN_ID_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 64
LEXICON_BYTES = 1 << 24
PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[A-Za-z]+[{PUNCTUATION}]*$"


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition for the `tokenizers` library and its end-of-document token id.

    Set `wordwise` only if the tokenizer drops whitespace, lowercases, and encodes each run of
    letters independently. Each task then caches encoded words, which produces the same ids
    several times faster.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, wordwise: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer from `folder` or `$TOKENIZER_DIR`. Only the driver needs the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        return cls(path.read_text(encoding="utf-8"), end_id, wordwise)


def tokenize_pieces(
    documents: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append the end id, and split it into pieces of up to `max_tokens`.

    Each row has the `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`,
    and its `ids` as little-endian unsigned 32-bit integers. Only the last piece can be shorter, and
    an empty text yields just the end id. Rows with a duplicate or null id are tokenized normally,
    and `repeat` counts the earlier rows in the partition with the same id and text.
    """
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    end_id = vocabulary.end_id
    wordwise = vocabulary.wordwise

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordTokenCache(tokenizer).encode
            if wordwise
            else partial(_encode_texts, tokenizer)
        )
        digest_counts: Counter[int] = Counter()
        for batch in split_batches(batches):
            doc_batch = batch.append_column(
                "repeat", _count_prior_occurrences(batch["digest"], digest_counts)
            )
            yield _split_into_pieces(
                doc_batch, encode(batch["text"]), end_id, max_tokens
            )

    digest = F.xxhash64("doc_id", "text").alias("digest")
    return (
        select_keyed_texts(documents)
        .select("doc_id", "text", digest)
        .mapInArrow(tokenize_partition, PIECE_SCHEMA)
    )


def _count_prior_occurrences(
    digests: pa.Array, digest_counts: Counter[int]
) -> pa.Array:
    prior_counts = []
    for digest in digests.to_pylist():
        prior_counts.append(digest_counts[digest])
        digest_counts[digest] += 1
    return pa.array(prior_counts, pa.int64())


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    return (np.array(_ids(tokenizer, text.as_py()), TOKEN_ID_DTYPE) for text in texts)


class _WordTokenCache:
    """A cache of token ids by word, cleared when it exceeds `LEXICON_BYTES`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        ids = ids_by_word.values.to_numpy()
        text_offsets = ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        return (ids[start:end] for start, end in pairwise(text_offsets))

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > LEXICON_BYTES:
            self._forget()
        indices = pc.index_in(words, self._words)
        if len(new_words := words.filter(indices.is_null())):
            new_indices = np.arange(len(new_words), dtype=np.int32) + len(self._words)
            indices = pc.replace_with_mask(
                indices, indices.is_null(), pa.array(new_indices)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, _encode_words(self._tokenizer, new_words)]
            )
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Encode words, splitting each plain word into an alphabetic stem and a punctuation suffix.

    Stems need only the tokenizer's model. Any other word is treated entirely as a suffix and goes
    through the full tokenizer.
    """
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
    letters = pc.ascii_lower(pc.ascii_rtrim(words, PUNCTUATION))
    stems = pc.if_else(is_plain, letters, "").dictionary_encode()
    punctuation = pc.ascii_ltrim(words, string.ascii_letters)
    suffixes = pc.if_else(is_plain, punctuation, words).dictionary_encode()

    tokenize = tokenizer.model.tokenize
    stem_ids = (
        [token.id for token in tokenize(stem)] for stem in stems.dictionary.to_pylist()
    )
    suffix_ids = _encode_delimited_words(tokenizer, suffixes.dictionary.to_pylist())
    part_ids = pa.concat_arrays([pa.array(stem_ids, suffix_ids.type), suffix_ids])
    index_pairs = np.column_stack(
        [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)]
    )
    interleaved = part_ids.take(index_pairs.ravel())
    return pa.LargeListArray.from_arrays(
        interleaved.offsets.to_numpy()[::2], interleaved.values
    )


def _encode_delimited_words(
    tokenizer: Tokenizer, words: list[str]
) -> pa.LargeListArray:
    """Encode words in batches, delimited by newlines, which cannot occur within a word."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    encoded = (
        _ids(tokenizer, "\n".join(batch) + "\n")
        for batch in batched(words, WORDS_PER_CALL)
    )
    delimited_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
    is_delimiter = delimited_ids == tokenizer.token_to_id("\n")
    delimiter_indices = np.flatnonzero(is_delimiter)
    offsets = np.append(0, delimiter_indices - np.arange(len(delimiter_indices)))
    return pa.LargeListArray.from_arrays(offsets, delimited_ids[~is_delimiter])


def _split_into_pieces(
    doc_batch: pa.RecordBatch,
    encoded: Iterator[np.ndarray],
    end_id: int,
    max_tokens: int,
) -> pa.RecordBatch:
    row_indices, starts, pieces = [], [], []
    for row_index, text_ids in enumerate(encoded):
        ids = np.append(text_ids, end_id).astype(TOKEN_ID_DTYPE)
        for start in range(0, len(ids), max_tokens):
            row_indices.append(row_index)
            starts.append(start)
            pieces.append(ids[start : start + max_tokens].tobytes())
    doc_batch = doc_batch.select(["doc_id", "repeat"]).take(
        pa.array(row_indices, pa.int64())
    )
    return pa.record_batch(
        {
            "doc_id": doc_batch["doc_id"],
            "piece": pa.array([start // max_tokens for start in starts], pa.int32()),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array(
                [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in pieces], pa.int64()
            ),
            "ids": pa.array(pieces, pa.binary()),
            "repeat": doc_batch["repeat"],
        }
    )

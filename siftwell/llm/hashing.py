"""64-bit hashes of words and of runs of words, for use inside tasks.

Texts are handled as UTF-8 bytes, whose `split` and `lower` know only ASCII white space and A-Z.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TEXT_BYTES_PER_STEP = 1 << 21


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 2 MB of whole texts, which must not be null.

    Work on words takes ten times the memory of their text, which Arrow gives back only if asked.
    """
    for batch in batches:
        steps = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // TEXT_BYTES_PER_STEP
        )
        firsts = np.unique(steps, return_index=True)[1].tolist()
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A batch's texts, which must not be null, as bytes."""
    return batch[column].cast(pa.large_binary()).to_pylist()


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Reproducible random odd numbers. Multiplying by one permutes the 64-bit integers."""
    digests = (
        xxhash.xxh3_64_intdigest(b"%d/%d" % (seed, index)) for index in range(count)
    )
    return np.fromiter(digests, np.uint64, count) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, with A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def bulk_word_hashes(texts: list[bytes]) -> np.ndarray:
    """The `word_hashes` of many texts in a row. Each distinct word is hashed only once."""
    joined = b" ".join(texts).strip().lower()
    if not joined:
        return np.empty(0, np.uint64)
    text = pa.array([joined], pa.large_binary()).view(pa.large_string())
    words = (
        pc.ascii_split_whitespace(text)
        .values.view(pa.large_binary())
        .dictionary_encode()
    )
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes.take(words.indices.to_numpy())


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in code points."""
    octets = np.frombuffer(b" %b " % text, np.uint8)
    leading = octets if text.isascii() else octets[octets & 0xC0 != 0x80]
    in_word = (leading != 0x20) & ((leading < 0x09) | (leading > 0x0D))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


class ShingleHasher:
    """Hashes every run of `width` consecutive words."""

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError("a run needs at least one word")
        self._weights = odd_multipliers(width, seed=-1)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """One hash per run. Fewer words than the width are one run, and no words are none."""
        if not len(words):
            return words
        sums = np.correlate(words, self._weights[: len(words)], "valid")
        return sums ^ (sums >> np.uint64(32))

"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), in native expressions.

A k-mer is a run of k words or characters. It is a closed syncmer if the least of its inner runs of
s, by hash, is its first or its last. That depends on the k-mer alone, so an edit moves no anchor
outside it. About 2 in k - s + 1 k-mers are chosen, and two texts that share 2k - s - 1 symbols in a
row are sure to share an anchor.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import tokenize
from siftwell.llm.frames import bind, text_or_empty
from siftwell.operators.joins import join_dimension

ANCHORS_SCHEMA = "array<struct<hash:int,position:int>>"


@dataclass(frozen=True)
class SyncmerConfig:
    """The lengths of a k-mer and of its inner runs. Use characters for scripts without spaces."""

    k: int = 5
    s: int = 2
    unit: Literal["word", "character"] = "word"

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 2:
            raise ValueError("s must be from 1 to k - 2, or else every k-mer is chosen")
        if self.unit not in ("word", "character"):
            raise ValueError(f"unknown unit: {self.unit}")

    def anchors(self, text: Column) -> Column:
        """A text's syncmers in order, each with its 32-bit `hash` and its `position` from 0.

        The text is padded with blanks, so that its ends, and the shortest texts, have anchors too;
        those that begin in the padding have negative positions. A null or empty text has none.
        """
        symbols = (
            tokenize(text)
            if self.unit == "word"
            else F.array_remove(F.split(text, ""), "")
        )
        padding = F.array_repeat(F.lit(""), self.k - 1)

        def chosen(bare: Column) -> Column:
            inner = bind(F.concat(padding, bare, padding), self._inner_hashes)
            return F.when(F.size(bare) > 0, bind(inner, self._closed))

        return F.coalesce(bind(symbols, chosen), F.array().cast(ANCHORS_SCHEMA))

    def _inner_hashes(self, symbols: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(symbols) - self.s)
        return F.transform(
            starts, lambda start: F.xxhash64(*_slice_elements(symbols, start, self.s))
        )

    def _closed(self, inner: Column) -> Column:
        width = self.k - self.s + 1

        def is_closed(start: Column) -> Column:
            first, *middle, last = _slice_elements(inner, start, width)
            return F.least(first, last) <= (
                F.least(*middle) if len(middle) > 1 else middle[0]
            )

        def anchor(start: Column) -> Column:
            content = F.hash(*_slice_elements(inner, start, width))
            return F.struct(
                content.alias("hash"), (start - (self.k - 1)).alias("position")
            )

        starts = F.sequence(F.lit(0), F.size(inner) - width)
        return F.transform(F.filter(starts, is_closed), anchor)


def _slice_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start + step if step else start] for step in range(length)]


def fingerprint_documents(
    documents: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add the `anchors` of each row's whole text. Equal texts get equal anchors."""
    return documents.withColumn("anchors", syncmers.anchors(text_or_empty()))


def anchors_to_hex(anchors: Column) -> Column:
    """Anchors as a string: eight hexadecimal digits for each, in order."""

    def digits(value: Column) -> Column:
        # The added bit gives every hash, negative or small, exactly nine digits.
        return F.substring(F.hex(value + F.lit(1 << 33)), 2, 8)

    return F.concat_ws("", F.transform(anchors["hash"], digits))


def jaccard_similarity(anchors: Column, others: Column) -> Column:
    """The Jaccard similarity of two texts' anchors, from 0 to 1. Two empty texts are alike."""
    hashes = anchors["hash"]
    other_hashes = others["hash"]
    shared = F.size(F.array_intersect(hashes, other_hashes))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(hashes, other_hashes))), F.lit(1.0)
    )


def align_pairs(pairs: DataFrame, fingerprinted: DataFrame) -> DataFrame:
    """Where the documents of each given pair, `doc_id` and `other_id`, match.

    There is a row for each `shift`, the other's position less the document's, at which anchors
    agree, with their number `n_anchors` and the `first` and `last` of their positions. An anchor
    that a document repeats counts where it first occurs. A pair that shares none has no row.
    """
    places = (
        fingerprinted.select("doc_id", F.inline("anchors"))
        .groupBy("doc_id", "hash")
        .agg(F.min("position").alias("position"))
    )
    others = places.toDF("other_id", "hash", "other_position")
    asked = join_dimension(
        pairs.select("doc_id", "other_id").distinct(), places, ["doc_id"], "inner"
    )
    shift = F.col("other_position") - F.col("position")
    return (
        join_dimension(asked, others, ["other_id", "hash"], "inner")
        .groupBy("doc_id", "other_id", shift.alias("shift"))
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )

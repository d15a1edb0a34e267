"""Compact windows: all long subsequences of a text, grouped by their minhash.

A text's shingles are hashed into a Cartesian tree: the minimum hash is the root, and the ranges to
its left and right are the subtrees. Every subsequence that contains a node and stays within that
node's subtree has the node's hash as its minhash. Only about 2n / (w + 1) of n nodes have a subtree
of size w or more, so a few windows represent all subsequences of that length (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale", SIGMOD 2023).

A single minhash collision is weak evidence in a large corpus, where most shingles occur more than
once. The windows of several hash functions (an LSH band) are therefore joined on their intervals.
The subsequences in each resulting interval share a full band signature.

This module contains the executor-side code; `passages` matches its results.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from siftwell.llm.hashing import (
    ShingleHasher,
    bulk_word_hashes,
    odd_multipliers,
    utf8_texts,
    word_bounds,
    word_hashes,
)

# All minimum-length passages between the code point offsets `start` and `end` have the signature
# `key` in `band`. `holders` is the window's weight when counting a key's frequency. A window that
# is `covered` by a known passage needs no source, but can still be the source of other windows.
WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("band", "i1"),
        ("covered", "?"),
        ("holders", "<i4"),
    ]
)
BYTES_PER_FOREST = 1 << 19
PASSAGES_PER_BATCH = 4096
WORDS_PER_SCREENING = 256
# Growth factor of the frequency threshold between successive tiers of rare shingles.
RARITY_STEP = 4
POSITION_MASK = np.uint64((1 << 30) - 1)
# Must be odd so that multiplying by it permutes positions.
POSITION_STRIDE = 0x278DDE6D

# Sorted intervals as parallel arrays of first positions, last positions and keys.
Intervals = tuple[np.ndarray, np.ndarray, np.ndarray]
# (first, last, source first, source last, similarity), with inclusive shingle positions.
Match = tuple[int, int, int, int, float]
# (start, end, source start, source end, similarity), with code point offsets.
Passage = tuple[int, int, int, int, float]
# Sorted, disjoint (start, end) spans of a text, in code points.
CoveredSpans = Sequence[Sequence[int]]


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and LSH parameters for near-duplicate passage search.

    Both occurrences must have at least `min_words` words, and their sets of `shingle_words`-word
    shingles must have a Jaccard similarity of at least `percent`. Two spans are compared if all
    their hashes match in one of the `bands`. With the defaults, candidate recall is 99% for the
    shortest, least similar passages, higher for longer or closer ones, and 100% for exact copies.
    """

    min_words: int = 50
    percent: int = 80
    shingle_words: int = 5
    bands: int = 5
    hashes_per_band: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_words < self.shingle_words:
            raise ValueError("a passage must hold at least one shingle")
        if not 1 <= self.bands < 128 or self.hashes_per_band < 1:
            raise ValueError("there must be 1 to 127 bands, of at least one hash each")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Number of shingles that two minimum-length passages must share to match."""
        return -(-2 * self.width * self.percent // (100 + self.percent))

    @cached_property
    def shingle_hasher(self) -> ShingleHasher:
        """Hasher that combines word hashes into shingle hashes."""
        return ShingleHasher(self.shingle_words)


def find_cartesian_subtrees(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the `start`, `root` and `end` rows for all subtrees spanning at least `width` hashes.

    Builds one tree per sorted, disjoint range from `starts` up to `ends`, splitting all trees at
    their minima one level at a time. Only the upper 34 bits of each hash are compared. Ties are
    broken by permuted position, which keeps the tree shallow for repetitive text.
    """
    tiebreakers = np.arange(len(hashes) + 1, dtype=np.uint32)
    tiebreakers *= np.uint32(POSITION_STRIDE)
    tiebreakers &= np.uint32(POSITION_MASK)
    sort_keys = np.append(hashes, np.uint64(0))
    sort_keys &= ~POSITION_MASK
    sort_keys |= tiebreakers
    inverse_stride = np.uint64(pow(POSITION_STRIDE, -1, int(POSITION_MASK) + 1))

    levels = [np.empty((0, 4), np.int64)]
    spans = np.column_stack([starts, ends])
    while len(spans := spans.compress(spans[:, 1] - spans[:, 0] >= width, axis=0)):
        minima = np.minimum.reduceat(sort_keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        roots = ((minima * inverse_stride) & POSITION_MASK).view(np.int64)
        child_spans = np.empty((len(spans), 4), np.int64)
        child_spans[:, 0], child_spans[:, 1] = spans[:, 0], roots
        child_spans[:, 2], child_spans[:, 3] = roots + 1, spans[:, 1]
        levels.append(child_spans)
        spans = child_spans.reshape(-1, 2)
    return np.concatenate(levels).T[[0, 1, 3]]


def minhash_windows(batch: pa.RecordBatch, search: PassageSearch) -> np.ndarray:
    """Compute the compact windows in every band for a batch of keyed texts."""
    texts = utf8_texts(batch)
    forest_ids = np.cumsum([len(text) for text in texts]) // BYTES_PER_FOREST
    results = [np.empty(0, WINDOW_DTYPE)]
    for forest_id in np.unique(forest_ids):
        rows = np.flatnonzero(forest_ids == forest_id)
        results.extend(
            _forest_windows(batch, rows, [texts[row] for row in rows], search)
        )
    return np.concatenate(results)


def _forest_windows(
    batch: pa.RecordBatch, rows: np.ndarray, texts: list[bytes], search: PassageSearch
) -> Iterator[np.ndarray]:
    """Yield each band's windows, sharing arrays across texts to amortize per-level overhead."""
    bounds = [word_bounds(text) for text in texts]
    word_starts, word_ends = (np.concatenate(side) for side in zip(*bounds))
    text_offsets = np.cumsum([0, *(len(starts) for starts, _ in bounds)])
    shingles = ShingleHasher(search.shingle_words)(bulk_word_hashes(texts))
    shingle_ends = text_offsets[1:] - (search.shingle_words - 1)

    permutations = odd_multipliers(search.bands * search.hashes_per_band, search.seed)
    for band, multipliers in enumerate(permutations.reshape(search.bands, -1)):
        interval_sets = [
            _start_intervals(
                shingles * multiplier, text_offsets[:-1], shingle_ends, search.width
            )
            for multiplier in multipliers
        ]
        firsts, lasts, keys = _intersect_intervals(interval_sets)
        window_rows = rows[np.searchsorted(text_offsets, firsts, "right") - 1]
        spans = word_starts[firsts], word_ends[lasts + search.min_words - 1]
        yield _build_windows(batch, window_rows, keys, *spans, band)


def _start_intervals(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Intervals:
    """Group the start positions of subsequences of `width` hashes into intervals by minhash."""
    nodes = find_cartesian_subtrees(hashes, starts, ends, width)
    starts, roots, ends = nodes.take(np.argsort(nodes[1]), axis=1)
    return (
        np.maximum(starts, roots - width + 1),
        np.minimum(roots, ends - width),
        hashes[roots],
    )


def _intersect_intervals(interval_sets: list[Intervals]) -> Intervals:
    """Intersect interval sets that cover the same positions, summing the keys of each overlap."""
    boundaries = np.sort(np.concatenate([firsts for firsts, _, _ in interval_sets]))
    boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
    lasts, keys = [], []
    for interval_firsts, interval_lasts, interval_keys in interval_sets:
        indices = np.searchsorted(interval_firsts, boundaries, "right") - 1
        lasts.append(interval_lasts[indices])
        keys.append(interval_keys[indices])
    return boundaries, np.min(lasts, axis=0), np.sum(keys, axis=0)


def verbatim_windows(batch: pa.RecordBatch, search: PassageSearch) -> np.ndarray:
    """Expand compact windows into one window per minimum-length passage, keyed by all its words.

    Each batch row contains an excerpt, the sorted `starts` and `ends` of its windows in one band,
    and the `passages` already found.
    """
    passage_hasher = ShingleHasher(search.min_words)
    results = [np.empty(0, WINDOW_DTYPE)]
    last_offset = search.min_words - 1
    for row, text in enumerate(utf8_texts(batch)):
        words, offset = word_hashes(text), batch["start"][row].as_py()
        word_starts, word_ends = (side + offset for side in word_bounds(text))
        bounds = [batch[name][row].values.to_numpy() for name in ("starts", "ends")]
        lows, highs = np.searchsorted(word_starts, bounds)
        counts = highs - last_offset - lows
        firsts = np.arange(counts.sum()) + np.repeat(
            highs - last_offset - np.cumsum(counts), counts
        )
        starts = word_starts[firsts]
        ends = word_ends[firsts + last_offset]
        windows = _build_windows(
            batch, row, passage_hasher(words)[firsts], starts, ends
        )
        for passage in batch["passages"][row].as_py():
            first = starts.searchsorted(passage["start"])
            windows["covered"][
                first : ends.searchsorted(passage["end"], "right")
            ] = True
        results.append(windows)
    return np.concatenate(results, dtype=WINDOW_DTYPE)


def shingle_windows(batch: pa.RecordBatch, search: PassageSearch) -> np.ndarray:
    """Build one window per distinct shingle of each excerpt, copying its span and `covered`."""
    hasher = ShingleHasher(search.shingle_words)
    keys = [_distinct(hasher(word_hashes(text))) for text in utf8_texts(batch)]
    rows = np.repeat(np.arange(len(keys)), [len(excerpt_keys) for excerpt_keys in keys])
    spans = (batch[name].to_numpy()[rows] for name in ("start", "end"))
    windows = _build_windows(
        batch, rows, np.concatenate([np.empty(0, np.uint64), *keys]), *spans
    )
    windows["covered"] = np.asarray(batch["covered"])[rows]
    return windows


def select_probe_shingles(
    text: bytes,
    frequencies: Mapping[int, int],
    covered_spans: np.ndarray,
    search: PassageSearch,
) -> list[int]:
    """Select probe shingles: a source must contain one to match any word outside `covered_spans`.

    `frequencies` gives the frequency of each shingle found in an earlier document. A word needs no
    probe if even a source containing all those shingles could not match it. If the common shingles
    alone cannot match it, nearby rare ones may be used as its probes. This avoids pairing a
    near-duplicate with its entire cluster because of a rare edit. Otherwise, the word uses the
    probes of the minimum-length passages containing it. A word's probes do not depend on
    `covered_spans`, so adding spans never introduces a new probe.
    """
    shingles = search.shingle_hasher(word_hashes(text)).view(np.int64)
    costs = np.fromiter(
        map(frequencies.get, shingles.tolist(), repeat(0)), np.int64, len(shingles)
    )
    needs_probe = _find_matchable_words(costs > 0, search)
    if needs_probe.any() and len(covered_spans):
        for low, high in np.searchsorted(word_bounds(text)[0], covered_spans):
            needs_probe[low:high] = False
    if not needs_probe.any():
        return []

    is_candidate = _moving_sums(costs > 0, search.width) >= search.least_shared

    def find_candidates(word_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            is_candidate & (_moving_sums(word_mask, search.min_words) > 0)
        )

    probe_costs = np.pad(
        _select_passage_probes(find_candidates(needs_probe), costs, search)[1],
        search.min_words - 1,
    )
    probe_costs = sliding_window_view(probe_costs, search.min_words).max(axis=1)
    # Whether a word is part of a match run depends only on the shingles within this radius.
    radius = 3 * search.min_words
    overlap = search.shingle_words - 1
    selected = np.zeros(len(costs), bool)
    max_frequency = RARITY_STEP
    while max_frequency < probe_costs[needs_probe].max(initial=0):
        rare_costs = np.where(costs <= max_frequency, costs, 0)
        nearby_costs = _moving_sums(
            np.pad(rare_costs, (radius, radius + overlap)), 2 * radius + 1
        )
        resolved = (
            needs_probe
            & (nearby_costs < probe_costs)
            & ~_find_matchable_words(costs > max_frequency, search)
        )
        in_radius = (
            _moving_sums(np.pad(resolved, (radius, radius - overlap)), 2 * radius + 1)
            > 0
        )
        selected |= in_radius & (rare_costs > 0)
        needs_probe &= ~resolved
        max_frequency *= RARITY_STEP
    selected |= _select_passage_probes(find_candidates(needs_probe), costs, search)[0]
    return np.unique(shingles[selected & (costs > 0)]).tolist()


def _select_passage_probes(
    starts: np.ndarray, costs: np.ndarray, search: PassageSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe mask and per-position probe costs for minimum-length passages at `starts`.

    Every word that `PassageVerifier` matches lies in a minimum-length passage with at most
    `max_missing` shingles absent from the source, within a run that has matches at both ends and no
    gap longer than twice that. The source must therefore contain one of any `max_missing + 1`
    shingles in the passage, one at or just before its start, and one at or just after its end. The
    rarest of these three probe sets is used, to avoid pairing texts that share only a shorter line.
    """
    max_missing = search.width - search.least_shared
    max_gap = 2 * max_missing
    probe_costs = np.zeros(len(costs) - search.width + 1, np.int64)
    costs, offsets = np.pad(costs, max_gap), np.arange(max_gap + 1)
    selected = np.zeros(len(costs), bool)
    for batch_offset in range(0, len(starts), PASSAGES_PER_BATCH):
        batch_starts = starts[batch_offset : batch_offset + PASSAGES_PER_BATCH]
        passage_positions = max_gap + batch_starts[:, None] + np.arange(search.width)
        rarest = (
            passage_positions[:, :1]
            + np.argsort(costs[passage_positions], kind="stable")[:, : max_missing + 1]
        )
        probe_sets = (
            rarest,
            passage_positions[:, :1] - offsets,
            passage_positions[:, -1:] + offsets,
        )
        totals = np.array([costs[positions].sum(axis=1) for positions in probe_sets])
        cheapest, probe_costs[batch_starts] = totals.argmin(axis=0), totals.min(axis=0)
        for index, positions in enumerate(probe_sets):
            selected[positions[cheapest == index]] = True
    return selected[max_gap : len(selected) - max_gap], probe_costs


def _find_matchable_words(
    shingle_mask: np.ndarray, search: PassageSearch
) -> np.ndarray:
    """Return a mask of the words a source could match using only the shingles in `shingle_mask`."""
    word_mask = np.zeros(len(shingle_mask) + search.shingle_words - 1, bool)
    for first, last in _find_match_runs(shingle_mask, search):
        word_mask[first : last + search.shingle_words] = True
    return word_mask


def _find_match_runs(
    matched: np.ndarray, search: PassageSearch
) -> list[tuple[int, int]]:
    """Return the first and last matched shingle of each run of at least `search.width` shingles.

    A run consists of overlapping or adjacent windows with at least `search.least_shared` matches.
    """
    width = search.width
    window_starts = np.flatnonzero(_moving_sums(matched, width) >= search.least_shared)
    if not len(window_starts):
        return []
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = window_starts[1:] - window_starts[:-1] > width
    hits = np.flatnonzero(matched)
    firsts = hits[hits.searchsorted(window_starts[is_boundary[:-1]])].tolist()
    lasts = hits[hits.searchsorted(window_starts[is_boundary[1:]] + width) - 1].tolist()
    return [
        (first, last) for first, last in zip(firsts, lasts) if last - first + 1 >= width
    ]


def _moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    values.cumsum(axis=0, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def _build_windows(
    batch: pa.RecordBatch,
    rows: np.ndarray | int,
    keys: np.ndarray,
    *fields: np.ndarray | int,
) -> np.ndarray:
    id_columns = (batch[name].to_numpy()[rows] for name in ("doc_id", "variant"))
    windows = np.zeros(len(keys), WINDOW_DTYPE)
    for name, values in zip(
        WINDOW_DTYPE.names, (keys.view(np.int64), *id_columns, *fields)
    ):
        windows[name] = values
    return windows


class PassageVerifier:
    """Verifies a candidate pair of excerpts by finding their near-duplicate passages."""

    def __init__(self, search: PassageSearch) -> None:
        self._search = search
        # Pairs arrive sorted by source, so caching the last few excerpts is enough.
        self._excerpt = lru_cache(4)(lambda text: _Excerpt(text, search))

    def __call__(self, text: bytes, source: bytes) -> Iterator[Passage]:
        """Yield each passage's span, the matching source span and their Jaccard similarity."""
        if text == source:
            length = len(text.decode(errors="replace"))
            yield 0, length, 0, length, 1.0
            return
        comparison = _ShingleComparison(
            self._excerpt(text), self._excerpt(source), [], self._search
        )
        yield from comparison.new_passages(set())


class SourceIndex:
    """Inverted shingle index for screening an excerpt against many sources at once."""

    def __init__(self, texts: Sequence[bytes], search: PassageSearch) -> None:
        self._search = search
        self._excerpts = [_Excerpt(text, search) for text in texts]
        keys = [_distinct(excerpt.keys) for excerpt in self._excerpts]
        source_ids = np.repeat(
            np.arange(len(keys)), [len(excerpt_keys) for excerpt_keys in keys]
        )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = source_ids[order]

    def passages(
        self,
        text: bytes,
        covered_spans: CoveredSpans,
        probes: Sequence[int],
        num_sources: int,
    ) -> Iterator[tuple[int, Passage]]:
        """Yield (source index, passage) for each match that adds to `covered_spans`.

        Searches only the first `num_sources` sources, skipping those that contain no probe.
        """
        excerpt = _Excerpt(text, self._search)
        seen = set()
        source_ids = _distinct(self._holders(np.array(probes, np.int64))[1])
        for index in self._screened(
            excerpt, covered_spans, source_ids[source_ids < num_sources]
        ).tolist():
            comparison = _ShingleComparison(
                excerpt, self._excerpts[index], covered_spans, self._search
            )
            for passage in comparison.new_passages(seen):
                covered_spans = _merge_covered_span(covered_spans, *passage[:2])
                yield index, passage

    def _holders(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys`, returning parallel arrays of key positions and matching sources."""
        lows, highs = (
            self._keys.searchsorted(keys, side) for side in ("left", "right")
        )
        positions = np.repeat(np.arange(len(keys)), highs - lows)
        entries = (
            np.arange(len(positions)) + (highs - np.cumsum(highs - lows))[positions]
        )
        return positions, self._owners[entries]

    def _screened(
        self, excerpt: "_Excerpt", covered_spans: CoveredSpans, source_ids: np.ndarray
    ) -> np.ndarray:
        """Filter to the sources whose match runs could extend beyond the covered spans."""
        if len(source_ids) <= 1:
            return source_ids
        search = self._search
        margin = 2 * self._search.min_words
        is_indexed = (
            self._keys.take(self._keys.searchsorted(excerpt.keys), mode="clip")
            == excerpt.keys
        )
        word_mask = _find_matchable_words(is_indexed, search) & excerpt.open_words(
            covered_spans
        )
        target_positions = np.flatnonzero(_moving_sums(word_mask, search.shingle_words))
        passed = np.zeros(len(source_ids), bool)
        for chunk_id in np.unique(target_positions // WORDS_PER_SCREENING):
            positions = target_positions[
                target_positions // WORDS_PER_SCREENING == chunk_id
            ]
            low = max(positions[0] - margin, 0)
            keys = excerpt.keys[low : positions[-1] + margin]
            matched = np.zeros((len(keys), len(self._excerpts)), bool)
            matched[self._holders(keys)] = True
            passed |= _match_run_mask(matched[:, source_ids], search)[
                positions - low
            ].any(axis=0)
        return source_ids[passed]


def _merge_covered_span(spans: CoveredSpans, start: int, end: int) -> CoveredSpans:
    """Return `spans` with a new span added and merged with any that it overlaps or touches."""
    before = [span for span in spans if span[1] < start]
    after = [span for span in spans if span[0] > end]
    starts, ends = zip((start, end), *spans[len(before) : len(spans) - len(after)])
    return [*before, (min(starts), max(ends)), *after]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than `np.unique` on a few hundred integers."""
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _match_run_mask(matched: np.ndarray, search: PassageSearch) -> np.ndarray:
    """Return a mask of the shingles in a match run of any length, for each column of `matched`."""
    meets_threshold = _moving_sums(matched, search.width) >= search.least_shared
    in_run = (
        _moving_sums(
            np.pad(meets_threshold, [(search.width - 1,) * 2, (0, 0)]), search.width
        )
        > 0
    )
    # Trim runs to their outermost hits: in both directions, the nearest anchor (a hit or a position
    # outside the run) must be a hit.
    anchors = matched | ~in_run
    hits = matched & in_run
    positions = 2 * np.arange(len(matched), dtype=np.int32)[:, None]
    for direction in (1, -1):
        last_anchor = np.maximum.accumulate(
            positions * anchors[::direction] + hits[::direction]
        )[::direction]
        in_run &= last_anchor & 1 > 0
    return in_run


class _Excerpt:
    """The shingle hashes of a text, with lazily computed positions and offsets."""

    def __init__(self, text: bytes, search: PassageSearch) -> None:
        self._text = text
        self._tail = search.shingle_words - 1
        self.keys = search.shingle_hasher(word_hashes(text)).view(np.int64)

    @cached_property
    def shingles(self) -> list[int]:
        return self.keys.tolist()

    @cached_property
    def last_places(self) -> dict[int, int]:
        return dict(zip(self.shingles, range(len(self.shingles))))

    @cached_property
    def first_twins(self) -> np.ndarray:
        """Index of the first occurrence of the shingle at each position."""
        if len(self.last_places) == len(self.shingles):
            return np.arange(len(self.shingles))
        _, first_indices, inverse = np.unique(
            self.keys, return_index=True, return_inverse=True
        )
        return first_indices[inverse]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        return word_bounds(self._text)

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and end code point offsets of shingles `first` through `last`."""
        starts, ends = self._bounds
        return int(starts[first]), int(ends[last + self._tail])

    def open_words(self, covered_spans: CoveredSpans) -> np.ndarray:
        """Return a mask of words that are uncovered or start a span directly after another."""
        starts = self._bounds[0]
        word_mask = np.ones(len(starts), bool)
        prev_high = None
        for low, high in starts.searchsorted(
            np.reshape(covered_spans, (-1, 2))
        ).tolist():
            word_mask[low + (low == prev_high) : high], prev_high = False, high
        return word_mask


class _ShingleComparison:
    """Compares an excerpt with a source. `hits` are the excerpt positions of shared shingles."""

    def __init__(
        self,
        excerpt: _Excerpt,
        source: _Excerpt,
        covered_spans: CoveredSpans,
        search: PassageSearch,
    ) -> None:
        self._own = excerpt.shingles
        self._theirs = source.shingles
        self._search = search
        self._excerpt = excerpt
        self._source = source
        self._covers = covered_spans

    @cached_property
    def _places(self) -> dict[int, list[int]]:
        positions = defaultdict(list)
        for position, shingle in enumerate(self._theirs):
            positions[shingle].append(position)
        return positions

    def _is_new(self, first: int, last: int) -> bool:
        if not self._covers:
            return True
        start, end = self._excerpt.span(first, last)
        index = bisect_right(self._covers, start, key=lambda span: span[0])
        return not index or self._covers[index - 1][1] < end

    def new_passages(self, seen: set) -> Iterator[Passage]:
        """Yield passages not already covered, skipping runs `seen` with the same source content."""
        excerpt, source = self._excerpt, self._source
        positions = np.fromiter(
            map(source.last_places.get, self._own, repeat(-1)), np.int64
        )
        for run_first, run_last in _find_match_runs(positions >= 0, self._search):
            if not self._is_new(run_first, run_last):
                continue
            hits = run_first + np.flatnonzero(positions[run_first : run_last + 1] >= 0)
            low = source.first_twins[positions[hits]].min()
            high = positions[hits].max()
            if (
                dedup_key := (
                    run_first,
                    run_last,
                    source.keys[low : high + 1].tobytes(),
                )
            ) in seen:
                continue
            seen.add(dedup_key)
            for first, last, *source_range, similarity in self._passages(
                hits, low, high
            ):
                if self._is_new(first, last):
                    yield *excerpt.span(first, last), *source.span(
                        *source_range
                    ), similarity

    def _passages(self, hits: np.ndarray, low: int, high: int) -> list[Match]:
        """Return the whole run if it meets the similarity threshold, or else its matching parts."""
        if full_match := self._match(hits[0], hits[-1], low, high):
            return [full_match]
        positions = [self._places[self._own[hit]] for hit in hits.tolist()]
        partial_matches = list(self._parts(hits, _align_positions(positions)))
        return _drop_redundant_matches(
            [*partial_matches, *self._shortest(hits, partial_matches)]
        )

    def _match(self, first: int, last: int, low: int, high: int) -> Match | None:
        if min(last - first, high - low) + 1 < self._search.width:
            return None
        passage = self._own[first : last + 1]
        source = self._theirs[low : high + 1]
        if passage == source:
            return first, last, low, high, 1.0
        passage, source = set(passage), set(source)
        intersection_size = len(passage & source)
        union_size = len(passage) + len(source) - intersection_size
        is_similar = 100 * intersection_size >= self._search.percent * union_size
        return (
            (first, last, low, high, intersection_size / union_size)
            if is_similar
            else None
        )

    def _parts(self, hits: np.ndarray, positions: np.ndarray) -> Iterator[Match]:
        """Split at the largest jump in source `positions` until each part matches or is dropped."""
        stack = [(hits, positions)]
        while stack:
            hits, positions = stack.pop()
            if match := self._match(
                hits[0], hits[-1], positions.min(), positions.max()
            ):
                yield match
            elif hits[-1] - hits[0] >= self._search.width:
                jumps = np.abs(np.diff(positions - hits))
                if jumps.any():
                    max_indices = np.flatnonzero(jumps == jumps.max())
                    split = max_indices[len(max_indices) // 2] + 1
                    stack += [
                        (hits[:split], positions[:split]),
                        (hits[split:], positions[split:]),
                    ]

    def _shortest(
        self, hits: np.ndarray, partial_matches: list[Match]
    ) -> Iterator[Match]:
        """Yield matches among the shortest passages that start or end at each hit.

        This recovers matches inside parts that were rejected because of edits elsewhere.
        """
        last_offset = self._search.width - 1
        firsts = hits[hits + last_offset <= hits[-1]]
        lasts = hits[hits - last_offset >= hits[0]]
        forward_spans = firsts, hits[np.searchsorted(hits, firsts + last_offset)]
        backward_spans = (
            hits[np.searchsorted(hits, lasts - last_offset, "right") - 1],
            lasts,
        )
        spans = np.hstack([forward_spans, backward_spans])
        for first, last, *_ in partial_matches:
            spans = spans[:, (spans[0] < first) | (spans[1] > last)]
        # Repetitive text has many passages with the same shingle set, so reuse the previous result.
        prev_passage = match = None
        for first, last in sorted(set(zip(*spans.tolist()))):
            if not self._is_new(first, last):
                continue
            if (passage := set(self._own[first : last + 1])) != prev_passage:
                prev_passage = passage
                match = self._anywhere(first, last)
            if match:
                yield first, last, *match[2:]

    def _anywhere(self, first: int, last: int) -> Match | None:
        """Return the passage's first match anywhere in the source, or None.

        Shared shingles never lower the similarity, so consecutive runs of them are taken whole.
        """
        passage = set(self._own[first : last + 1])
        percent = self._search.percent
        postings = list(filter(None, map(self._places.get, passage)))
        if 100 * len(postings) < percent * len(passage):
            return None
        positions = set().union(*postings)
        lows = sorted(
            position for position in positions if position - 1 not in positions
        )
        highs = sorted(
            position for position in positions if position + 1 not in positions
        )
        for first_run, low in enumerate(lows):
            union, high = set(passage), low
            for last_run in range(first_run, len(highs)):
                union.update(self._theirs[high : highs[last_run]])
                high = highs[last_run]
                if 100 * len(postings) < percent * len(union):
                    break
                if match := self._match(first, last, low, high):
                    return match
        return None


def _align_positions(postings: list[list[int]]) -> np.ndarray:
    """From each shingle's sorted source positions, pick the nearest to the previous pick + 1."""
    positions, expected = [], 0
    for candidates in postings:
        index = bisect_left(candidates, expected)
        before = candidates[max(index - 1, 0)]
        after = candidates[min(index, len(candidates) - 1)]
        positions.append(before if expected - before < after - expected else after)
        expected = positions[-1] + 1
    return np.array(positions)


def _drop_redundant_matches(matches: list[Match]) -> list[Match]:
    """Drop matches that are fully covered by neighbouring matches."""
    result = []
    for match in sorted(matches, key=lambda match: (match[0], -match[1])):
        if result and match[1] <= result[-1][1]:
            continue
        if len(result) > 1 and match[0] <= result[-2][1]:
            result.pop()
        result.append(match)
    return result

"""Rule-based quality filtering: a table of thresholds, compiled into one native projection.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A. Words are runs of
anything but ASCII white space, and lines end at line feeds.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import tokenize
from siftwell.llm.frames import bind, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦▪]\s"
REPETITION_NGRAM_SIZE = 3
# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from have",
    "de": "der die und in den von zu das sich mit des auf für ist im dem nicht ein eine",
    "fr": "de la le et les en des un du une que est pour dans qui par sur au à",
    "es": "de la que el en y los las se del un por con no una para es al a",
}
ALL_STOP_WORDS = frozenset(
    word for words in STOP_WORDS.values() for word in words.split()
)


@dataclass(frozen=True)
class QualityRule:
    """A measure must lie between two bounds, both included; `None` leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, measures: Column) -> Column:
        """Whether a struct of measures breaks the rule."""
        value = measures[self.measure]
        too_low = F.lit(False) if self.least is None else value < self.least
        return too_low if self.most is None else too_low | (value > self.most)


RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("letter_share", least=0.6),
    QualityRule("capital_share", most=0.5),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add `quality`: a struct of the `measures`, the `failed_rules`, and whether the row is `kept`.

    Every row is judged alone, on its whole text. A share of nothing is 0, so a null or empty text
    measures 0 throughout. See `text_measures` for what a rule can name.
    """

    def verdict(measures: Column) -> Column:
        names = (F.when(rule.broken(measures), rule.measure) for rule in rules)
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return _struct(measures=measures, failed_rules=failed, kept=F.size(failed) == 0)

    return documents.withColumn(
        "quality", bind(compute_text_metrics(text_or_empty(), stop_words), verdict)
    )


def filter_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """The documents that break no rule, unchanged."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return (
        assess_quality(rows, rules, stop_words).filter("quality.kept").select("row.*")
    )


def compute_text_metrics(
    text: Column, stop_words: Iterable[str] = ALL_STOP_WORDS
) -> Column:
    """A struct of a text's counts, and of the ratios between them that `RULES` names.

    The counts are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_lines` that
    hold a word; `n_dup_lines` among them that equal an earlier one; and `n_repeat_words`, the words
    in three-word windows that occur more than once.
    """
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def counts(words: Column, lines: Column) -> Column:
        return _struct(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
            n_repeat_words=_count_repeated_ngram_words(words),
            stop_words=F.size(F.filter(words, lambda word: word.isin(spellings))),
            non_letters=F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
            bullet_lines=F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            ellipsis_lines=F.size(F.filter(lines, _ends_with_ellipsis)),
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = _struct(words=tokenize(text), lines=worded_lines)
    return bind(
        bind(parts, lambda part: counts(part["words"], part["lines"])), _with_ratios
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    bare = F.rtrim(line, F.lit(" \t\r"))
    return bare.endswith("...") | bare.endswith("…")


def _with_ratios(counts: Column) -> Column:
    def ratio(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    reported = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _struct(
        **{name: counts[name].cast("long") for name in reported},
        mean_word_length=ratio("word_chars", "n_words"),
        symbols_per_word=ratio("n_symbols", "n_words"),
        stop_word_share=ratio("stop_words", "n_words"),
        letter_share=ratio("word_chars", "word_chars")
        - ratio("non_letters", "word_chars"),
        capital_share=ratio("capitals", "word_chars"),
        repeat_word_share=ratio("n_repeat_words", "n_words"),
        dup_line_share=ratio("n_dup_lines", "n_lines"),
        bullet_line_share=ratio("bullet_lines", "n_lines"),
        ellipsis_line_share=ratio("ellipsis_lines", "n_lines"),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side, so a text of n words costs n log n.

    They are first sorted as plain numbers, a hash above the start, and only those whose hash recurs
    are then compared word for word.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPETITION_NGRAM_SIZE)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**32 - 1).cast("int")
        return _struct(window=F.concat_ws(" ", *window(start)), start=start)

    def covered(starts: Column) -> Column:
        # `least` skips the null before the first start.
        fresh = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPETITION_NGRAM_SIZE)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    every_start = F.sequence(F.lit(0), F.size(words) - REPETITION_NGRAM_SIZE)
    suspects = _filter_duplicate_entries(
        F.transform(every_start, hashed), lambda number: F.shiftright(number, 32)
    )
    repeats = _filter_duplicate_entries(
        F.transform(suspects, spelled), lambda entry: entry["window"]
    )
    count = bind(F.sort_array(repeats["start"]), covered)
    return F.when(F.size(words) > REPETITION_NGRAM_SIZE, count).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries that share their key with another. They must sort by that key first."""

    def twins(ranked: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (key(F.get(ranked, rank + step)) for step in (-1, 1))
            return (key(entry) == before) | (key(entry) == after)

        return F.filter(ranked, has_twin)

    return bind(F.sort_array(entries), twins)

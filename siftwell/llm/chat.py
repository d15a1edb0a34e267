"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. To prevent marker injection, a `<`
followed by any number of backslashes and a `|` is escaped with an extra backslash, and roles are
URL-encoded. `parse_turns` reverses both encodings losslessly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.llm.frames import get_shuffle_partitions, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n"
EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape every `<|` so that the text cannot contain a turn marker."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original `role` and `text`."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def loss_text() -> Column:
    """Return the text in an example's loss span, still escaped."""
    return F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )


def build_prefix_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has the `conv_id`, a zero-based `example` index, an `is_last` flag, and a `text`
    with all turns through the reply. The loss span, from `loss_start` up to `loss_end` in code
    points, covers only that reply, plus its end marker if `train_end_marker` is set. With
    `keep_unanswered`, a conversation that does not end in a reply gets an extra example containing
    all its turns and an empty loss span.

    Rows are ordered by turn (nulls last), role and text, and duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, and all rows with a null id form one
    conversation. Each example is a single string, so a conversation must fit in one. Output size is
    quadratic in conversation length, so long conversations are expanded across multiple tasks.
    """
    conversations_df = _build_transcripts(
        turns, target_role, train_end_marker, keep_unanswered
    )
    num_targets = F.size("targets")
    chunks_df = conversations_df.filter(num_targets > 0).select(
        "*",
        F.explode(
            F.sequence(F.lit(0), num_targets - 1, F.lit(EXAMPLES_PER_TASK))
        ).alias("first"),
    )
    repartitioned_df = chunks_df.filter(num_targets > EXAMPLES_PER_TASK).repartition(
        get_shuffle_partitions(turns), "conv_id", "first"
    )
    chunk_targets = F.slice("targets", F.col("first") + 1, EXAMPLES_PER_TASK)
    example_index = F.col("first") + F.col("index")
    return (
        chunks_df.filter(num_targets <= EXAMPLES_PER_TASK)
        .unionByName(repartitioned_df)
        .select(
            "conv_id",
            "transcript",
            "first",
            num_targets.alias("examples"),
            F.posexplode(chunk_targets).alias("index", "target"),
        )
        .select(
            "conv_id",
            example_index.alias("example"),
            (example_index == F.col("examples") - 1).alias("is_last"),
            F.substring("transcript", 1, F.col("target.end")).alias("text"),
            "target.loss_start",
            "target.loss_end",
        )
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, train_end_marker: bool, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's `transcript` and `targets` (example end offsets and loss spans)."""
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    formatted_turn = F.concat(header, escape(F.col("text")), F.lit(TURN_END + "\n"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    ).select(
        "conv_id",
        "role",
        formatted_turn.alias("written"),
        F.sum(F.length(formatted_turn))
        .over(cumulative_window)
        .cast("int")
        .alias("end"),
        F.lead("role").over(turn_window).isNull().alias("is_final"),
    )

    end = F.col("end")
    is_reply = F.col("role") == target_role
    masked_suffix_len = 1 if train_end_marker else 1 + len(TURN_END)
    loss_start = F.when(
        is_reply, end - F.length("written") + F.length(header)
    ).otherwise(end)
    loss_end = F.when(is_reply, end - masked_suffix_len).otherwise(end)
    target = F.struct(end, loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    ends_example = is_reply | F.col("is_final") if keep_unanswered else is_reply
    ordered_turns = F.sort_array(F.collect_list(F.struct("end", "written")))["written"]
    return offsets_df.groupBy("conv_id").agg(
        F.array_join(ordered_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
    )

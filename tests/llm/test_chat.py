"""Round-trip tests for chat training examples. All chat turns are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from siftwell.llm import chat
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ADVERSARIAL_FRAGMENTS = [
    chat.TURN_START,
    chat.TURN_END,
    "<",
    "|",
    "\\",
    "\n",
    "assistant",
    "😀",
    "$1",
    "%+ ",
]


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(40):
        turns = []
        for turn_index in range(200 if conv_id == 0 else rng.randrange(7)):
            role, text = (
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))
                for _ in range(2)
            )
            turns.append((rng.choice(["user", "assistant", role]), text))
            rows.append((conv_id, turn_index, *turns[-1]))
            if turns[-1][0] == "assistant":
                expected.append((conv_id, tuple(turns), text))
    rng.shuffle(rows)
    examples = chat.build_prefix_examples(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    )
    parsed_columns = (chat.parse_turns(F.col("text")), chat.unescape(chat.loss_text()))
    assert_same_rows(examples.select("conv_id", *parsed_columns), expected)


def test_renders_template_and_includes_end_marker_in_loss(spark):
    turns = table(
        spark, [(1, 0, "user", "hi <|"), (1, 1, "assistant", "yes")], TURN_SCHEMA
    )
    examples = chat.build_prefix_examples(turns, train_end_marker=True)
    expected_text = (
        "<|im_start|>user\nhi <\\|<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    )
    assert collect_rows(examples.select("text", chat.loss_text())) == [
        (expected_text, "yes<|im_end|>")
    ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = "<" + "\\" * 500_000 + "|"
    rows = [
        (None, None, None, long_text),
        (None, 1, "user", "b"),
        *[(None, 1, "assistant", None)] * 2,
    ]
    examples = chat.build_prefix_examples(
        table(spark, rows, TURN_SCHEMA), keep_unanswered=True
    )
    turns = (("assistant", ""), ("assistant", ""), ("user", "b"), ("", long_text))
    assert_same_rows(
        examples.select(
            "example", "is_last", chat.parse_turns(F.col("text")), chat.loss_text()
        ),
        [(0, False, turns[:1], ""), (1, False, turns[:2], ""), (2, True, turns, "")],
    )
    assert chat.build_prefix_examples(table(spark, [], TURN_SCHEMA)).collect() == []

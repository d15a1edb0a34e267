"""Tests for materializing intermediate DataFrames."""

import pyarrow as pa
from pyspark.sql import functions as F

from siftwell.llm.frames import MATERIALIZE_CONF, materialize_step


def test_materialize_step_limits_batch_size_without_truncation_and_restores_conf(spark):
    def count_batch_chars(batches):
        for batch in batches:
            yield pa.record_batch(
                {"chars": [sum(len(text.as_py()) for text in batch["text"])]}
            )

    original_conf = [spark.conf.get(name) for name in MATERIALIZE_CONF]
    texts = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    batch_sizes = [
        row.chars
        for row in materialize_step(
            texts.mapInArrow(count_batch_chars, "chars long")
        ).collect()
    ]
    assert sum(batch_sizes) == 30_000_000 and max(batch_sizes) < 5_000_000
    assert [spark.conf.get(name) for name in MATERIALIZE_CONF] == original_conf

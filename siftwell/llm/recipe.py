"""Production settings shared by the predefined queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession

from siftwell.llm.mixing import MixPlan, Source, plan_mix
from siftwell.llm.packing import BestFitConfig
from siftwell.llm.tokenizing import Vocabulary

PACKING_CONFIG = BestFitConfig(max_tokens=2048)
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a folder containing one Parquet file or directory per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_vocabulary() -> Vocabulary:
    """Load the lowercasing, end-of-word BPE vocabulary from `$TOKENIZER_DIR`.

    Token id 0 marks the end of each document.
    """
    return Vocabulary.load("word_bpe_49k.json", end_id=0, wordwise=True)


def build_mix_plan(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the size of the corpus, with at most two passes over each source."""

    def assign_weights(sources: Sequence[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return plan_mix(documents, assign_weights, scale=1.5, max_passes=2)

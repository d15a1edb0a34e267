"""Predefined queries that each run one operator with production settings on a table in a folder.

Queries that can be expressed in SQL have an equivalent `.sql` file of the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm import recipe
from siftwell.llm.block_training import fit_block_weights
from siftwell.llm.extraction import extract_main_text
from siftwell.llm.language import fit_language_model, identify_languages
from siftwell.llm.line_dedup import drop_duplicate_lines
from siftwell.llm.near_dedup import TensoredBanding, find_near_duplicate_clusters
from siftwell.llm.packing import pack_pieces, pool_count
from siftwell.llm.passages import drop_duplicate_passages
from siftwell.llm.quality import assess_quality
from siftwell.llm.recipe import read_table
from siftwell.llm.tokenizing import tokenize_pieces


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences and its token id checksum."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_pieces(
        documents, recipe.load_vocabulary(), recipe.PACKING_CONFIG.longest_piece
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, pool_count(documents), recipe.PACKING_CONFIG)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text using a classifier trained on pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_block_weights(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity of at least 85%."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_clusters(documents, TensoredBanding(percent=85))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the production mix."""
    return recipe.build_mix_plan(read_table(spark, folder, "documents")).ledger()


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` third from model training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and failed quality rules.

    `base_failed` flags documents that are too short or too repetitive.
    """
    assessed = assess_quality(read_table(spark, folder, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = F.array(F.lit("n_words"), F.lit("repeat_word_share"))
    return assessed.select(
        "doc_id",
        *(f"quality.measures.{name}" for name in count_fields),
        F.arrays_overlap("quality.failed_rules", base_rules).alias("base_failed"),
        "quality.kept",
        "quality.failed_rules",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 words that duplicate text from an earlier document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_duplicate_passages(documents).select(
        "doc_id", "n_removed_chars", "removed", "text"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of the remaining text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2("text", 256).alias("kept_sha256")
    return drop_duplicate_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", digest
    )

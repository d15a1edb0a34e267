"""Data quality checks for topic messages and the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.literals import unwrap_bytes_literal
from siftwell.functions.payloads import decode_payload, extract_track_id, split_fields
from siftwell.functions.times import HOUR, parse_utc, utc_day
from siftwell.operators.aggregates import count_by
from siftwell.operators.projection import evaluate_once
from siftwell.operators.sequences import find_sequence_gaps
from siftwell.tracks.mentions import MENTION_COLUMNS, parse_shares


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add a `status` column with each message's first validation failure, or `ok`."""
    text = decode_payload(F.col("value"))
    status = (
        F.when(F.col("value").isNull() | ~text.rlike(r"\S"), "blank")
        .when(F.size("fields") < 3, "too_few_fields")
        .when(F.size("fields") > 3, "too_many_fields")
        .when(parse_utc(F.get("fields", 0)).isNull(), "bad_date")
        .when(unwrap_bytes_literal(F.get("fields", 1)) == "", "no_user")
        .when(extract_track_id(F.get("fields", 2)) == "", "no_track")
        .otherwise("ok")
    )
    split_df = messages.select("*", evaluate_once(fields=split_fields(text)))
    return split_df.select(*messages.columns, evaluate_once(status=status))


def daily_status_counts(classified_df: DataFrame) -> DataFrame:
    """Count messages by UTC arrival day and status."""
    return count_by(
        classified_df, [utc_day(F.col("arrived_at")).alias("day"), "status"], "messages"
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival time of the message after each gap."""
    return find_sequence_gaps(
        messages, "msg_partition", "msg_offset", carry="arrived_at"
    ).select(
        "msg_partition",
        "first_missing",
        "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
        F.col("arrived_at").alias("resumed_at"),
    )


def resend_delays(messages: DataFrame) -> DataFrame:
    """Count duplicated mentions by the whole hours between their first and last arrival.

    This shows how long streaming deduplication must retain state for a mention.
    """
    delay_seconds = (
        F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))
    ) / 1e6
    return (
        parse_shares(messages, keep=["arrived_at"])
        .groupBy(*MENTION_COLUMNS)
        .agg(
            (F.count("*") - 1).alias("extra"),
            F.floor(delay_seconds / HOUR).alias("hours_apart"),
        )
        .filter(F.col("extra") > 0)
        .groupBy("hours_apart")
        .agg(F.count("*").alias("mentions"), F.sum("extra").alias("extra_copies"))
    )


def landing_audit(landed_df: DataFrame) -> DataFrame:
    """Count rows and distinct offsets by partition and day. A mismatch indicates duplicate writes."""
    return landed_df.groupBy(
        "msg_partition", utc_day(F.col("arrived_at")).alias("day")
    ).agg(
        F.count("*").alias("landed"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("id_song") != "").alias("with_track"),
    )

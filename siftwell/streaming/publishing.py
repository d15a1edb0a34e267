"""Publish posts that contain track links to a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siftwell.posts.collection import filter_by_keywords
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_query
from siftwell.tracks.mentions import encode_messages

# Keywords that identify a track URL on the music service.
TRACK_LINK_WORDS = ("tunes", "com", "track")


def start_publishing(
    posts: DataFrame,
    topic: Topic,
    checkpoint: str,
    keywords: Sequence[str] = TRACK_LINK_WORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a message for each nested post in the stream whose text contains all `keywords`.

    Delivery to Kafka is at-least-once across restarts; downstream counts account for duplicates.
    """
    messages = encode_messages(filter_by_keywords(posts, keywords))
    return start_query(topic.writer(messages), checkpoint, every)

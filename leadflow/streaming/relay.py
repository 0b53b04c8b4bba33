"""Copy one topic to another, for example from a broker to a folder or vice versa."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from leadflow.sources.topics import Topic
from leadflow.storage import Location
from leadflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, start_stream


def relay(
    source: Topic,
    target: Topic,
    checkpoint: Location,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the messages of ``source`` to ``target`` unchanged, including null and empty payloads.

    The source's start mode applies only if ``checkpoint`` has no saved offsets yet.
    """
    return start_stream(source.stream(checkpoint), target.publish, checkpoint, trigger)

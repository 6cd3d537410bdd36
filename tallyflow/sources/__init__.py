"""Readers: production events, message topics, the keyed store."""

from tallyflow.sources.events import read_events, check_schema
from tallyflow.sources.tables import read_table
from tallyflow.sources.topics import read_topic, topic_values

__all__ = ["check_schema", "read_events", "read_table", "read_topic", "topic_values"]

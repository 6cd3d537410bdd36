"""Column expressions: event time, tolerant message parsing, string append."""

from tallyflow.functions.timecols import epoch_millis, window_start
from tallyflow.functions.messages import parse_message, message_fields

__all__ = ["epoch_millis", "message_fields", "parse_message",
           "window_start"]

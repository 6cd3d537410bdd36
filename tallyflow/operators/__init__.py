"""Batch operators; every one also accepts the rows of a stream's micro-batch."""

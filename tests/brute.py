"""Plain-Python replays of the store's request log, one request at a time."""

from __future__ import annotations

FIELD_INDEX = {"lineId": 1, "productId": 2}


def replay(store_rows, request_rows):
    """Apply requests in request_id order; returns (remaining records, find answers)."""
    records = sorted((tuple(r) for r in store_rows), key=lambda r: r[0])
    alive = {r[0]: r for r in records}
    answers = []
    for req in sorted(request_rows, key=lambda r: r[0]):
        request_id, action, field, value = req[0], req[1], req[2], req[3]
        col = FIELD_INDEX[field]
        match = next((r for r in records if r[0] in alive and r[col] == value), None)
        if action == "delete":
            if match is not None:
                del alive[match[0]]
        elif match is not None:
            answers.append((request_id, *match))
    return [r for r in records if r[0] in alive], answers

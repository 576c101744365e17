"""Column-level building blocks: time parsing, JSON payloads, rounding."""

from clickweave.functions.numeric import round_half_even, safe_ratio
from clickweave.functions.payload import json_kind, parse_json_object, parse_json_value, payload_fields
from clickweave.functions.timeparse import ISO_INSTANT_PATTERN, parse_event_time

__all__ = [
    "ISO_INSTANT_PATTERN",
    "json_kind",
    "parse_event_time",
    "parse_json_object",
    "parse_json_value",
    "payload_fields",
    "round_half_even",
    "safe_ratio",
]

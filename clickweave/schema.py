"""Names, allow-lists and schemas shared by the operators."""

from pyspark.sql import types as T

# The ten keys every event record must carry, in the documented order.
REQUIRED_KEYS = (
    "event_id",
    "user_id",
    "event_type",
    "event_category",
    "event_timestamp",
    "session_id",
    "country_code",
    "device_type",
    "is_bot",
    "payload",
)

# Event columns that hold text (all required keys except is_bot and payload).
STRING_KEYS = REQUIRED_KEYS[:8]

# Accepted event types and devices; comparison is exact (case and spaces matter).
EVENT_TYPES = ("page_view", "click", "signup", "purchase")
DEVICE_TYPES = ("mobile", "web", "tablet")

# The ordered conversion funnel.
FUNNEL_STEPS = ("signup", "page_view", "click", "purchase")

# Fill values for nullable dimensions of surviving events.
UNKNOWN_COUNTRY = "UNKNOWN"
UNKNOWN_CATEGORY = "unknown"

# Session duration classes: up to 5 minutes is short, up to 30 medium, else long.
SHORT_SESSION_MINUTES = 5.0
MEDIUM_SESSION_MINUTES = 30.0

# Quality rules in the order they are applied; a removed row counts once,
# under the first rule it fails.
RULES = (
    "malformed_timestamp",
    "duplicate_event_id",
    "bot_traffic",
    "invalid_event_type",
    "invalid_device_type",
    "null_device_type_dropped",
)
NULL_COUNTRY_FLAG = "null_country_code_flagged"
QUARANTINE_REASON = "malformed_timestamp"

# Arrival order of landed records: file path by code point, then line.
ARRIVAL_ORDER = ("source_file", "line_no")

RAW_EVENT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STRING_KEYS]
    + [
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("payload", T.StringType()),
    ]
)

CLEANED_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "event_category",
    "event_ts",
    "date",
    "hour",
    "session_id",
    "country_code",
    "device_type",
    "page",
    "referrer",
    "product_id",
    "purchase_value",
    "session_duration_minutes",
    "session_duration_bucket",
    "event_sequence_number",
)

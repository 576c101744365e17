"""DuckDB formulations of the reports, kept beside the Spark code as an
independent check of it.

Each ``<name>.sql`` file in this folder (or, for the line readers, in the
sources folder) reads views named after the tables (``raw_events`` and
friends) or after other files; :func:`duckdb_sql`
chains the files a report depends on into one statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# What each SQL file reads besides the input tables, in build order.
_RAW = ("landed_events", "tagged_events")
_CLEAN = (*_RAW, "cleaned_rows", "clean_events")
DEPENDS = {
    "landed_events": (),
    "tagged_events": ("landed_events",),
    "cleaned_rows": _RAW,
    "clean_events": (*_RAW, "cleaned_rows"),
    "merge_late_events": (("landed_events", "landed_merged"), "tagged_events", "cleaned_rows"),
    "replay_quarantine": (("landed_events", "landed_repaired"), "tagged_events", "cleaned_rows"),
    "restated_days": (("landed_events", "landed_merged"), "tagged_events", "cleaned_rows"),
    "resume_after_stop": (("landed_events", "landed_by_arrival"), "tagged_events", "cleaned_rows"),
    "write_events_jsonl": (),
    "corrupt_line_quarantine": (),
    "check_required_columns": (),
    "line_schema_drift": (),
    "clean_app_events": (("landed_events", "landed_app"), "tagged_events", "cleaned_rows"),
    "file_arrival_lag": _RAW,
    "quality_report": _RAW,
    "parse_event_time": _RAW,
    "dedup_keep_first": _RAW,
    "quarantine_bad_records": _RAW,
    "late_arrival_report": _RAW,
    "bot_traffic_daily": _RAW,
    "rule_counts_by_file": _RAW,
    "duplicate_id_report": (),
    "flatten_payload": (),
    "column_profile": (),
    "funnel_user_progress": _CLEAN,
    "funnel_analysis": (*_CLEAN, "funnel_user_progress"),
    "funnel_by_device": (*_CLEAN, "funnel_user_progress"),
    "session_durations": _CLEAN,
    "session_bucket_daily": (*_CLEAN, "session_durations"),
    "sessions_crossing_midnight": (*_CLEAN, "session_durations"),
    "hourly_event_volume": _CLEAN,
    "hourly_volume_moving_sum": (*_CLEAN, "hourly_event_volume"),
    "hourly_volume_anomalies": (*_CLEAN, "hourly_event_volume", "hourly_volume_moving_sum"),
}

# Views that are whole reports over inputs of their own.
WHOLE = {"app_assisted_purchases": {"app_events": "clean_app_events"}}

# Reports with a DuckDB formulation in this folder.
CHECKED = (
    "quality_report", "clean_events", "parse_event_time", "dedup_keep_first", "quarantine_bad_records",
    "late_arrival_report", "bot_traffic_daily", "rule_counts_by_file", "duplicate_id_report", "column_profile",
    "daily_user_summary", "hourly_event_volume", "country_device_breakdown", "funnel_user_progress",
    "funnel_analysis", "funnel_by_device", "session_durations", "session_bucket_daily",
    "sessions_crossing_midnight", "shared_session_ids", "daily_active_users", "user_lifetime_summary",
    "event_type_pivot", "top_users", "new_vs_returning_daily", "user_first_touch", "signup_without_purchase",
    "top_products_daily", "product_conversion", "revenue_running_total", "purchase_value_stats",
    "purchase_last_click", "country_device_rollup", "referrer_attribution", "cart_abandonment",
    "page_transitions", "inactivity_sessions", "event_gap_stats", "common_type_paths", "retention_cohorts",
    "rolling_active_users", "hourly_volume_moving_sum", "merge_late_events", "resume_after_stop",
    "write_events_jsonl", "file_arrival_lag", "corrupt_line_quarantine", "check_required_columns",
    "line_schema_drift", "clean_app_events", "hourly_volume_anomalies", "funnel_time_to_purchase",
    "user_country_history", "product_affinity", "replay_quarantine",
    "audience_reach", "app_assisted_purchases", "flatten_payload", "restated_days",
)


# Formulations of the line readers sit beside them in the sources package.
_SOURCES = _HERE.parent / "sources"


def _text(name: str) -> str:
    path = _HERE / f"{name}.sql"
    if not path.exists():
        path = _SOURCES / f"{name}.sql"
    return path.read_text()


def _chain(name: str) -> list[tuple[str, str]]:
    """(view name, file name) pairs a report reads, in build order; an entry
    may swap in another file under a view's name (another input or order)."""
    order: list[tuple[str, str]] = []
    for dep in DEPENDS.get(name, _CLEAN):
        pair = dep if isinstance(dep, tuple) else (dep, dep)
        if pair not in order:
            order.append(pair)
    return order


def duckdb_sql(name: str) -> str:
    """One DuckDB statement computing the report ``name``."""
    parts = [*_chain(name), (name, name)]
    texts = {view: duckdb_sql(report) for view, report in WHOLE.get(name, {}).items()}
    texts |= {view: _text(file) for view, file in parts}
    ctes = ",\n".join(f"{view} AS (\n{text}\n)" for view, text in texts.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def compose(parts, body_sql: str) -> str:
    """One DuckDB statement: the views ``parts`` ((view, file) pairs from
    this folder, in build order) followed by ``body_sql``."""
    ctes = [f"{view} AS (\n{_text(file)}\n)" for view, file in parts]
    ctes.append(f"_result AS (\n{body_sql}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM _result"

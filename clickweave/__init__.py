"""clickweave: clickstream cleaning and analytics as Spark DataFrame jobs.

Raw events land as JSON Lines (or as tables that keep each record's file and
line).  The library validates them with ordered quality rules, quarantines
unreadable times, enriches the survivors (payload fields, UTC date and hour,
session duration class, per-user-day sequence number) and derives daily,
hourly, funnel, session, user and product reports from the cleaned events.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own SQL functions so that Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"

"""Reports as jobs over a data folder: each takes (spark, data_dir), reads
the landed tables it needs and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import enrich, funnel, history, products, profiling, quality, rollups, sessions, summaries, users
from clickweave.plans.inputs import cleaned_events, raw_events
from clickweave.sources.tables import read_table


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    timed = quality.with_event_time(raw_events(spark, data_dir))
    return timed.select("source_file", "line_no", "event_timestamp", "event_ts", F.col("event_ts").isNotNull().alias("valid"))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir).select("source_file", "line_no", "payload")
    return enrich.flatten_payload(raw)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_keep_first(raw_events(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(quality.tag_rules(raw_events(spark, data_dir)))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine(raw_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_events(spark, data_dir)


def daily_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_user_summary(cleaned_events(spark, data_dir))


def hourly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_event_volume(cleaned_events(spark, data_dir))


def country_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_device_breakdown(cleaned_events(spark, data_dir))


def funnel_user_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_user_progress(cleaned_events(spark, data_dir))


def funnel_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_analysis(cleaned_events(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_device(cleaned_events(spark, data_dir))


def funnel_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_time_to_purchase(cleaned_events(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_durations(cleaned_events(spark, data_dir))


def session_bucket_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_bucket_daily(sessions.session_durations(cleaned_events(spark, data_dir)))


def sessions_crossing_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessions_crossing_midnight(sessions.session_durations(cleaned_events(spark, data_dir)))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.shared_session_ids(cleaned_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.inactivity_sessions(cleaned_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.page_transitions(cleaned_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.cart_abandonment(cleaned_events(spark, data_dir))


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.referrer_attribution(cleaned_events(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_daily(cleaned_events(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_conversion(cleaned_events(spark, data_dir))


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.revenue_running_total(cleaned_events(spark, data_dir))


def purchase_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.purchase_value_stats(cleaned_events(spark, data_dir))


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.purchase_last_click(cleaned_events(spark, data_dir))


def country_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.country_device_rollup(cleaned_events(spark, data_dir))


def hourly_volume_moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_volume_moving_sum(summaries.hourly_event_volume(cleaned_events(spark, data_dir)))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_volume_anomalies(summaries.hourly_event_volume(cleaned_events(spark, data_dir)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.daily_active_users(cleaned_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.rolling_active_users(cleaned_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.retention_cohorts(cleaned_events(spark, data_dir))


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_lifetime_summary(cleaned_events(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.new_vs_returning_daily(cleaned_events(spark, data_dir))


def user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_first_touch(cleaned_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.top_users(cleaned_events(spark, data_dir))


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.event_type_pivot(cleaned_events(spark, data_dir))


def signup_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.signup_without_purchase(cleaned_events(spark, data_dir))


def event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.event_gap_stats(cleaned_events(spark, data_dir))


def common_type_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.common_type_paths(cleaned_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(raw_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.payload_key_profile(raw_events(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_id_report(raw_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrival_report(raw_events(spark, data_dir))


def bot_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.bot_traffic_daily(raw_events(spark, data_dir))


def rule_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rule_counts_by_file(quality.tag_rules(raw_events(spark, data_dir)))


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.file_arrival_lag(read_table(spark, data_dir, "input_files"), raw_events(spark, data_dir))


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run over the web feed, writing into a fresh run folder
    under the shared checkpoint folder; returns the audit row."""
    from clickweave.plans import batch
    from clickweave.session import run_folder

    out = run_folder(spark, "daily-batch")
    return batch.run_daily_batch(
        spark, raw_events(spark, data_dir), read_table(spark, data_dir, "input_files"), f"{out}/tables", f"{out}/audit"
    )


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.plans import batch

    return batch.merge_late_events(raw_events(spark, data_dir), read_table(spark, data_dir, "late_events"))


def _event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.session import configure

    configure(spark)
    return read_table(spark, data_dir, "event_lines")


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app-feed records; fails naming required keys no record holds."""
    from clickweave.sources import lines

    feed = _event_lines(spark, data_dir)
    lines.require_keys(feed)
    return lines.ingest_event_lines(feed)


def corrupt_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.sources import lines

    return lines.corrupt_lines(_event_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.sources import lines

    return lines.key_presence(_event_lines(spark, data_dir))


def line_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.sources import lines

    return lines.key_type_drift(_event_lines(spark, data_dir), profiling.file_date())


def union_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import feeds

    return feeds.union_event_batches(raw_events(spark, data_dir), _event_lines(spark, data_dir))


def clean_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app feed cleaned with the web feed's rules, sessions and sequence
    numbers computed within the app feed."""
    from clickweave.sources import lines

    return enrich.clean_events(lines.ingest_event_lines(_event_lines(spark, data_dir)))


def approx_hourly_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import approx

    return approx.approx_hourly_unique_users(cleaned_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import approx

    return approx.approx_daily_active_users(cleaned_events(spark, data_dir))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import approx

    return approx.approx_purchase_quantiles(cleaned_events(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import approx

    return approx.approx_top_pages(cleaned_events(spark, data_dir))


def sample_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import approx

    return approx.sample_events_by_date(cleaned_events(spark, data_dir))


def user_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import graph

    return graph.user_identity_components(cleaned_events(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import graph

    return graph.page_rank(sessions.page_transitions(cleaned_events(spark, data_dir)))


def user_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import models

    return models.user_kmeans_segments(users.user_lifetime_summary(cleaned_events(spark, data_dir)))


def bot_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import models

    return models.bot_session_classifier(quality.dedup_keep_first(raw_events(spark, data_dir)))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import models

    return models.purchase_propensity(cleaned_events(spark, data_dir), landing_period(spark, data_dir)[1])


def landing_period(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """First and last landing date of the web feed's files: the input period."""
    from pyspark.sql import functions as F

    r = raw_events(spark, data_dir).agg(F.min(profiling.file_date()), F.max(profiling.file_date())).collect()[0]
    return str(r[0]), str(r[1])


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast of cleaned events per type after the landing period."""
    from clickweave.operators import models

    first, last = landing_period(spark, data_dir)
    return models.daily_volume_forecast(models.daily_type_counts(cleaned_events(spark, data_dir), first, last))


def write_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the web feed as JSON lines into a fresh run folder under the
    shared checkpoint folder; returns lines per landing date."""
    from clickweave.session import run_folder
    from clickweave.sources import jsonl

    out = run_folder(spark, "events-jsonl")
    counts = jsonl.write_events_jsonl(raw_events(spark, data_dir), out)
    return counts


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web feed file by file in landing order with a durable commit
    log (in a fresh run folder) and return the cleaned events."""
    from clickweave.plans.incremental import IncrementalLoader
    from clickweave.session import run_folder

    loader = IncrementalLoader(spark, run_folder(spark, "incremental"))
    loader.run(raw_events(spark, data_dir), read_table(spark, data_dir, "input_files"))
    return loader.cleaned()


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_country_history(cleaned_events(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_affinity(cleaned_events(spark, data_dir))


def late_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events that the late batch added or altered."""
    return history.changed_rows(cleaned_events(spark, data_dir), merge_late_events(spark, data_dir))


def load_app_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app feed into a fresh run folder; returns the audit row."""
    from clickweave.plans import batch
    from clickweave.session import run_folder

    out = run_folder(spark, "app-feed")
    files = read_table(spark, data_dir, "input_files")
    return batch.load_app_feed(spark, _event_lines(spark, data_dir), files, f"{out}/tables", f"{out}/audit")


def _published_tables(spark: SparkSession, data_dir: str) -> str:
    """A new run folder with the tables of the web feed."""
    from clickweave.plans import batch
    from clickweave.session import run_folder

    out = run_folder(spark, "tables")
    batch.publish(spark, raw_events(spark, data_dir), out)
    return out


def refresh_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web feed's tables, bring them up to date with the late batch, and
    return the dates that this replaced."""
    from clickweave.plans import upsert

    late = read_table(spark, data_dir, "late_events")
    return upsert.refresh_late_partitions(spark, _published_tables(spark, data_dir), raw_events(spark, data_dir), late)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web feed's tables, repair what can be repaired of the quarantine,
    and return the cleaned events."""
    from clickweave.plans import upsert

    return upsert.replay_quarantine(spark, _published_tables(spark, data_dir), raw_events(spark, data_dir))


def publish_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the web feed's tables, then those with the late batch; returns the
    rows of each table in each version."""
    from clickweave.plans import batch, versions
    from clickweave.session import run_folder

    raw, late = raw_events(spark, data_dir), read_table(spark, data_dir, "late_events")
    published = versions.PublishedTables(spark, run_folder(spark, "versions"))
    published.publish(lambda folder: batch.publish(spark, raw, folder))
    published.publish(lambda folder: batch.merge_and_publish(spark, raw, late, folder))
    return versions.version_report(published, ["cleaned_events", "bad_records", *batch.SUMMARIES])


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the late batch changes daily figures that were published without it."""
    from clickweave.plans import totals, upsert
    from clickweave.session import run_folder

    deliveries = totals.DeliveryTotals(spark, run_folder(spark, "totals"))
    deliveries.add(0, cleaned_events(spark, data_dir))
    deliveries.add(1, upsert.new_survivors(read_table(spark, data_dir, "late_events"), raw_events(spark, data_dir)))
    return deliveries.restated_days(1)


def quarantine_app_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the app feed's records without a readable time, with all their keys."""
    from clickweave.plans import batch
    from clickweave.session import run_folder
    from clickweave.sources import lines

    out = f"{run_folder(spark, 'bad-app-records')}/bad_app_records"
    bad = lines.bad_records_of(lines.parse_lines(_event_lines(spark, data_dir)))
    batch.write_quarantine(bad, out)
    return spark.read.parquet(out).select(*bad.columns)


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickweave.operators import reach

    cleaned = cleaned_events(spark, data_dir)
    return reach.audience_reach(reach.daily_audience(cleaned, reach.number_users(cleaned)))


def app_assisted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.app_assisted_purchases(cleaned_events(spark, data_dir), clean_app_events(spark, data_dir))


def store_events_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned events by user and time; returns what each file holds."""
    from clickweave.plans import sharing
    from clickweave.session import run_folder

    return sharing.store_for_lookup(cleaned_events(spark, data_dir), run_folder(spark, "lookup"))


EXPORT_SECRET = "spark.clickweave.exportSecret"


def anonymised_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cleaned events without the people behind them.  The
    setting ``EXPORT_SECRET`` gives the secret of the keys; without it they hold for
    this export only."""
    import secrets

    from clickweave.plans import sharing
    from clickweave.session import run_folder

    secret = spark.conf.get(EXPORT_SECRET, None) or secrets.token_hex(32)
    return sharing.export_anonymised(cleaned_events(spark, data_dir), run_folder(spark, "export"), secret)

"""Numbers of users that are kept up to date from stored bitmaps."""

from clickweave.operators import reach
from clickweave.plans import reports
from tests.compare import assert_same


def test_new_days_extend_weeks_and_months(spark, odd_dir):
    cleaned = reports.clean_events(spark, odd_dir)
    early, late = cleaned.where("date < '2026-04-16'"), cleaned.where("date >= '2026-04-16'")
    numbers = reach.number_users(early)
    stored = reach.daily_audience(early, numbers)
    more = reach.number_users(late, numbers)
    assert more.count() == more.select("user_no").distinct().count() == more.selectExpr("max(user_no)").head()[0]
    assert more.join(numbers, ["user_id", "user_no"]).count() == numbers.count()
    both = stored.unionByName(reach.daily_audience(late, more))
    assert_same(reach.audience_reach(both), reports.audience_reach(spark, odd_dir).toPandas())


def test_numbers_beyond_one_bitmap(spark):
    events = spark.range(100_000).selectExpr(
        "cast(id % 70000 as string) user_id", "date'2026-04-01' + cast(id % 3 as int) date", "'DE' country_code", "'web' device_type"
    )
    rows = reach.audience_reach(reach.daily_audience(events, reach.number_users(events)))
    assert rows.where("period = 'month' and country_code is null and device_type is null").head()["unique_users"] == 70_000

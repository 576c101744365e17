"""Publishing all tables of a run at once."""

import pytest
from clickweave.plans.versions import PublishedTables
from clickweave.session import run_folder


@pytest.fixture
def published(spark):
    return PublishedTables(spark, run_folder(spark, "versions-test"))


def writer(spark, rows, stop_after=None):
    def write(folder):
        for i, table in enumerate(("a", "b", "c")):
            if i == stop_after:
                raise RuntimeError("stopped")
            spark.range(rows).write.parquet(f"{folder}/{table}")

    return write


def test_readers_see_whole_versions_only(spark, published):
    assert published.current() is None
    with pytest.raises(LookupError):
        published.read("a")
    assert published.publish(writer(spark, 3)) == 1
    for stop in range(3):
        with pytest.raises(RuntimeError):
            published.publish(writer(spark, 5, stop))
        assert published.current() == 1
        assert [published.read(t).count() for t in "abc"] == [3, 3, 3]
    assert published.publish(writer(spark, 5)) == 2
    assert [published.read(t).count() for t in "abc"] == [5, 5, 5]
    assert [published.read(t, 1).count() for t in "abc"] == [3, 3, 3]


def test_an_earlier_version_can_be_current_again(spark, published):
    for rows in (1, 2):
        published.publish(writer(spark, rows))
    published.make_current(1)
    assert published.current() == 1 and published.read("a").count() == 1
    assert published.publish(writer(spark, 3)) == 3
    assert sorted(published.versions()) == [1, 2, 3] and published.read("a").count() == 3


def test_two_runs_at_once_get_versions_of_their_own(spark, published):
    def write(folder):
        other = PublishedTables(spark, published.root)
        assert other.publish(writer(spark, 1)) == 1
        writer(spark, 2)(folder)

    assert published.publish(write) == 2
    # The number of a switch can be taken only once.
    assert not published._switch(1, 9, "tables/late")
    assert published.read("a", 1).count() == 1 and published.read("a").count() == 2

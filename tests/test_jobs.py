import os

from pyspark.sql import functions as F

from tests.conftest import rows_of, sf_dir
from touchline import schemas
from touchline.operators import event_files as EF
from touchline.plans import chain, loading
from touchline.sources.tables import FeedTables, TableStore


def test_resumable_load_survives_a_stop_and_equals_one_load(spark, tmp_path):
    landed = FeedTables(spark, sf_dir("sf0.1")).landed_files()
    one = TableStore(spark, str(tmp_path / "one"))
    loading.load_event_files(landed, one)
    expected = rows_of(one.read("events", schemas.EVENTS))

    paths = sorted(r.path for r in EF.event_files(landed).select("path").collect())
    first = landed.filter(F.col("path").isin(paths[:5]))
    second = landed.filter(F.col("path").isin(paths[:9]))
    load = chain.ResumableEventLoad(spark, str(tmp_path / "state"))
    load.run(first)
    load.stage(second)                      # stopped before its commit
    assert rows_of(load.table("events", schemas.EVENTS)) != expected
    load.run(second)                        # restart: the same files are loaded again
    load.run(landed)
    load.run(landed)                        # nothing new
    assert rows_of(load.table("events", schemas.EVENTS)) == expected


def test_reload_latest_runs_twice_to_the_same_tables(spark):
    root = sf_dir("sf0.1")
    assert rows_of(loading.reload_latest_snapshots(spark, root)) == rows_of(
        loading.reload_latest_snapshots(spark, root))


def test_current_events_rerun_on_own_output_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    from touchline.operators import snapshots as S
    events = FeedTables(spark, sf_dir("odd")).events()
    store.replace_keys("events", S.current_events(events), "match_id")
    first = rows_of(store.read("events", schemas.EVENTS))
    store.replace_keys("events", S.current_events(store.read("events", schemas.EVENTS)), "match_id")
    assert rows_of(store.read("events", schemas.EVENTS)) == first


def test_full_chain_appends_silver_and_rebuilds_gold(spark):
    from touchline.plans import gold as gold_jobs
    root = sf_dir("sf0.1")
    result = chain.bronze_to_gold_run(spark, root)
    assert result.columns == schemas.columns(schemas.GOLD_TEAM_MATCH_STATS)
    # The landed files hold no cohort match, so the gold team rows are those of the feed's tables.
    assert rows_of(result) == rows_of(gold_jobs.team_match_stats(spark, root))


def test_layered_silver_sees_feed_and_appended_rows(spark, tmp_path):
    root = sf_dir("sf0.01")
    base = FeedTables(spark, root)
    store = TableStore(spark, str(tmp_path))
    loading.load_event_files(base.landed_files(), store)
    silver = chain.LayeredSilver(base, store)
    assert silver.read("events").count() == base.events().count() + store.read("events").count()

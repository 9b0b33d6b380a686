import pytest

from tests.conftest import rows_of, sf_dir
from touchline.operators import event_files as EF
from touchline.operators import gold
from touchline.plans import loading, reports
from touchline.sources.tables import FeedTables


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_accepted_plus_rejected_equals_parsed(spark, sf):
    landed = FeedTables(spark, sf_dir(sf)).landed_files()
    parsed = EF.parse_event_files(EF.event_files(landed))
    out = loading.event_outputs(parsed)
    rejected = {r.destination_table: 0 for r in out.rejected_rows.collect()}
    for r in out.rejected_rows.collect():
        rejected[r.destination_table] += 1
    counters = out.counters.first()
    assert out.events.count() + rejected.get("events", 0) == counters.events_processed
    assert out.lineups.count() + rejected.get("lineups", 0) == counters.lineups_processed


def test_player_counts_never_exceed_their_team(spark):
    t = FeedTables(spark, sf_dir("sf0.01"))
    team = {(r.match_id, r.team_id, r.team_name): r for r in gold.team_match_stats(t.matches(), t.events()).collect()}
    players = gold.player_match_stats(t.matches(), t.events(), t.lineups()).collect()
    for p in players:
        row = team.get((p.match_id, p.team_id, p.team_name))
        if row is not None:
            assert p.shots <= row.shots and p.total_passes <= row.passes
            assert p.pressures <= row.pressures and p.fouls <= row.fouls


@pytest.mark.parametrize("name", ["possession_chains", "league_table", "season_player_totals",
                                  "team_rolling_form", "pass_links"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = sf_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(getattr(reports, name)(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(getattr(reports, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many

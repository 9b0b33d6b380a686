import pytest

from tests.conftest import assert_same_rows, duck, sf_dir
from touchline.operators import gold
from touchline.plans import gold as gold_jobs


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_team_match_stats_matches_sql(spark, sf):
    df = gold_jobs.team_match_stats(spark, sf_dir(sf))
    assert_same_rows(df, duck(sf), gold.TEAM_MATCH_STATS_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_player_match_stats_matches_sql(spark, sf):
    df = gold_jobs.player_match_stats(spark, sf_dir(sf))
    assert_same_rows(df, duck(sf), gold.PLAYER_MATCH_STATS_SQL)


def test_possession_shares_sum_to_100(spark):
    df = gold_jobs.team_match_stats(spark, sf_dir("sf0.01"))
    for r in df.groupBy("match_id", "match_date", "stadium_name").sum("possession_pct").collect():
        assert abs(r[3] - 100.0) <= 0.01 * 5

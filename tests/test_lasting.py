"""Lasting tables: a change is seen whole or not at all, and never twice."""

import pytest

from tests.conftest import rows_of
from touchline import schemas
from touchline.plans import gold
from touchline.plans.common import lasting_tables
from pyspark.sql import types as T

NUMBERS = T.StructType([T.StructField("n", T.LongType())])


def numbers(tables, name="a"):
    return sorted(r.n for r in tables.read(name, NUMBERS).collect())


def test_second_gold_run_replaces_the_first(spark, tmp_path):
    from tests.conftest import sf_dir
    root = sf_dir("sf0.001")
    first = rows_of(gold.team_match_stats(spark, root))
    gold.player_match_stats(spark, root)
    second = gold.team_match_stats(spark, root)
    assert rows_of(second) == first
    kept = lasting_tables(spark, root, "gold")
    assert len(kept.folders("gold_team_match_stats")) == 1 and kept.read("gold_player_match_stats", schemas.GOLD_PLAYER_MATCH_STATS).count() > 0

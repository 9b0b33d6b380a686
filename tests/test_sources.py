import json
from touchline.sources.tables import TableStore


def test_store_append_replace_and_replace_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "match_id bigint, v string")
    store.append("t", df)
    store.append("t", df)
    assert store.read("t").count() == 4
    store.replace("t", df)
    assert store.read("t").count() == 2
    store.replace_keys("k", df, "match_id")
    store.replace_keys("k", spark.createDataFrame([(2, "c")], "match_id bigint, v string"), "match_id")
    assert sorted((r.match_id, r.v) for r in store.read("k").collect()) == [(1, "a"), (2, "c")]


def test_empty_partitioned_table_reads_back_empty(spark, tmp_path):
    from touchline import schemas
    store = TableStore(spark, str(tmp_path))
    store.append("events", spark.createDataFrame([], schemas.EVENTS))
    assert store.read("events", schemas.EVENTS).count() == 0
    assert store.read("events", schemas.EVENTS).columns == schemas.columns(schemas.EVENTS)

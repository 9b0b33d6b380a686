"""Documents too large for one value are read element by element, to the same rows."""

import json

from pyspark.sql import functions as F

from tests.conftest import rows_of, sf_dir
from tests.fixtures import EVENTS_PATH
from touchline.functions import jsonvalues as J
from touchline.operators import event_files as EF
from touchline.operators import listing_files as LF
from touchline.sources.tables import FeedTables

# Made-up documents, most of them broken.
DOCUMENTS = ['[{"a": 1, "a": 2}, null, "x"]', '[1, 2]\n ', "[1, 2", "[1] 2", "[1, 2]]", '[1, "]"', "[1] [2]", "['a']", "[NaN]", "x",
             '[{"a": [1]}, 2.5, true]', '[1]}', '["a]", {"b": "]"}]']


def test_same_elements_either_way(spark):
    rows = spark.createDataFrame([(x,) for x in DOCUMENTS], "text string")
    as_text = lambda items: F.transform(items, lambda x: F.to_json(x))
    for r in rows.select("text", as_text(J.large_array(F.col("text"))).alias("large"), as_text(J.as_array(J.strict_parse(F.col("text")))).alias("small")).collect():
        assert r.large == r.small, r.text


def test_feed_files_either_way(spark, monkeypatch):
    files = FeedTables(spark, sf_dir("sf0.01")).landed_files()
    read = lambda: [rows_of(EF.event_rows(EF.parse_event_files(EF.event_files(files)))),
                    rows_of(LF.match_rows(LF.parse_match_files(files.where("path LIKE '%/matches/%'"))).drop("given"))]
    small = read()
    monkeypatch.setattr(J, "LARGE", 100)
    assert read() == small and len(small[0]) > 100


def test_a_file_beyond_the_limit_loads(spark):
    element = json.dumps({"id": "e", "index": 1, "type": {"id": 2, "name": "Pass"}, "note": "x" * (1 << 20)})
    content = F.concat(F.lit("["), F.repeat(F.lit(element + ","), 135), F.lit(element + "]"))
    files = spark.range(1).select(F.lit(EVENTS_PATH).alias("path"), content.alias("content"))
    assert EF.event_rows(EF.parse_event_files(files)).count() == 136

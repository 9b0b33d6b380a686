"""Whole-document JSON parsing on short made-up texts, and rows of the reports that read them."""

import pytest
from pyspark.sql import functions as F

from touchline.functions import jsonvalues as J
from touchline.operators import xg
from touchline.operators.ordered import positions

# Invented texts: what stands after the array decides whether the document is valid.
TEXTS = {
    "[]": True, "[1, 2]": True, " [ {\"a\": 1} ] \n": True, "{}": True, "7": True,
    "[1]}": False, "[1],\"x\":1": False, "[1],\"v\":[]": False, "[1],[2]": False, "[1] 2": False, "[1": False, "": False,
}


def test_text_after_the_document_is_an_error(spark):
    rows = spark.createDataFrame([(x,) for x in TEXTS], "text string")
    got = {r.text: r.ok for r in rows.select("text", J.strict_parse(F.col("text")).isNotNull().alias("ok")).collect()}
    assert got == TEXTS


@pytest.mark.parametrize("text,value,ok", [("7", 7, True), ('"7"', 7, True), ("7.5", None, False), ("true", None, False), ("null", None, True)])
def test_ids_are_whole_numbers(spark, text, value, ok):
    v = F.parse_json(F.lit(text))
    row = spark.range(1).select(J.as_lossless_int(v)[0].alias("value"), J.as_lossless_int(v)[1].alias("ok")).first()
    assert (row.value, row.ok) == (value, ok)


def test_shots_need_two_numbers_as_location(spark):
    # Made-up shots, of which only the first has a usable location.
    shot = '{"id":"%s","type":{"name":"Shot"},"location":%s,"shot":{"outcome":{"name":"Goal"}}}'
    places = ["[100.5, 40]", '["100", 40]', "[true, 40]", "[100, 40, 1]", "[100]", "null"]
    text = "[" + ",".join(shot % (i, x) for i, x in enumerate(places)) + "]"
    landed = spark.createDataFrame([("/data/events/a.json", text)], "path string, content string")
    assert [(r.event_id, r.x, r.y) for r in xg.shots_from_files(landed).collect()] == [("0", 100.5, 40.0)]


def test_rows_without_a_key_keep_their_positions(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, 2)], "team long, day int")
    got = sorted((r.team or 0, r.day, r._pos) for r in positions(rows, "team", [F.col("day")]).collect())
    assert got == [(0, 1, 0), (0, 2, 1), (1, 1, 0), (1, 2, 1)]

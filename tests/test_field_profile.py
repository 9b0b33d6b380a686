from datetime import date, datetime

from tests.fixtures import COMPETITIONS_PATH, EVENTS_PATH
from touchline import schemas
from touchline.operators.field_profile import field_profile, fields


def test_fields_of_made_up_files(spark):
    at = datetime(2024, 1, 1)
    later = EVENTS_PATH.replace("2024-01-01", "2024-02-30")
    files = [
        (EVENTS_PATH, b'[{"a": 1, "A ": null, "b": [{"c": true}, {"c": "x"}, 2]}, 7, null]', at),
        (EVENTS_PATH.replace("2024-01-01", "2024-03-01"), '[{"a": 9, "a": {"é.f": []}}]'.encode(), at),
        (later, b'[{"a": 1e999}]', at),
        (COMPETITIONS_PATH, b"[[], [-0]]", at),
        # None of these is a UTF-8 JSON array.
        *((EVENTS_PATH + str(i), x, at) for i, x in enumerate(
            (b"", b"{}", b"[1] x", b"[NaN]", b'["\xff"]', b"[1,]", b"3", b"\xef\xbb\xbf[1]", b"[" * 200_000))),
        ("/data/bronze/other/x.json", b"[1]", at)]
    got = {(r.kind, r.field_path): tuple(r)[2:] for r in field_profile(spark.createDataFrame(files, schemas.LANDED_FILES)).collect()}
    first, last = date(2024, 1, 1), date(2024, 3, 1)
    assert got == {
        ("events", "[]"): (5, 1, ["number", "object"], 3, first, last),
        ("events", "[].a"): (3, 0, ["number", "object"], 3, first, last),
        ("events", "[].A "): (1, 1, [], 1, first, first),
        ("events", "[].b"): (1, 0, ["array"], 1, first, first),
        ("events", "[].b[]"): (3, 0, ["number", "object"], 1, first, first),
        ("events", "[].b[].c"): (2, 0, ["boolean", "string"], 1, first, first),
        ("events", "[].a.é.f"): (1, 0, ["array"], 1, last, last),
        ("competitions", "[]"): (2, 0, ["array"], 1, first, first),
        ("competitions", "[][]"): (1, 0, ["number"], 1, first, first)}


def test_a_date_that_does_not_exist_is_unknown(spark):
    files = [(EVENTS_PATH.replace("2024-01-01", "2024-02-30"), b"[1]", datetime(2024, 1, 1))]
    row = field_profile(spark.createDataFrame(files, schemas.LANDED_FILES)).first()
    assert (row.files, row.first_date, row.last_date) == (1, None, None)


def test_empty_arrays_have_no_fields():
    assert fields(b"[]") == {} and fields(b" [ ] ") == {}

"""Column functions against plain-Python statements of the same rules, on generated inputs."""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docpulse.functions.ids import node_id_from_page, strip_version_suffix
from docpulse.functions.jsonx import is_json_object, parse_json_object
from docpulse.functions.time import utc_month
from docpulse.vocabulary import DOCUMENT_PAGE_PREFIX, FOLDER_PAGE_PREFIX

PIECES = st.sampled_from([DOCUMENT_PAGE_PREFIX, FOLDER_PAGE_PREFIX, "/x/", "&", "a=b", ";", "1.0",
                          "d1", "é", "%2F", " ", "\n", "document-details?", "", "{", "}", "\"k\":1", ","])
TEXTS = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=1, max_size=40)


def evaluate(spark, values, column_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", column_fn(F.col("v")).alias("out")).orderBy("i").collect()]


def python_page_id(page):
    if page is None:
        return None
    for prefix in (DOCUMENT_PAGE_PREFIX, FOLDER_PAGE_PREFIX):
        if page.startswith(prefix):
            rest = page[len(prefix):]
            ident = rest.split("&", 1)[0]
            return ident or None
    return None


def python_strip(node_id):
    return node_id.rsplit(";", 1)[0] if ";" in node_id else node_id


def python_is_object(text):
    try:
        return isinstance(json.loads(text), dict) and bool(re.match(r"^[ \t\n\r]*\{", text))
    except ValueError:
        return False


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_page_ids(spark, values):
    assert evaluate(spark, values, node_id_from_page) == [python_page_id(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_version_suffix(spark, values):
    assert evaluate(spark, values, strip_version_suffix) == [python_strip(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_json_objects(spark, values):
    assert evaluate(spark, values, is_json_object) == [python_is_object(v) for v in values]


def test_json_objects_that_other_parsers_disagree_on(spark):
    right = ['{"a":1,"a":2}', '{"a":{"x":1,"x":2}}', '{"a":' + "[" * 3000 + "]" * 3000 + "}", '{"a":' + "1" * 3000 + "}",
             ' \n{"a":"]"}\t', '{"a":1E5}', "{}"]
    wrong = ['{"a":1}]', '{"a":1}] x', '{"a":1},{"a":2}', '{"a":1}}', '{"a":NaN}', '{"a":01}', "{'a':1}", '{"a":1,}',
             '{"a":1}\u00a0', '{"a":"x"}/**/', "{a:1}", '{"a":.5}', "null", "[{}]", "", None]
    assert evaluate(spark, right + wrong, is_json_object) == [True] * len(right) + [False] * len(wrong)
    fields = evaluate(spark, ['{"a":1,"a":"2","b":[1,{"c":null}]}'], lambda v: parse_json_object(v, ["a", "b", "c"]))
    assert fields[0][:3] == ("2", '[1,{"c":null}]', None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000), min_size=1, max_size=40))
def test_utc_month(spark, millis):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(millis)], "i int, ms long")
    got = [r.m for r in df.select("i", utc_month(F.timestamp_millis("ms")).alias("m")).orderBy("i").collect()]
    want = [dt.datetime.fromtimestamp(m / 1000, dt.timezone.utc).strftime("%Y%m") for m in millis]
    assert got == want


def test_utc_month_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1451606400000,), (1451606399999,)], "ms long")
        got = [r.m for r in df.select(utc_month(F.timestamp_millis("ms")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["201601", "201512"]


def test_utc_text_across_a_clock_change_of_the_session_zone(spark):
    from docpulse.functions.time import utc_month, utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.sql("select timestamp_seconds(1457836200) t, timestamp_seconds(-1) old").select(
            utc_text(F.col("t")), utc_month(F.col("t")), utc_text(F.col("old"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2016-03-13T02:30:00", "201603", "1969-12-31T23:59:59")

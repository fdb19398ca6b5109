"""Jobs that change or read stored tables: erasing a user, importing export files, serving a saved model."""

import os

from docpulse.operators import recommend as rec
from docpulse.plans import logs
from docpulse.sources import sinks

EDGES = "year_month string, username string, node_id string"
ROWS = [("201501", "ann", "d1"), ("201501", "Ann", "d1"), ("201501", None, "d2"), ("201502", "ann", "d1"),
        ("201503", "bob", "d3"), (None, "ann", "d4"), (None, "bob", "d4")]


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_import_of_export_files(spark, scratch):
    """Lines made up for the test; one keeps its carriage return, one file is not an export."""
    line = "20150131\t10:00:00\te{}\tann\t2\tsite\td1\tcontent\ttext/plain"
    os.mkdir(f"{scratch}/in")

    def export(name, *lines):
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.writelines(f"{text}\n" for text in lines)

    def imported():
        rows = logs.import_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()
        return sorted((r.file_name, r.event_id, r.year_month, r.mime_type) for r in rows)

    export("repo_activity-201501 a.txt", "date_yyyymmdd\ttime", line.format(1), line.format(1), line.format(2) + "\r", "",
           line.format(3).replace("20150131", "20150201"))
    export("notes.txt", line.format(9))
    first = [("repo_activity-201501 a.txt", "e1", "201501", "text/plain")] * 2 + [
        ("repo_activity-201501 a.txt", "e2", "201501", "text/plain\r"),
        ("repo_activity-201501 a.txt", "e3", "201502", "text/plain")]
    assert imported() == first
    assert imported() == first
    export("repo_activity-201501+b%.txt", line.format(4))
    assert imported() == [*first, ("repo_activity-201501+b%.txt", "e4", "201501", "text/plain")]
    rejects = sinks.read_table(spark, f"{scratch}/out/log_rejects").collect()
    assert [(r.file_name, r.reason, r.line) for r in rejects] == [("repo_activity-201501 a.txt", "field_count", "")]


def test_serving_a_saved_model(spark, scratch):
    users = spark.createDataFrame([("ann", 0), ("bob", 1), ("late", 2)], "username string, user_code int")
    items = spark.createDataFrame([("d1", 0), ("d2", 1), ("d3", 2)], "node_id string, item_code int")
    rows = [("train", 0, 0, 10.0), ("train", 0, 1, 10.0), ("train", 0, 2, 10.0), ("train", 1, 0, 10.0),
            ("validation", 2, 0, 10.0)]
    splits = spark.createDataFrame(rows, "split string, user_code int, item_code int, rating double")
    rec.train_recommender(splits, users, items, scratch, {"rank": [2], "reg_param": [0.1], "max_iter": [2]})
    rated = spark.createDataFrame([("ann", "d1"), ("ann", "d2"), ("ann", "d3"), ("bob", "d1"), ("late", "d1")],
                                  "username string, node_id string")
    requested = spark.createDataFrame([("ann",), ("bob",), ("late",), ("Bob",), ("bob",)], "username string")
    got = {r.username: (r.status, sorted(r.nodes), r.size) for r in rec.serve(spark, scratch, rated, requested).collect()}
    assert got == {"ann": ("ok", [], 0), "bob": ("ok", ["d2", "d3"], 2), "late": ("unknown", [], 0),
                   "Bob": ("unknown", [], 0)}

import random
import re

import pytest
from pyspark.sql import functions as F

from docpulse.llm.components import connected_components
from docpulse.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from docpulse.llm.jaccard_join import jaccard_components, keep_one_of_each, links_within

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                    parent[a] = parent[b] = min(parent[a], parent[b])
                    changed = True
    return {i: (len(sets[i]), parent[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    out = {}
    for k in range(8):
        base = rng.choices(words, k=rng.choice([30, 80, 150]))
        for copy in range(7):
            edited = list(base)
            for _ in range(copy % 4):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            out[len(out)] = " ".join(edited) + (" " + passage if k % 2 else "")
    odd = [None, "", " \t\n", "one", "ONE", "a b c d", "a  b\tc\nd", "a b c d e", "é É", "x " * 5000, passage, passage]
    return out | {100 + k: t for k, t in enumerate(odd)}


def test_near_duplicates_match_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("id", F.lit("other"))
    got = {r[0]: (r[1], r[2]) for r in jaccard_components(docs.withColumn("node", F.lit(1))).collect()}
    assert got == brute_force(texts)


def test_near_duplicates_without_rows_or_ids(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert jaccard_components(none).collect() == []
    assert keep_one_of_each(spark, none, "").collect() == []
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(rows).collect()), key=str) == [(1, 1, 1), (1, 1, 1), (None, None, None)]


def test_large_groups_are_searched_in_parts(spark):
    common = list(range(100))
    rows = [(k, 7, sorted(common + [1000 + k])) for k in range(20)] + [(50, 7, list(range(2000, 2100)))]
    groups = spark.createDataFrame(rows, "id long, component long, shingles array<long>")
    found = connected_components(links_within(groups, 80, block=4)).collect()
    assert {tuple(r) for r in found} == {(k, 0) for k in range(20)}


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 101), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 0) for k in range(41)} | {(100, 100), (101, 100)}


def test_exact_duplicates_compare_bytes_when_digests_collide(spark):
    rows = [(1, "same", "x"), (5, "same", "y"), (3, "other", "x"), (7, None, "z"), (8, "", "z"), (9, "Same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    want = {1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True)}
    for digest in (F.md5, lambda text: F.lit("equal")):
        got = find_exact_duplicates(docs, digest=digest).collect()
        assert {r[0]: tuple(r)[1:4] for r in got} == want
    assert find_exact_duplicates(docs, keep=F.min).where("kept").count() == 4
    assert find_exact_duplicates(docs.limit(0)).collect() == []


def test_dropping_exact_duplicates_keeps_the_columns(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1), (2, "a", "en", None, 1), (None, "b", None, "s", 1)], DOCUMENT)
    kept = drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None}


def test_exact_duplicates_are_dropped_by_row(spark):
    long = "x" * 2_000_000
    rows = [(1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (1, "b", "en", "s", 1), (2, "a", "en", "s", 1), (None, "a", "en", "s", 1),
            (3, None, "en", "s", 1), (None, None, "en", "s", 1), (4, long, None, None, None), (5, long, None, None, None)]
    kept = drop_exact_duplicates(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[3], rows[5], rows[8]], key=str)
    assert drop_exact_duplicates(spark, spark.createDataFrame([], DOCUMENT), "").collect() == []


def test_dropping_near_duplicates_keeps_documents_without_an_id(spark):
    text = "a b c d e f g"
    rows = [(1, text, "en", "s", 1), (2, text, "en", "s", 1), (None, text, None, "s", 1), (None, None, None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)

"""Laws that hold on the real small tables for queries whose results SQL cannot state."""

import os

import pytest
import regex

from docpulse.plans import content, ratings

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
TRIM = "".join(chr(c) for c in range(0x21))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def texts_by_version(spark, root):
    return {(r.node_id, r.node_version): r.text for r in content.texts(spark, root).collect()}


def test_tokens_equal_brute_force(spark, root):
    texts = texts_by_version(spark, root)
    got = sorted((r.node_id, r.node_version, r.begin_offset, r.end_offset, r.token)
                 for r in content.tokenize(spark, root).collect())
    want = sorted((n, v, m.start(), m.end(), m.group())
                  for (n, v), t in texts.items() for m in TOKEN.finditer(t))
    assert got == want
    for n, v, b, e, tok in got[:5000]:
        assert texts[(n, v)][b:e] == tok


def test_records_slice_back(spark, root):
    texts = texts_by_version(spark, root)
    rows = content.split_records(spark, root).collect()
    want = 0
    for (n, v), t in texts.items():
        want += sum(1 for piece in t.split("\n") if piece.strip(TRIM))
    assert len(rows) == want
    for r in rows:
        t = texts[(r.node_id, r.node_version)]
        assert t[r.char_offset:r.char_offset + len(r.line)] == r.line
        assert r.line == r.line.strip(TRIM) and r.line
        prefix = t.encode("utf-8")[:r.byte_offset].decode("utf-8")
        assert t[len(prefix):].lstrip(TRIM).startswith(r.line)


def test_extract_text_statuses_are_total(spark, root):
    rows = content.extract_text(spark, root).collect()
    assert {r.status for r in rows} <= {"ok", "failed", "unsupported"}
    assert all((r.text is not None) == (r.status == "ok") for r in rows)
    assert len(rows) == content.content(spark, root).count()


def test_encode_ids_laws(spark, root):
    rows = ratings.encode_ids(spark, root).collect()
    users = {}
    items = {}
    for r in rows:
        if r.username is None:
            assert r.user_code is None
        else:
            assert users.setdefault(r.username, r.user_code) == r.user_code
        if r.node_id is None:
            assert r.item_code is None
        else:
            assert items.setdefault(r.node_id, r.item_code) == r.item_code
    assert sorted(users.values()) == list(range(len(users)))
    assert sorted(items.values()) == list(range(len(items)))
    assert len(rows) == ratings.select_ratings(spark, root).count()


def test_model_tagging_has_mention_shape(spark, data_dir):
    got = content.tag_entities_with_model(spark, os.path.join(data_dir, "sf0.001"))
    assert got.columns == ["node_id", "node_version", "entity_type", "entity", "begin_offset", "end_offset",
                           "probability", "context", "count"]
    rows = got.collect()
    assert rows and all(r.entity_type in {"person", "location", "org", "misc"} for r in rows)
    assert all(0.0 < r.probability <= 1.0 and r.end_offset - r.begin_offset == len(r.entity) for r in rows)


def test_tags_and_counts_equal_brute_force(spark, root):
    from collections import defaultdict

    from docpulse.sources import tables

    labels = {"PERSON": "person", "LOCATION": "location", "ORGANIZATION": "org", "MISC": "misc"}
    names = {r.token: labels[r.label] for r in tables.gazetteer(spark, root).collect() if r.label in labels}
    texts = texts_by_version(spark, root)
    want = sorted((n, v, names[m.group()], m.group(), m.start(), m.end())
                  for (n, v), t in texts.items() for m in TOKEN.finditer(t) if m.group() in names)
    got = sorted((r.node_id, r.node_version, r.entity_type, r.entity, r.begin_offset, r.end_offset)
                 for r in content.tag_entities(spark, root).collect())
    assert got == want
    counts = defaultdict(lambda: [0, None])
    for n, v, etype, entity, begin, _ in want:
        entry = counts[(n, v, etype, entity)]
        entry[0] += 1
        entry[1] = begin if entry[1] is None else min(entry[1], begin)
    got_counts = {(r.node_id, r.node_version, r.entity_type, r.entity): [r["count"], r.begin_offset]
                  for r in content.entity_counts(spark, root).collect()}
    assert got_counts == dict(counts)
    by_type = [(r.node_id, r.node_version, r.begin_offset) for r in content.entities_by_type(spark, root).collect()]
    assert by_type == sorted((n, v, b) for n, v, t, _, b, _ in want if t == "person")

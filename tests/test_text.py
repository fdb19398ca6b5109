"""Text extraction, records, tokens and entity tags."""

import itertools
import random
import re

import pyarrow as pa
import regex
from docpulse.operators import entities as en
from docpulse.operators import text as tx

TEXT = "Zoë met Ada Byron\n\n  Acme opened in Paris"
# Invented name list for the text above.
NAMES = [("Zoë", "PERSON"), ("Ada", "PERSON"), ("Byron", "PERSON"), ("Acme", "ORGANIZATION"),
         ("Paris", "LOCATION"), ("met", "O")]


def docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", 1, t) for i, t in enumerate(texts)],
                                 "node_id string, node_version int, text string")


def test_records_offsets(spark):
    got = [(r.byte_offset, r.char_offset, r.line) for r in tx.split_records(docs(spark, [TEXT])).collect()]
    assert got == [(0, 0, "Zoë met Ada Byron"), (20, 21, "Acme opened in Paris")]


def test_records_slice_back_with_other_delimiter(spark):
    text = "\tFirst. Second part.  \x01Third. "
    got = tx.split_records(docs(spark, [text]), delimiter=". ").collect()
    assert [r.line for r in got] == ["First", "Second part", "Third"]
    for r in got:
        assert text[r.char_offset:r.char_offset + len(r.line)] == r.line
        assert len(text.encode()[:r.byte_offset].decode()) <= r.char_offset


def test_tags_from_name_list(spark):
    gaz = spark.createDataFrame(NAMES, "token string, label string")
    got = sorted((r.begin_offset, r.entity, r.entity_type, r.end_offset, r.probability, r.context, r["count"])
                 for r in en.tag_entities(tx.tokenize(docs(spark, [TEXT])), gaz).collect())
    assert got == [(0, "Zoë", "person", 3, 1.0, "", 1), (8, "Ada", "person", 11, 1.0, "", 1),
                   (12, "Byron", "person", 17, 1.0, "", 1), (21, "Acme", "org", 25, 1.0, "", 1),
                   (36, "Paris", "location", 41, 1.0, "", 1)]


def test_tokens_match_unicode_rule(spark):
    # Invented text with decomposed letters, digits of other scripts, symbols and emoji.
    texts = ["été ٣٤ x_y 1,5 naïve 𝔘nicode 😀 ok", "", " \t"]
    got = {(r.node_id, r.begin_offset): (r.token, r.end_offset) for r in tx.tokenize(docs(spark, texts)).collect()}
    want = {}
    for i, t in enumerate(texts):
        for m in regex.finditer(r"[\p{L}\p{M}\p{Nd}]+", t):
            want[(f"d{i}", m.start())] = (m.group(), m.end())
    assert got == want
    for (node, begin), (token, end) in got.items():
        assert texts[int(node[1:])][begin:end] == token


NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"'}


def reference_reference(body: str) -> str:
    if body in NAMED:
        return NAMED[body]
    return chr(int(body[2:], 16) if body[1] in "xX" else int(body[1:]))


def reference_html_text(raw: str) -> str:
    text = re.sub(r"(?s)<!--.*?-->", "", raw)
    text = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", text)
    text = re.sub(r"(?s)<[^>]*>", "", text)
    return re.sub(r"&(amp|lt|gt|quot|#[0-9]+|#[xX][0-9a-fA-F]+);",
                  lambda m: reference_reference(m.group(1)), text)


def test_mention_lookups(spark):
    gaz = spark.createDataFrame(NAMES, "token string, label string")
    mentions = en.tag_entities(tx.tokenize(docs(spark, [TEXT, "Ada and Ada"])), gaz)
    counts = {(r.node_id, r.entity): (r["count"], r.begin_offset) for r in en.entity_counts(mentions).collect()}
    assert counts[("d1", "Ada")] == (2, 0)
    by_node = [(r.entity_type, r.begin_offset) for r in en.entities_by_node(mentions).collect()]
    assert by_node == [("location", 36), ("org", 21), ("person", 0), ("person", 8), ("person", 12)]
    people = [(r.node_id, r.begin_offset) for r in en.entities_by_type(mentions).collect()]
    assert people == [("d0", 0), ("d0", 8), ("d0", 12), ("d1", 0), ("d1", 8)]


def test_mentions_of_the_first_document_are_found_without_a_shuffle_by_key(spark):
    rows = [("b", 9, "person", 1), ("a", 2, "place", 7), ("a", 10, "person", 4), ("a", 10, "person", 2), ("a", None, "person", 3),
            (None, 11, "person", 5)]
    mentions = spark.createDataFrame(rows, "node_id string, node_version int, entity_type string, begin_offset bigint")
    found = en.entities_by_node(mentions)
    assert [tuple(r) for r in found.select("node_id", "node_version", "begin_offset").collect()] == [("a", 10, 2), ("a", 10, 4)]
    assert "hashpartitioning(node" not in found._jdf.queryExecution().executedPlan().toString()
    assert en.entities_by_node(mentions.where("node_version is null")).count() == 0
    assert en.entities_by_node(mentions.limit(0)).count() == 0


def test_tagging_with_a_callers_model(spark):
    records = tx.split_records(docs(spark, [TEXT]))

    def load():
        def tag(line):
            return [(m.group(), "person", m.start(), m.end(), 0.9) for m in re.finditer(r"[A-Z]\w+", line)]
        return tag

    got = sorted((r.begin_offset, r.entity) for r in en.tag_entities_with(records, load).collect())
    assert got == [(0, "Zoë"), (8, "Ada"), (12, "Byron"), (21, "Acme"), (36, "Paris")]


def test_read_content_folder(spark, scratch):
    import os

    from docpulse.sources.content_files import read_content_folder

    os.makedirs(f"{scratch}/a/b")
    for rel, data in {"a/x.txt": b"hello", "a/b/y.pdf": b"%PDF", "a/b/z": b"zz", "a/w.docx": b"PK"}.items():
        with open(f"{scratch}/{rel}", "wb") as fh:
            fh.write(data)
    got = {r.file_name: (r.size, r.mime_from_name) for r in read_content_folder(spark, scratch).collect()}
    assert got == {"x.txt": (5, "text/plain"), "y.pdf": (4, "application/pdf"), "z": (2, "text/plain"),
                   "w.docx": (2, "")}


def test_sequence_tagger_finds_the_best_labels():
    """The labels of a line have the highest total of all possible ones."""
    rng = random.Random(5)
    labels, words = ["LOCATION", "O", "PERSON"], ["Ada", "met", "Paris", "in"]
    values = [("word", w) for w in words] + [("before", w) for w in words] + [
        ("shape", "upper"), ("shape", "lower"), *(("label", v) for v in ["START", *labels])]
    model = {value: {label: rng.randint(-99, 99) for label in labels} for value in values}

    def total(line, path):
        score = 0
        for i, (word, label) in enumerate(zip(line, path)):
            score += model["word", word][label] + model["shape", "upper" if word[0].isupper() else "lower"][label]
            score += model["label", path[i - 1] if i else "START"][label]
            score += model["before", line[i - 1]][label] if i else 0
        return score

    tag = en.SequenceTagger(model)
    lines = [rng.choices(words, k=rng.randint(0, 5)) for _ in range(50)]
    tagged = tag([" ".join(line) for line in lines])
    for k, line in enumerate(lines):
        found = {row.begin: row.entity_type for row in tagged[tagged.line == k].itertuples()}
        begins = [sum(len(w) + 1 for w in line[:i]) for i in range(len(line))]
        got = [{"location": "LOCATION", "person": "PERSON", None: "O"}[found.get(b)] for b in begins]
        assert total(line, got) == max(total(line, path) for path in itertools.product(labels, repeat=len(line)))
    assert tag([""]).empty and tag([]).empty and tagged.probability.between(0, 1, "right").all()


def test_popular_entities(spark):
    mentions = spark.createDataFrame(
        [("d1", "person", "Ada"), ("d1", "person", "Ada"), ("d2", "person", "Ada"), ("d2", "person", "ada"),
         ("d3", "person", "Bo"), ("d9", "person", "Unread")], "node_id string, entity_type string, entity string")
    popular = spark.createDataFrame([("201501", "d1", 2), ("201501", "d2", 3), ("201501", "d3", 3), ("201502", "d3", 1)],
                                    "year_month string, node_id string, count long")
    got = sorted(tuple(r) for r in en.popular_entities(mentions, popular).select(
        "year_month", "rank", "entity", "documents", "count").collect())
    assert got == [("201501", 1, "Ada", 2, 5), ("201501", 2, "Bo", 1, 3), ("201501", 3, "ada", 1, 3),
                   ("201502", 1, "Bo", 1, 1)]


def test_entity_experts(spark):
    # Invented names and work: Ada is named twice in d1, and somebody unknown works with it too.
    mentions = spark.createDataFrame(
        [("d1", "person", "Ada"), ("d1", "person", "Ada"), ("d2", "person", "Ada"), ("d2", "location", "Ada"), ("d4", "org", "Acme")],
        "node_id string, entity_type string, entity string")
    work = spark.createDataFrame(
        [("d1", "zoe"), ("d2", "zoe"), ("d1", "bob"), ("d1", "bob"), ("d1", "bob"), ("d2", "amy"), ("d1", None), ("d3", "amy"),
         ("d1", "Amy")], "node_id string, username string")
    got = sorted(tuple(r) for r in en.entity_experts(mentions, work, k=3).collect())
    assert got == [("location", "Ada", 1, "amy", 1, 1), ("location", "Ada", 2, "zoe", 1, 1),
                   ("person", "Ada", 1, "zoe", 2, 2), ("person", "Ada", 2, "bob", 1, 3), ("person", "Ada", 3, "Amy", 1, 1)]


def test_tokens_are_passed_on_before_all_texts_are_read(monkeypatch):
    monkeypatch.setattr(tx, "TOKENS_AT_A_TIME", 3)
    batch = pa.RecordBatch.from_pydict({"node_id": list("abcde"), "node_version": [1] * 5,
                                        "text": ["one two", "three", None, "four", "five"]})
    parts = [part.to_pydict() for part in tx.token_batches(iter([batch]))]
    assert [part["node_id"] for part in parts] == [["a", "b"], ["c", "d", "e"]]
    assert [part["token"] for part in parts] == [[["one", "two"], ["three"]], [None, ["four"], ["five"]]]
    assert parts[0]["begin_offset"] == [[0, 4], [0]]

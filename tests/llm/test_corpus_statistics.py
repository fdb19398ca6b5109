"""Language model, whitening and source divergence, against plain versions on small rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docpulse.llm import language_model as lm
from docpulse.llm import source_divergence as sd
from docpulse.llm import whitening as wh
from docpulse.llm.words import SpanHasher, mix, unmix
from docpulse.session import run_dir

TEXTS = [
    (1, "The cat sat on the mat"), (2, "the cat sat on the hat\tand the cat ran"), (3, "a dog sat on the mat"),
    (4, ""), (5, None), (6, "unseen words only here"), (7, "the the the the cat cat"), (7, "the the the the cat cat"),
    (None, "a cat and a dog"), (8, "mat " * 3000),
]


def thue_morse(length: int) -> str:
    return "".join("ab"[bin(k).count("1") % 2] for k in range(length))


@pytest.mark.parametrize("length", [3, 8, 9, 1024, 4096])
def test_words_of_complementary_patterns_have_different_hashes(length):
    word = thue_morse(length).encode()
    other = word.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(word + b" " + other + b" " + word, np.uint8)
    hasher = SpanHasher()
    hasher.fit(data)
    starts = np.array([0, length + 1, 2 * length + 2])
    first, second, again = hasher.of(starts, starts + length)
    assert first == again != second


def test_unmix_undoes_mix():
    values = np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64)
    assert (unmix(mix(values)) == values).all()


def plain_tokens(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def plain_kneser_ney(texts):
    """The model by its definition, as a function of the word before (0: none) and the word."""
    pairs, words = Counter(), Counter()
    for text in texts:
        tokens = plain_tokens(text)
        words.update(tokens)
        pairs.update(zip([0, *tokens], tokens))
    before = Counter(word for _, word in pairs)
    cut_pair = dict(zip((1, 2, 3), lm.discounts([sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)])))
    cut_word = dict(zip((1, 2, 3), lm.discounts([sum(c == k for c in before.values()) for k in (1, 2, 3, 4)])))
    freed = sum(cut_word[min(c, 3)] for c in before.values()) / len(pairs)

    def chance(last, word):
        alone = freed / (len(words) + 1)
        if word in before:
            alone += (before[word] - cut_word[min(before[word], 3)]) / len(pairs)
        after = {w: c for (v, w), c in pairs.items() if v == last}
        if not after:
            return alone
        own = after[word] - cut_pair[min(after[word], 3)] if word in after else 0
        return (own + sum(cut_pair[min(c, 3)] for c in after.values()) * alone) / sum(after.values())

    return chance, words


def test_scores_equal_the_definition_of_the_model(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    learn = F.col("doc_id").isNull() | ~F.col("doc_id").isin(2, 6)
    learned = [t for i, t in TEXTS if i not in (2, 6)]
    got = lm.score_texts(docs, lm.train_pair_model(docs.where(learn), run_dir(spark, "lm"))).collect()
    chance, words = plain_kneser_ney(learned)
    assert sum(chance("the", w) for w in words) + chance("the", "new") == pytest.approx(1)
    total = sum(words.values())
    want = []
    for doc_id, text in TEXTS:
        tokens = plain_tokens(text)
        want.append((doc_id, len(tokens), sum(t in words for t in tokens), total,
                     sum(np.log10((words[t] + 0.1) / (total + 0.1 * (len(words) + 1))) for t in tokens),
                     sum(np.log10(chance(v, w)) for v, w in zip([0, *tokens], tokens))))

    def in_order(rows):
        return sorted(map(tuple, rows), key=lambda r: (r[0] or 0, r[1]))

    for row, expected in zip(in_order(got), in_order(want), strict=True):
        assert row[0] == expected[0] and row[1:] == pytest.approx(expected[1:], rel=1e-9)


def test_model_of_no_texts_and_scores_of_no_rows(spark):
    docs = spark.createDataFrame(TEXTS[:2], "doc_id long, text string")
    empty = lm.train_pair_model(docs.limit(0), run_dir(spark, "lm"))
    assert {(r.n_known, r.train_tokens) for r in lm.score_texts(docs, empty).collect()} == {(0, 0)}
    assert lm.score_texts(docs.limit(0), empty).count() == 0


def test_model_predicts_held_out_texts_better_than_word_frequencies(spark, data_dir):
    rows = lm.document_scores(spark, f"{data_dir}/sf0.001").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.9 * rows[1]


@pytest.mark.parametrize("held", [1, 500_000])
def test_divergence_equals_counting_by_hand(spark, monkeypatch, held):
    monkeypatch.setattr(sd, "TERMS_HELD", held)
    texts = ["Red red-green 1blue", "green Écru écru", "blue? red", None, "", "x" * 50_000, "red blue green " * 2000]
    langs, sources = ["en", "en", "de", None], ["a", "b", None, "É"]
    docs = [(langs[k % 4], sources[k // 3 % 4], texts[k % 7], "extra") for k in range(90)]
    docs.append(("fr", "lonely", "one two", "extra"))
    frame = spark.createDataFrame(docs, "lang string, source string, text string, value string").repartition(4)
    found = sd.source_divergence(frame, f"{run_dir(spark, 'terms')}/terms", least_documents=4, top=2)
    got = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]

    counts, within = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in docs:
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    want = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in within[lang].items() if n >= 4]
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        groups[None] = sum(groups.values(), Counter())
        chances = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
                   for s, c in groups.items()}
        for source, p in chances.items():
            if source is None:
                continue
            far = {o: sum((p[t] - q[t])**2 // (p[t] + q[t]) for t in kept)
                   for o, q in chances.items() if o not in (source, None)}
            own = {t: (p[t] - q)**2 // (p[t] + q) for t, q in chances[None].items() if groups[source][t] and p[t] > q}
            for part, values, top in (("pair", far, None), ("term", own, 2)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:top]
                want |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    assert len(got) == len(want) and set(got) == want


def test_divergence_of_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert sd.source_divergence(docs, f"{run_dir(spark, 'terms')}/terms").count() == 0


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(3)
    plain = (random.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(plain)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (5, plain[5].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    got = wh.whiten_vectors(frame).toPandas().sort_values(["vec_id", "component"], kind="stable")
    steps = np.floor(plain.astype(float) * 256).astype(int)
    n, sums = len(steps), steps.sum(0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = (steps - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * 301
    found = got.drop_duplicates(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert set(got.n) == {300} and got.identity_error.max() < 1e-9
    assert got.drop_duplicates("vec_id").deviation.tolist() == ((n * steps - sums) ** 2).sum(1).tolist()
    assert got.explained.iloc[:4].tolist() == pytest.approx((values[:-5:-1] / values.sum()).tolist())


def test_equal_variances_vectors_of_two_lengths_and_one_vector(spark):
    # The four points have the same variance along both axes, so a single run of the iteration finds one only.
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, -1.0]), (5, [1.0, 2.0, 3.0]), (6, [3e38, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = wh.whiten_vectors(frame).toPandas()
    assert got.groupby("vec_id").size().to_dict() == {1: 2, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1}
    assert got.identity_error.max() < 1e-9
    assert got[got.vec_id == 6].deviation.isna().all()
    assert wh.whiten_vectors(frame.where("vec_id = 1")).count() == 0
    assert wh.whiten_vectors(frame.limit(0)).count() == 0

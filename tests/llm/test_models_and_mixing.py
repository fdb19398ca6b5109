import os
import random

import numpy as np
from pyspark.sql import functions as F

from docpulse.llm.nearest_vectors import nearest_vectors
from docpulse.llm.source_mixing import mix_sources, repeat_by_mix
from docpulse.llm.toxicity import drop_toxic, fit_toxicity, held_out, score_toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    # Made-up words: some stems are toxic in any form, the others are not.
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for k in range(1500):
        words, toxic = rng.choices(plain, k=rng.randint(5, 120)), int(k % 5 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zurk", "Vonz", "mimpo"]) + rng.choice(["", "en", "s", "ling"]))
        rows.append((k, " ".join(words) + ".", rng.choice(["en", "de", None]), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    known = docs.select("doc_id", F.col("toxic").alias("truth"))
    result = score_toxicity(docs.withColumn("score", F.lit("x")), network).join(known, "doc_id").where(held_out(F.col("doc_id"))).toPandas()
    assert ((result.score >= 0.5) == (result.truth == 1)).mean() > 0.95
    assert (result.toxic == (result.truth == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, " .", "xx"), (None, "vonzen zurk " * 40000, "en")],
                                "doc_id long, text string, lang string")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, network).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[None]
    assert score_toxicity(odd.limit(0), network).collect() == []


def test_toxic_documents_are_dropped_by_row(spark, scratch):
    # Made-up words; "zurk" is the toxic one.
    rows = [(k, f"w{k % 50} w{k % 7} w{k % 11} " + "zurk zurk" * (k % 2), "en", "s", 1) for k in range(600)]
    labels = spark.createDataFrame([(k, 0, k % 2) for k in range(600)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    odd = [(1000, "w1 w2 w3", "en", "s", 1), (1000, "w1 zurk zurk", "en", "s", 1), (None, "w4 zurk zurk", None, "s", 1),
           (None, "w4 w5", None, None, None), (None, None, None, None, None)]
    kept = drop_toxic(spark, spark.createDataFrame(rows + odd, DOCUMENT), scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[::2], odd[0], *odd[3:]], key=str)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    network = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, network).first().score <= 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    vectors = (centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 32)) * 0.7).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2020, [0.0] * 32, 0), (2040, [float("nan")] * 32, 0), (2060, [None] * 32, 0),
           (2080, [float("inf")] * 32, 0), (2100, [1.0], 0), (None, [1.0] * 32, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    exact, hits = vectors.astype(float), 0
    assert set(found.query_id) == set(range(0, 900, 20))
    for query, own in found.groupby("query_id"):
        own, scores = own.sort_values("rank"), (exact * exact[query]).sum(1)
        best = [k for k in np.lexsort([np.arange(900), -scores]) if k != query][:10]
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id], rtol=1e-12)
    assert hits >= 0.98 * len(found)
    shorter = spark.createDataFrame([(k, v[:8].tolist(), 0) for k, v in enumerate(vectors[:60], 5001)], table.schema)
    mixed = nearest_vectors(table.union(shorter), F.col("vec_id") % 20 == 0, 10).toPandas()
    assert mixed[mixed.query_id < 5000].sort_values(["query_id", "rank"]).vec_id.tolist() == found.sort_values(["query_id", "rank"]).vec_id.tolist()
    own = vectors[:60, :8].astype(float)
    for query in (5020, 5040, 5060):
        best = [k + 5001 for k in np.lexsort([np.arange(60), -(own * own[query - 5001]).sum(1)]) if k + 5001 != query][:10]
        assert len(set(best) & set(mixed[mixed.query_id == query].vec_id)) >= 9
    few = nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0, 10).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    sizes = {"a": 300, "b": 300, "c": 900, None: 60}
    rows = [(k, "w " * rng.randint(0, 40), "en", source, k) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("size", F.lit(0))
    mixed = mix_sources(docs, weights=(5, 2, 1)).withColumn("source", F.col("source_size")).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all() and len(mixed) == len(rows)
    groups = mixed.groupby("source_size")
    target, total = groups.target.first(), groups["size"].sum().sum()
    assert abs(target.sum() - 1.5 * total) < 1e-6 * total
    assert (abs(groups.taken.sum() - target) <= 3).all()
    assert mix_sources(docs.limit(0)).collect() == []
    again = repeat_by_mix(spark, docs.drop("size"), "").selectExpr("sum(size(split(trim(text), ' ')) * int(text <> ''))").first()[0]
    assert again == mixed.taken.sum()


def test_sources_with_a_very_long_document_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = []
    for source in range(30):
        sizes = [1] * 20 + [rng.randint(1, 40) for _ in range(100)]
        sizes.append(sum(sizes) * 3 // 7)
        rows += [(1000 * source + k, "w " * n, "en", str(source), k) for k, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    for copies in (1, 2):
        again = docs if copies == 1 else docs.union(docs)
        mixed = mix_sources(again, weights=(1,), share=0.25).withColumn("source", F.expr("doc_id div 1000")).toPandas()
        assert len(mixed) == copies * len(rows)
        assert (mixed.groupby("doc_id").taken.nunique() == 1).all()
        groups = mixed.groupby("source")
        assert (abs(groups.taken.sum() - groups.target.first()) <= copies).all()


def test_pipeline_runs_on_a_small_table(spark, data_dir):
    import corpus_pipeline
    from docpulse.llm.tables import read

    root = os.path.join(data_dir, "odd")
    result = corpus_pipeline.run(spark, root)
    assert 0 < result.select("doc_id").distinct().count() < read(spark, root, "documents").count()

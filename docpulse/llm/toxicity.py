"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word is the sum of the embeddings of its hash and of the hashes of its beginnings, so an
inflected form is close to its stem.  Filters over one, two and three neighbouring words are
followed by their maximum over the whole text and a logistic output.  The network is trained
in numpy on a bounded sample of labelled documents; scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.llm.words import IS_BLANK, SpanHasher, chunks, find_words

BUCKET_BITS = 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIX_BYTES = (4, 5, 6)
# Labelled documents used at most: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 4000
STEPS = 600
BATCH = 32
LEARNING_RATE = 0.02
# Every fifth document of the sample sets the thresholds and teaches the network nothing.
CALIBRATION = 5
LEAST_CALIBRATION = 5

SEPARATORS = IS_BLANK.copy()
SEPARATORS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
NO_WORD = 1 << BUCKET_BITS


def word_buckets(texts: list[bytes | None], hasher: SpanHasher) -> list[np.ndarray]:
    """For each text, the buckets of every word: of the word itself and of its beginnings.

    Rows without a word follow each text, so that filters don't reach into the next one.
    """
    words = find_words(texts, hasher, lower=True, separators=SEPARATORS)
    spans = [words.hashes(), *[words.prefix_hashes(n) for n in PREFIX_BYTES]]
    # Each kind takes other bits of the hash, so a short word and its beginnings differ.
    buckets = np.stack([(h >> np.uint64(k * BUCKET_BITS)) & np.uint64(NO_WORD - 1) for k, h in enumerate(spans)], 1)
    gap = np.full((max(WIDTHS), len(spans)), NO_WORD, np.uint16)
    return [np.concatenate([buckets[a:b].astype(np.uint16), gap])
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]


@dataclass
class Network:
    """The weights; ``thresholds`` has the score from which a language's documents are toxic."""

    weights: dict[str, np.ndarray]
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def new(cls, share: float) -> Network:
        random = np.random.default_rng(7)
        weights = {"words": random.normal(0, 0.1, (NO_WORD + 1, DIMENSIONS)).astype(np.float32)}
        weights["words"][NO_WORD] = 0
        for width in WIDTHS:
            weights[f"filter{width}"] = random.normal(
                0, (width * DIMENSIONS) ** -0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32)
        weights["out"] = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        weights["bias"] = np.array([np.log(share / (1 - share))], np.float32)
        return cls(weights)

    def responses(self, buckets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and what the filters of each width say at each word."""
        table = self.weights["words"]
        vectors = table[buckets[:, 0]]
        for k in range(1, buckets.shape[1]):
            vectors = vectors + table[buckets[:, k]]
        found = []
        for width in WIDTHS:
            filters, last = self.weights[f"filter{width}"], len(vectors) - width + 1
            found.append(sum(vectors[k:last + k] @ filters[k] for k in range(width)))
        return vectors, found

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """The probability of each document, given its word buckets, to be toxic."""
        starts = np.cumsum([0, *map(len, documents[:-1])])
        _, found = self.responses(np.concatenate(documents))
        pooled = np.maximum(np.concatenate([np.maximum.reduceat(f, starts) for f in found], 1), 0)
        return 1 / (1 + np.exp(-(pooled @ self.weights["out"] + self.weights["bias"][0]).astype(np.float64)))

    def gradients(self, documents: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss; those of ``words`` only for the words that a maximum picked."""
        ends = np.cumsum([*map(len, documents)])
        buckets = np.concatenate(documents)
        vectors, found = self.responses(buckets)
        best = [np.array([f[b - len(d):b].argmax(0) + b - len(d) for b, d in zip(ends, documents)]) for f in found]
        column = np.arange(FILTERS)
        pooled = np.maximum(np.concatenate([f[at, column] for f, at in zip(found, best)], 1), 0)
        out = self.weights["out"]
        error = (1 / (1 + np.exp(-(pooled @ out + self.weights["bias"][0]))) - labels) / len(labels)
        gradients = {"out": error @ pooled, "bias": error.sum(keepdims=True), "words": np.zeros_like(self.weights["words"])}
        back = (error[:, None] * out) * (pooled > 0)
        for n, (width, at) in enumerate(zip(WIDTHS, best)):
            filters, own = self.weights[f"filter{width}"], back[:, n * FILTERS:(n + 1) * FILTERS]
            gradient = np.empty_like(filters)
            for k in range(width):
                gradient[k] = np.einsum("df,dfe->ef", own, vectors[at + k])
                to_word = own[:, :, None] * filters[k].T
                for kind in range(buckets.shape[1]):
                    np.add.at(gradients["words"], buckets[at + k, kind], to_word)
            gradients[f"filter{width}"] = gradient
        gradients["words"][NO_WORD] = 0
        return gradients


def train(documents: list[np.ndarray], labels: np.ndarray, languages: list[str | None]) -> Network:
    """A network for documents given as word buckets, with a threshold for each language.

    With labels of one kind only, or none, every score is about the share of toxic labels.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    network = Network.new(share)
    if len(set(labels.tolist())) < 2:
        network.weights["out"][:] = 0
        return network
    place = np.arange(len(labels))
    # Too few labels leave none to spare for the thresholds.
    apart = place % CALIBRATION == 0 if len(labels) >= 50 * CALIBRATION else place < 0
    random, learned = np.random.default_rng(11), place[~apart]
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in network.weights.items()}
    order = np.zeros(0, np.int64)
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, random.permutation(learned)])
        batch, order = order[:BATCH], order[BATCH:]
        gradients = network.gradients([documents[k] for k in batch], labels[batch])
        for name, gradient in gradients.items():
            mean, square = moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            rate = LEARNING_RATE * (1 - step / (STEPS + 1))
            network.weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    if apart.any():
        scores = np.concatenate([network.scores([documents[k]]) for k in place[apart]])
        truth, spoken = labels[apart], np.array([languages[k] for k in place[apart]], object)
        for language in set(spoken.tolist()):
            own = spoken == language
            if min(truth[own].sum(), (1 - truth[own]).sum()) >= LEAST_CALIBRATION:
                network.thresholds[language] = best_threshold(scores[own], truth[own])
    return network


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the fewest wrong decisions; of equal ones the nearest to one half."""
    values = np.unique(np.concatenate([[0.0, 0.5, 1.0], scores]))
    tried = np.unique(np.append((values[1:] + values[:-1]) / 2, 0.5))
    wrong = ((scores[None] >= tried[:, None]) != labels[None]).sum(1)
    return float(tried[np.lexsort([np.abs(tried - 0.5), wrong])[0]])


def held_out(id_col: Column) -> Column:
    """Every fifth document by its id's checksum; nothing is learned from these."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> Network:
    """Train on the texts of ``docs (doc_id, text, lang)`` and ``labels (doc_id, toxic)``.

    At most ``limit`` labelled documents are used, none of those held out.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)

    def to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in chunks(texts):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "toxic": batch.column("toxic").slice(a, b - a),
                    "lang": batch.column("lang").slice(a, b - a),
                    "buckets": [x.tobytes() for x in word_buckets(texts[a:b], hasher)]})

    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").mapInArrow(
        to_buckets, "doc_id long, toxic int, lang string, buckets binary").toArrow().sort_by("doc_id")
    documents = [np.frombuffer(x, np.uint16).reshape(-1, 1 + len(PREFIX_BYTES)) for x in rows["buckets"].to_pylist()]
    return train(documents, rows["toxic"].to_numpy().astype(np.float32), rows["lang"].to_pylist())


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """``(<id_col>, score, toxic)`` for each row of ``docs``, from its whole text.

    ``toxic`` compares the score with the threshold of the document's language, one half where
    the network has none.  The score itself depends on the text alone.  Null, empty and
    wordless texts get the score of a text without any signal.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            texts, languages = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()
            for a, b in chunks(texts):
                scores = network.scores(word_buckets(texts[a:b], hasher))
                limits = [network.thresholds.get(x, 0.5) for x in languages[a:b]]
                yield pa.RecordBatch.from_pydict({
                    id_col: batch.column(0).slice(a, b - a), "score": scores, "toxic": scores >= limits})

    rows = docs.select(docs[id_col], docs[text_col], docs[lang_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double, toxic boolean")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read(spark, root, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic by the threshold of their language.

    Each row is judged by its own text, also where ids repeat or are null.
    """
    network = fit_toxicity(docs, read(spark, root, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang")
    return score_toxicity(rows, network, id_col="row").where("not toxic").select("row.*")

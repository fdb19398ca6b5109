"""Entity mentions: tagging tokens from a name list or a caller's model, and lookups."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.operators.interest import join_in_parts
from docpulse.operators.text import tokens_of
from docpulse.session import broadcast_if_small, materialize, row_count_at_most
from docpulse.vocabulary import ENTITY_LABELS

# Tasks run this module's code in Python workers; pickling it by value ships it with the
# tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MENTION_COLUMNS = [
    "node_id", "node_version", "entity_type", "entity", "begin_offset", "end_offset",
    "probability", "context", "count",
]

MENTION_SCHEMA = (
    "node_id string, node_version int, entity_type string, entity string, begin_offset bigint, "
    "end_offset bigint, probability double, context string, count bigint"
)

# Largest name list that is broadcast to every task; a longer list is shuffle-joined.
GAZETTEER_BROADCAST_ROWS = 1_000_000

# Most weights of a sequence model, which every task holds in memory.
MODEL_ROWS = 1_000_000


def entity_names(gazetteer: DataFrame) -> DataFrame:
    """``(token, entity_type)`` for the gazetteer tokens that name an entity."""
    labels = F.create_map(*[F.lit(x) for kv in ENTITY_LABELS.items() for x in kv])
    return gazetteer.select(
        "token", F.try_element_at(labels, F.col("label")).alias("entity_type")
    ).where(F.col("entity_type").isNotNull())


def tag_entities(tokens: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One mention per token whose exact value is a gazetteer name.

    Names are not merged across tokens.  Probability is 1.0, context '' and count 1.
    The name list is broadcast only after its size is checked.
    """
    names = broadcast_if_small(entity_names(gazetteer), GAZETTEER_BROADCAST_ROWS)
    return tokens.join(names, "token").select(
        "node_id",
        "node_version",
        "entity_type",
        F.col("token").alias("entity"),
        "begin_offset",
        "end_offset",
        F.lit(1.0).alias("probability"),
        F.lit("").alias("context"),
        F.lit(1).cast("bigint").alias("count"),
    )


def tag_entities_with(records: DataFrame,
                      load_tagger: Callable[[], Callable[[str], list[tuple]]]) -> DataFrame:
    """Tag entities with a caller's pretrained sequence model instead of a name list.

    ``records`` holds ``(node_id, node_version, char_offset, line)``.  ``load_tagger`` is
    called once per task and returns a function from a line to ``(entity, entity_type,
    begin, end, probability)`` tuples with offsets inside the line.  The output has the
    same columns as :func:`tag_entities`, with offsets in the whole text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = load_tagger()
        for batch in batches:
            rows = []
            for node_id, version, base, line in batch[
                ["node_id", "node_version", "char_offset", "line"]
            ].itertuples(index=False):
                for entity, etype, begin, end, prob in tagger(line):
                    rows.append((node_id, version, etype, entity, base + begin, base + end,
                                 float(prob), "", 1))
            yield pd.DataFrame(rows, columns=MENTION_COLUMNS)

    return records.mapInPandas(run, MENTION_SCHEMA)


def entities_by_type(mentions: DataFrame, entity_type: str = "person") -> DataFrame:
    """Mentions of one entity type, ordered by document, version and position."""
    return mentions.where(F.col("entity_type") == entity_type).orderBy(
        "node_id", "node_version", "begin_offset"
    )


def first_tagged_version(mentions: DataFrame) -> DataFrame:
    """``(node_id, node_version)``: the smallest tagged document and its newest tagged version, from one pass."""
    version = mentions.schema["node_version"].dataType
    # A version that is null comes after all others of its document.
    newest_first = F.struct("node_id", F.col("node_version").isNull(), (-F.col("node_version").cast("bigint")).alias("before"))
    return mentions.where(F.col("node_id").isNotNull()).agg(F.min(newest_first).alias("first")).where(
        "first is not null").select("first.node_id", (-F.col("first.before")).cast(version).alias("node_version"))


def entities_by_node(mentions: DataFrame, node_id: str | None = None,
                     node_version: int | None = None) -> DataFrame:
    """Mentions of one document version, ordered by type and position.

    Without arguments the version is the one chosen by :func:`first_tagged_version`.
    """
    if node_id is None:
        # The version is one row, so the mentions need not be shuffled to find its own.
        picked = mentions.join(F.broadcast(first_tagged_version(mentions)), ["node_id", "node_version"], "left_semi")
    else:
        picked = mentions.where(F.col("node_id") == node_id)
        if node_version is not None:
            picked = picked.where(F.col("node_version") == node_version)
    return picked.orderBy("entity_type", "begin_offset")


def entity_counts(mentions: DataFrame) -> DataFrame:
    """How often each entity is named in each document version, with its first offset."""
    return mentions.groupBy("node_id", "node_version", "entity_type", "entity").agg(
        F.count(F.lit(1)).alias("count"), F.min("begin_offset").alias("begin_offset")
    )


def popular_entities(mentions: DataFrame, popular_content: DataFrame) -> DataFrame:
    """Entities ranked within each month and type by the engagement with the documents that name them.

    A document adds its count once per entity, however often it names it.  A ranked group holds at most one
    row per listed name, so its size is bounded by the name list.
    """
    named = mentions.select("node_id", "entity_type", "entity").distinct()
    totals = named.join(popular_content, "node_id").groupBy("year_month", "entity_type", "entity").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("count").alias("count"))
    order = Window.partitionBy("year_month", "entity_type").orderBy(F.col("count").desc(), "entity")
    return totals.withColumn("rank", F.row_number().over(order))


def entity_experts(mentions: DataFrame, engagement: DataFrame, k: int = 10) -> DataFrame:
    """For each entity, the ``k`` users who work with the most documents that name it.

    ``documents`` counts a user's documents that name the entity, however often, ``count`` the rows of
    ``engagement`` for them, repeated ones too.  Ties go to the larger ``count``, then the smaller name.
    Rows without a user are left out.
    """
    # Both sides are read more than once; tagging texts again would cost more than storing the names.
    named = materialize(mentions.select("node_id", "entity_type", "entity").distinct())
    work = materialize(engagement.where(F.col("username").isNotNull()).groupBy("node_id", "username").count())
    totals = join_in_parts(named, work, ["node_id"]).groupBy("entity_type", "entity", "username").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("count").alias("count"))
    order = Window.partitionBy("entity_type", "entity").orderBy(F.desc("documents"), F.desc("count"), "username")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "entity_type", "entity", "rank", "username", "documents", "count")


def load_weights(weights: DataFrame) -> dict[tuple[str, str], dict[str, int]]:
    """A sequence model's ``(feature, value, label, weight)`` rows as label weights per feature value."""
    if not row_count_at_most(weights, MODEL_ROWS):
        raise ValueError(f"the model has more than {MODEL_ROWS} weights")
    model: dict[tuple[str, str], dict[str, int]] = {}
    for row in weights.collect():
        by_label = model.setdefault((row.feature, row.value), {})
        by_label[row.label] = by_label.get(row.label, 0) + row.weight
    return model


class SequenceTagger:
    """Labels the words of many lines at once with a model from :func:`load_weights`.

    A label scores the weights of its word, the word before, the case of its first letter and the label
    before.  The labels of a line are those with the highest total; ties go to the label that sorts first.
    The probability of a mention compares its label with the others at its place, between the same neighbours,
    with 100 points as one unit of log-odds.
    """

    def __init__(self, model: dict[tuple[str, str], dict[str, int]]) -> None:
        self.model = model
        self.labels = sorted({label for by_label in model.values() for label in by_label})
        self.types = np.array([ENTITY_LABELS.get(label) for label in self.labels], object)
        self.start = self.scores("label", ["START"])[0]
        self.after = self.scores("label", self.labels)

    def scores(self, feature: str, values: Iterable[str]) -> np.ndarray:
        """The weights of each value of a feature, a column for each label."""
        found = [self.model.get((feature, value), {}) for value in values]
        return np.array([[f.get(label, 0) for label in self.labels] for f in found], np.int64).reshape(-1, len(self.labels))

    def __call__(self, lines: Iterable[str]) -> pd.DataFrame:
        """``(line, entity, entity_type, begin, end, probability)``; ``line`` is the place of the line."""
        cut = [tokens_of(line) for line in lines]
        sizes = np.array([len(words) for words, _, _ in cut], np.int64)
        words, begins, ends = (np.array([*itertools.chain.from_iterable(c[k] for c in cut)], kind)
                               for k, kind in enumerate((object, np.int64, np.int64)))
        labels = self._labels(words, sizes) if len(words) and self.labels else (np.zeros(0, np.int64), np.zeros(0))
        named = np.flatnonzero(pd.notna(self.types[labels[0]]))
        return pd.DataFrame({
            "line": np.repeat(np.arange(len(sizes)), sizes)[named], "entity": words[named],
            "entity_type": self.types[labels[0][named]], "begin": begins[named], "end": ends[named],
            "probability": labels[1][named]})

    def _labels(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label of each word and its probability."""
        codes, distinct = pd.factorize(words)
        shapes = self.scores("shape", ["upper" if word[0].isupper() else "lower" for word in distinct])
        local = (self.scores("word", distinct) + shapes)[codes]
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        inner = np.ones(len(words), bool)
        inner[first] = False
        inner = np.flatnonzero(inner)
        local[inner] += self.scores("before", distinct)[codes[inner - 1]]
        # All lines go on by one word together; the longest come first, so that the others drop out at the end.
        sizes = sizes[sizes > 0]
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        best, back = self.start + local[first], np.zeros(local.shape, np.int64)
        path = np.zeros(len(words), np.int64)
        for step in range(1, sizes[0]):
            ended = slice(going[step], going[step - 1])
            path[first[ended] + step - 1] = best[ended].argmax(1)
            total = best[:going[step], :, None] + self.after
            at = first[:going[step]] + step
            back[at] = total.argmax(1)
            best = total.max(1) + local[at]
        path[first[:len(best)] + sizes[0] - 1] = best.argmax(1)
        for step in range(sizes[0] - 1, 0, -1):
            at = first[:going[step]] + step
            path[at - 1] = back[at, path[at]]
        before = np.broadcast_to(self.start, local.shape).copy()
        before[inner] = self.after[path[inner - 1]]
        here = before + local
        here[inner - 1] += self.after[:, path[inner]].T
        own = np.take_along_axis(here, path[:, None], 1)
        return path, 1 / np.exp((here - own) / 100).sum(1)


def tag_entities_by_weights(records: DataFrame, model: dict[tuple[str, str], dict[str, int]]) -> DataFrame:
    """:func:`tag_entities_with` for a :class:`SequenceTagger`, which takes a batch of lines at once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = SequenceTagger(model)
        for batch in batches:
            found = tagger(batch["line"])
            about = batch.iloc[found["line"]].reset_index(drop=True)
            yield pd.DataFrame({
                "node_id": about["node_id"], "node_version": about["node_version"], "entity_type": found["entity_type"],
                "entity": found["entity"], "begin_offset": about["char_offset"] + found["begin"],
                "end_offset": about["char_offset"] + found["end"], "probability": found["probability"],
                "context": "", "count": 1})

    return records.select("node_id", "node_version", "char_offset", "line").mapInPandas(run, MENTION_SCHEMA)

"""Log probabilities of texts under a Kneser-Ney model of word pairs.

The model is interpolated modified Kneser-Ney smoothing: a pair counts less a discount for
its count, and what the discounts free goes to the chance of the second word alone, which
depends on how many different words stand before it.

Spark counts words and pairs over the training texts.  The model is a folder of sorted hash
arrays: ``words`` has the hashes of the words, with their counts in the same order, and
``pairs`` those of the pairs.  Each is cut into files by the first bits of the hash.  Tasks map
the files into memory, so a task holds only the pages that it looks at.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.llm.words import SpanHasher, chunks, find_words, mix, unmix
from docpulse.session import run_dir

# Stand for the place before the first word of a text and the one after its last.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
# Tokens that a task gathers before it passes their counts on, and entries of a file, about.
TOKENS_HELD = FILE_ENTRIES = 1 << 23
# Types of the arrays of both tables.  ``before`` is the number of different words before a word;
# ``once``, ``twice`` and ``more`` are those after it, by how often the pair occurs.
COLUMNS = {"hash": "<u8", "count": "<u8", "before": "<u4", "once": "<u4", "twice": "<u4", "more": "<u4"}
# What can be counted of a word: BEFORE, or 1 to 5 for pairs that occur so often (5: or more often).
KINDS, BEFORE = 8, 0
SMALL_CORPUS_DISCOUNTS = [0.5, 1.0, 1.5]


def store(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to a folder that all executors share; a repeated task puts the same in their place."""
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base)
    for column, array in arrays.items():
        part = f"{base}/{uuid.uuid4().hex}.part"
        with files.open_output_stream(part, compression=None) as file:
            file.write(np.ascontiguousarray(array, COLUMNS[column]))
        files.move(part, f"{base}/{shard:08x}.{column}")


def mapped(files: FileSystem, path: str, column: str) -> np.ndarray:
    """An array mapped into memory; one that no local path leads to is copied for this task first."""
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, COLUMNS[column], "r")
    with files.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        return np.memmap(copy, COLUMNS[column], "r")


class HashTable:
    """The arrays of a table, looked up by hash."""

    def __init__(self, folder: str, columns: tuple[str, ...] = ()) -> None:
        files, base = FileSystem.from_uri(folder)
        found = files.get_file_info(FileSelector(base, allow_not_found=True))
        shards = sorted(f.path.removesuffix(".hash") for f in found if f.path.endswith(".hash"))
        self.hashes = [mapped(files, f"{s}.hash", "hash") for s in shards]
        self.values = {c: [mapped(files, f"{s}.{c}", c) for s in shards] for c in columns}
        self.last = np.array([h[-1] for h in self.hashes], np.uint64)
        self.offsets = np.cumsum([0, *map(len, self.hashes)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The place of each hash in the table, or -1, and its values, or 0."""
        place = np.full(len(hashes), -1)
        values = {c: np.zeros(len(hashes), COLUMNS[c]) for c in self.values}
        # In sorted order, neighbours look at the same pages.
        order = np.argsort(hashes)
        wanted = hashes[order]
        cuts = [0, *np.searchsorted(wanted, self.last, "right")]
        for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            if begin < end:
                at = np.searchsorted(self.hashes[k], wanted[begin:end])
                known = self.hashes[k][at] == wanted[begin:end]
                at, to = at[known], order[begin:end][known]
                place[to] = self.offsets[k] + at
                for column, arrays in self.values.items():
                    values[column][to] = arrays[k][at]
        return place, values


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs or the sum of its counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = slice(None) if counts is None else np.argsort(keys)
    keys = np.sort(keys) if counts is None else keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts[order], first)


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys, as gaps, and their counts in few bytes."""
    both = np.stack([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)])
    # The high bytes of all numbers stand together; nearly all are zero.
    return zstandard.compress(both.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    flat = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    gaps, counts = np.ascontiguousarray(flat.T).view(np.uint64).reshape(2, -1)
    return np.cumsum(gaps, dtype=np.uint64), counts.astype(np.int64)


def packed_rows(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A row ``(shard, packed)`` for each run of equal ``shards``."""
    cuts = np.flatnonzero(np.diff(shards)) + 1 if len(keys) else []
    runs = list(zip([0, *cuts], [*cuts, len(keys)])) if len(keys) else []
    return pa.table({"shard": pa.array([int(shards[a]) for a, _ in runs], pa.int64()),
                     "packed": pa.array([pack(keys[a:b], counts[a:b]) for a, b in runs], pa.binary())})


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of all rows of a shard."""
    parts = [unpack(x.as_py()) for x in rows["packed"]]
    return tally(*map(np.concatenate, zip(*parts)))


def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """What is known about some texts, the hashes of all their tokens, and where each text begins.

    The columns are that and the text.  A text is START, its words in lower case, and END.
    """
    hasher = SpanHasher()
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for begin, end in chunks(texts):
            words = find_words(texts[begin:end], hasher, lower=True)
            sizes = np.diff(words.first) + 2
            ends = np.cumsum(sizes)
            tokens, is_word = np.empty(ends[-1], np.uint64), np.ones(ends[-1], bool)
            is_word[ends - sizes] = is_word[ends - 1] = False
            tokens[ends - sizes], tokens[ends - 1], tokens[is_word] = START, END, words.hashes()
            yield batch.column(0).slice(begin, end - begin), tokens, ends - sizes


def counted(arrays: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tallies of many arrays, some millions of entries at a time."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= TOKENS_HELD:
            yield tally(np.concatenate(held))
            held, size = [], 0
    if size:
        yield tally(np.concatenate(held))


def pair_hashes(places: np.ndarray) -> np.ndarray:
    """For each token but the first, the hash of it and the one before, from their places among the words."""
    return mix(places[:-1].astype(np.uint64) << np.uint64(32) | places[1:].astype(np.uint64))


@dataclass
class PairModel:
    """A model in ``folder``, and the few numbers that hold for all of its words and pairs."""

    folder: str
    tokens: int
    words: int
    pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    freed: float

    def log_chances(self, hashes: np.ndarray, tables: tuple[HashTable, HashTable]) -> tuple[np.ndarray, np.ndarray]:
        """For each token but the first, the log10 of its chance after the one before it; and all counts."""
        words, pairs = tables
        places, about = words.find(hashes)
        known = (places[:-1] >= 0) & (places[1:] >= 0)
        together = np.zeros(len(known), np.int64)
        if known.any():
            together[known] = pairs.find(pair_hashes(places)[known])[1]["count"]
        discounts = np.array([0, *self.word_discounts])
        before = about["before"][1:].astype(np.int64)
        alone = (before - discounts[np.minimum(before, 3)]) / max(self.pairs, 1) + self.freed / (self.words + 1)
        discounts = np.array([0, *self.pair_discounts])
        left = {c: about[c][:-1].astype(np.float64) for c in ("count", "once", "twice", "more")}
        free = discounts[1] * left["once"] + discounts[2] * left["twice"] + discounts[3] * left["more"]
        seen = np.maximum(left["count"], 1)
        chance = (together - discounts[np.minimum(together, 3)]) / seen + np.where(left["count"] > 0, free / seen, 1) * alone
        # Nothing is left to chance where the next text begins.
        chance[hashes[1:] == START] = 1
        return np.log10(chance), about["count"]


def discounts(n: list[int]) -> list[float]:
    """Discounts for counts of 1, 2 and more, from how many things were counted 1 to 4 times."""
    if min(n) == 0:
        return SMALL_CORPUS_DISCOUNTS
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3)]


def train_pair_model(docs: DataFrame, folder: str, text_col: str = "text") -> PairModel:
    """Count ``docs`` and write their model to ``folder``, which every executor must reach.

    A null text is an empty one.  Rows that repeat count each.  There can be 2^32 different words.
    """
    texts = docs.select(F.lit(0).alias("about"), text_col)

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in counted(tokens for _, tokens, _ in tokens_of(batches)):
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": counts})

    texts.mapInArrow(word_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).write.parquet(
        f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    start = F.col("hash") == int(START.view(np.int64))
    n_words, n_tokens = counts.agg(F.count_if(~start), F.coalesce(F.sum(F.when(~start, F.col("n"))), F.lit(0))).first()
    model = PairModel(folder, n_tokens, n_words, 0, SMALL_CORPUS_DISCOUNTS, SMALL_CORPUS_DISCOUNTS, 1.0)
    if not n_tokens:
        return model

    def write_words(rows: pa.Table) -> pa.Table:
        hashes, n = tally(rows["hash"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        shard = rows["shard"][0].as_py()
        store(f"{folder}/words", shard, {"hash": hashes, "count": n})
        return pa.table({"shard": [shard], "size": [len(hashes)]})

    def bits(entries: int) -> int:
        return max(1, (entries // FILE_ENTRIES).bit_length())

    sizes = counts.withColumn("shard", F.shiftrightunsigned("hash", 64 - bits(n_words))).groupBy("shard").applyInArrow(
        write_words, "shard long, size long").collect()
    shards, words_in = map(np.array, zip(*sorted(sizes)))
    offsets = np.cumsum(words_in) - words_in
    pair_shift = np.uint64(64 - bits(n_tokens))

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashTable(f"{folder}/words")

        def pairs() -> Iterator[np.ndarray]:
            for _, tokens, begins in tokens_of(batches):
                inside = np.ones(len(tokens) - 1, bool)
                inside[begins[1:] - 1] = False
                yield pair_hashes(words.find(tokens)[0])[inside]

        for hashes, n in counted(pairs()):
            yield from packed_rows(hashes >> pair_shift, hashes, n).to_batches()

    def write_pairs(rows: pa.Table) -> pa.Table:
        hashes, n = merged(rows)
        store(f"{folder}/pairs", rows["shard"][0].as_py(), {"hash": hashes, "count": n})
        both = unmix(hashes)
        kinds = np.uint64(KINDS)
        after = (both >> np.uint64(32)) * kinds + np.minimum(n, 5).astype(np.uint64)
        keys, n = tally(np.concatenate([after, (both & np.uint64(0xFFFFFFFF)) * kinds + np.uint64(BEFORE)]))
        return packed_rows(np.searchsorted(offsets, keys // kinds, "right") - 1, keys, n)

    def write_neighbours(rows: pa.Table) -> pa.Table:
        keys, n = merged(rows)
        k = rows["shard"][0].as_py()
        of = np.zeros((KINDS, words_in[k]), np.int64)
        of[keys % np.uint64(KINDS), (keys // np.uint64(KINDS)).astype(np.int64) - offsets[k]] = n
        store(f"{folder}/words", int(shards[k]), {"before": of[BEFORE], "once": of[1], "twice": of[2], "more": of[3:].sum(0)})
        return pa.table({"pairs": [of[BEFORE].sum()], "by_count": [of[1:5].sum(1)],
                         "by_before": [[(of[BEFORE] == c).sum() for c in (1, 2, 3, 4)]],
                         "often": [(of[BEFORE] > 2).sum()]})

    packed = "shard long, packed binary"
    found = texts.mapInArrow(pair_counts, packed).groupBy("shard").applyInArrow(write_pairs, packed).groupBy(
        "shard").applyInArrow(write_neighbours, "pairs long, by_count array<long>, by_before array<long>, often long")
    total = found.agg(F.sum("pairs"), F.sum("often"), *[F.sum(F.col(c)[k]) for c in ("by_count", "by_before") for k in range(4)]).first()
    model.pairs, often, by_count, by_before = total[0], total[1], list(total[2:6]), list(total[6:])
    model.pair_discounts, model.word_discounts = discounts(by_count), discounts(by_before)
    model.freed = float(np.dot(model.word_discounts, [*by_before[:2], often])) / model.pairs
    return model


def score_texts(docs: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text",
                added: float = 0.1) -> DataFrame:
    """``(<id_col>, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    ``score`` is the log10 probability of the text and its end under ``model``, so its perplexity
    is ``10 ** (-score / n_tokens)``.  ``base_score`` is that of a model of single words that adds
    ``added`` to each count.  A null or empty text is its end alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = None
        for about, hashes, begins in tokens_of(batches):
            tables = tables or (HashTable(f"{model.folder}/words", tuple(c for c in COLUMNS if c != "hash")),
                                HashTable(f"{model.folder}/pairs", ("count",)))
            chances, counts = model.log_chances(hashes, tables)
            base = np.log10((counts + added) / (model.tokens + added * (model.words + 1)))
            # The start of a text is no token of it.
            base[begins], counts[begins] = 0, 0
            chances = np.concatenate([[0], chances])
            yield pa.RecordBatch.from_pydict({
                id_col: about, "n_tokens": np.diff(begins, append=len(hashes)) - 1,
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins),
                "train_tokens": np.full(len(begins), model.tokens),
                "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(chances, begins)})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(id_col: str = "doc_id", folds: int = 10) -> Column:
    """True for the documents that a model must not learn from: one fold in ``folds``, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of the nine tenths of them that are not held out."""
    docs = read(spark, root, "documents")
    model = train_pair_model(docs.where(~held_out()), run_dir(spark, "language-model"))
    return score_texts(docs, model).withColumn("held_out", held_out())

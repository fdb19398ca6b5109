"""Document text to records and tokens with exact offsets.

Offsets need a running sum over the pieces of one text.  Computing that with a window
would shuffle every record by document; instead each text is cut in Arrow-batched
Python that returns the pieces with their offsets, and Spark explodes them.  A
document's text never leaves the task that read it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks run this module's code in Python workers; pickling it by value ships it with the
# tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TYPE = T.ArrayType(T.StructType([
    T.StructField("byte_offset", T.LongType()),
    T.StructField("char_offset", T.LongType()),
    T.StructField("line", T.StringType()),
]))
TOKEN_TYPE = T.StructType([
    T.StructField("token", T.ArrayType(T.StringType())),
    T.StructField("begin_offset", T.ArrayType(T.LongType())),
    T.StructField("end_offset", T.ArrayType(T.LongType())),
])

# A token is a maximal run of letters (L), marks (M) and decimal digits (Nd).
TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")

# Tokens after which a task passes on those it has, before it reads the next text.
TOKENS_AT_A_TIME = 50_000

# Characters trimmed from both ends of a record: code points up to U+0020.
TRIMMED = "".join(chr(c) for c in range(0x21))


def records_of(text: str | None, delimiter: str) -> list[dict] | None:
    """Trimmed, non-blank pieces of ``text`` with their byte and code-point offsets."""
    if text is None:
        return None
    out = []
    char_pos = 0
    byte_pos = 0
    delim_chars = len(delimiter)
    delim_bytes = len(delimiter.encode("utf-8"))
    for piece in text.split(delimiter):
        line = piece.lstrip(TRIMMED)
        lead = len(piece) - len(line)
        line = line.rstrip(TRIMMED)
        if line:
            out.append({"byte_offset": byte_pos, "char_offset": char_pos + lead, "line": line})
        char_pos += len(piece) + delim_chars
        byte_pos += len(piece.encode("utf-8", "surrogatepass")) + delim_bytes
    return out


def tokens_of(text: str | None) -> tuple[list, list, list] | tuple[None, None, None]:
    """Tokens of ``text`` with code-point offsets (end exclusive), as three parallel lists."""
    if text is None:
        return None, None, None
    found = [(m.group(), m.start(), m.end()) for m in TOKEN_PATTERN.finditer(text)]
    return [f[0] for f in found], [f[1] for f in found], [f[2] for f in found]


def split_records(docs: DataFrame, delimiter: str = "\n") -> DataFrame:
    """One row per trimmed, non-blank record of each text.

    ``byte_offset`` is the UTF-8 offset of the untrimmed piece, ``char_offset`` the
    code-point offset of the trimmed line, so ``text[char_offset:][:len(line)] == line``.
    """
    if not delimiter:
        raise ValueError("delimiter must not be empty")

    @F.pandas_udf(RECORD_TYPE)
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: records_of(t, delimiter))

    return docs.select(
        "node_id", "node_version", F.explode(cut(F.col("text"))).alias("r")
    ).select("node_id", "node_version", "r.byte_offset", "r.char_offset", "r.line")


def token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each text, passed on whenever those at hand are many."""
    for batch in batches:
        first, lists, size = 0, ([], [], []), 0
        for at, text in enumerate(batch["text"], 1):
            for found, values in zip(lists, tokens_of(text.as_py())):
                found.append(values)
            size += len(lists[0][-1] or ())
            if size >= TOKENS_AT_A_TIME or at == batch.num_rows:
                about = batch.slice(first, at - first)
                yield pa.RecordBatch.from_arrays(
                    [about["node_id"], about["node_version"], pa.array(lists[0], pa.list_(pa.string())),
                     *(pa.array(offsets, pa.list_(pa.int64())) for offsets in lists[1:])],
                    ["node_id", "node_version", *TOKEN_TYPE.names])
                first, lists, size = at, ([], [], []), 0


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token of each text, with code-point offsets (end exclusive).

    Python returns three parallel arrays per text (cheap to move through Arrow); Spark
    zips and explodes them.  A task holds the tokens of few texts at a time, however many it reads.
    """
    keys = [docs.schema["node_id"], docs.schema["node_version"]]
    return docs.select("node_id", "node_version", "text").mapInArrow(
        token_batches, T.StructType([*keys, *TOKEN_TYPE.fields])).select(
        "node_id", "node_version", F.explode(F.arrays_zip("token", "begin_offset", "end_offset")).alias("t"),
    ).select(
        "node_id", "node_version",
        F.col("t.token").alias("token"),
        F.col("t.begin_offset").alias("begin_offset"),
        F.col("t.end_offset").alias("end_offset"),
    )

"""Files of token ids from which single documents can be read.

A file holds one independent zstandard frame per document, its ids as little-endian unsigned
32-bit integers.  Two frames follow that zstandard readers skip: the document ids, as an
Arrow stream, and a seek table in zstandard's seekable format, with the compressed size, the
plain size and a checksum of every frame.  A reader fetches both tables from the end of the
file, then only the frames it wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.llm.byte_bpe import LibraryEncoder, WordEncoder, encoded, tokenizer_file
from docpulse.llm.tables import read
from docpulse.session import materialize, run_dir

SKIPPED_IDS = 0x184D2A50
SKIPPED_SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 1 << 7
SKIPPED_HEADER = "<II"  # kind of frame, size of its content
SEEK_FOOTER = "<IBI"  # number of frames, flags, SEEKABLE
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
END_ID = 0
SKIPPED_HEADER_BYTES, SEEK_FOOTER_BYTES = struct.calcsize(SKIPPED_HEADER), struct.calcsize(SEEK_FOOTER)
READ_BYTES = 8 << 20


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to an open file, one after another."""

    def __init__(self, file) -> None:
        self.file, self.packer = file, zstandard.ZstdCompressor(level=3)
        self.keys: list[pa.Array] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, keys: pa.Array, documents: list[np.ndarray]) -> None:
        frames = []
        for ids in documents:
            plain = ids.astype("<u4").tobytes()
            frames.append(self.packer.compress(plain))
            self.entries.append((len(frames[-1]), len(plain), checksum(plain)))
        self.file.write(b"".join(frames))
        self.keys.append(keys)

    def finish(self) -> None:
        keys = pa.chunked_array(self.keys)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", keys.type)])) as stream:
            stream.write_table(pa.table({"id": keys}))
        content = sink.getvalue().to_pybytes()
        self.file.write(struct.pack(SKIPPED_HEADER, SKIPPED_IDS, len(content)) + content)
        table = np.array(self.entries, SEEK_ENTRY).tobytes()
        footer = struct.pack(SEEK_FOOTER, len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.file.write(struct.pack(SKIPPED_HEADER, SKIPPED_SEEK_TABLE, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads documents of an open file by their place in it."""

    def __init__(self, file) -> None:
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.size()
        count, _, magic = struct.unpack(SEEK_FOOTER, file.read_at(SEEK_FOOTER_BYTES, end - SEEK_FOOTER_BYTES))
        if magic != SEEKABLE:
            raise ValueError("not a file of token ids, or cut short")
        at = end - SEEK_FOOTER_BYTES - count * SEEK_ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(count * SEEK_ENTRY.itemsize, at), SEEK_ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        first = int(self.offsets[-1]) + SKIPPED_HEADER_BYTES
        with pa.ipc.open_stream(file.read_at(at - SKIPPED_HEADER_BYTES - first, first)) as stream:
            self.keys = stream.read_all()["id"]

    def __len__(self) -> int:
        return len(self.entries)

    def documents(self, begin: int, end: int) -> list[np.ndarray]:
        """Ids of the documents ``begin`` to ``end``; no other frame is read."""
        start = int(self.offsets[begin])
        packed = memoryview(self.file.read_at(int(self.offsets[end]) - start, start))
        out = []
        for k in range(begin, end):
            plain = self.unpacker.decompress(packed[self.offsets[k] - start:self.offsets[k + 1] - start])
            if len(plain) != self.entries["plain"][k] or checksum(plain) != self.entries["checksum"][k]:
                raise ValueError(f"document {k} of the file is damaged")
            out.append(np.frombuffer(plain, "<u4"))
        return out

    def runs(self) -> Iterator[tuple[int, int]]:
        """Ranges of documents that together take some megabytes of memory."""
        begin, held = 0, 0
        for k, size in enumerate(self.entries["plain"].tolist()):
            if held and held + size > READ_BYTES:
                yield begin, k
                begin, held = k, 0
            held += size
        if begin < len(self):
            yield begin, len(self)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` and write them in order of their ids, a file for each partition.

    ``folder`` must be reachable by every executor.  Returns a row for each file: ``part``
    (files in order), ``path``, ``documents``, ``tokens`` and ``start``, the number of ids in
    all files before it.  A repeated task writes a new file; the rows name the one that counts.

    Each document ends with the id 0, so a null or empty text is that id alone.  Repeated rows
    are written each, rows without an id come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = LibraryEncoder(tokenizer)
        encoder = WordEncoder(library, library.special)
        files, base = FileSystem.from_uri(folder)
        path, tokens, writer = f"part-{uuid.uuid4().hex}.zst", 0, None
        files.create_dir(base)
        with files.open_output_stream(f"{base}/{path}", compression=None) as file:
            writer = TokenFileWriter(file)
            for keys, found in encoded(batches, encoder):
                found = [np.append(ids, np.uint32(END_ID)) for ids in found]
                writer.add(keys, found)
                tokens += sum(map(len, found))
            if writer.entries:
                writer.finish()
        if writer.entries:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [f"{folder}/{path}"],
                "documents": [len(writer.entries)], "tokens": [tokens]})

    rows = docs.select(id_col, text_col)
    # As many files as the input has partitions: a task encodes each of its distinct words once,
    # so larger tasks have less to do.
    ordered = rows.repartitionByRange(max(1, rows.rdd.getNumPartitions()), id_col).sortWithinPartitions(id_col)
    written = materialize(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of each document of the ``files`` of a corpus.

    ``start`` is the number of ids in the corpus before the document.  A frame that does not
    match its checksum fails the job.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    reader, start = TokenFileReader(file), row["start"]
                    for begin, end in reader.runs():
                        found = reader.documents(begin, end)
                        sizes = np.array([len(ids) for ids in found], np.int64)
                        yield pa.RecordBatch.from_pydict({
                            "id": reader.keys.slice(begin, end - begin).combine_chunks(),
                            "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                            "ids_crc32": pa.array([zlib.crc32(ids) for ids in found], pa.int64())})
                        start += int(sizes.sum())

    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "start").repartition(4 * cores, "path").mapInArrow(
        load, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and return place and checksum."""
    files = write_token_files(read(spark, root, "documents"), run_dir(spark, "token-files"), tokenizer_file())
    return read_token_files(files).withColumnRenamed("id", "doc_id")

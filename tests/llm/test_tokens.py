import hashlib
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from docpulse.llm.byte_bpe import TOKENIZER_FILE, encode_documents, tokenizer_file
from docpulse.llm.token_files import TokenFileReader, read_token_files, write_token_files
from docpulse.llm.token_totals import commit_batch, token_totals

TEXTS = [
    "It's what we've said: they'll go, I'd not.", "''s !'s 're've 'llo  'll\n't 'S", "", None, "   ", "a  b\t\tc \n\n d   ",
    "<|endoftext|>hi<|endoftext|> there <|endoftext", "\x00\x1c \x85x y　z", "½ ²3 ٣٤ 𝟘 é́ 𝒳 👩‍👩‍👧 日本語のテキスト",
    "aaaaaaaaaaaaaaaa " * 50, "\r\n\r\nx", "antidisestablishmentarianism" * 300,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 - k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def test_ids_and_texts_are_those_of_the_library(docs, library):
    rows = {r.doc_id: r for r in encode_documents(docs, tokenizer_file()).collect()}
    for k, text in enumerate(TEXTS):
        ids, row = library.encode(text or "", add_special_tokens=False).ids, rows[10 - k]
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert encode_documents(docs.limit(0), tokenizer_file()).collect() == []


def test_token_files_give_back_all_and_single_documents(spark, docs, library, scratch):
    files = write_token_files(docs.repartition(3), scratch, tokenizer_file())
    got, start = sorted(map(tuple, read_token_files(files).collect())), 0
    for (key, at, count, crc), text in zip(got, reversed(TEXTS)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (at, count, crc) == (start, len(ids), zlib.crc32(ids.tobytes())), key
        start += len(ids)
    assert len(got) == len(TEXTS)
    path = files.orderBy("part").first()["path"]
    with fs.LocalFileSystem().open_input_file(path) as file:
        reader = TokenFileReader(file)
        assert library.decode(reader.documents(1, 2)[0][:-1].tolist(), skip_special_tokens=False) == (TEXTS[10 - reader.keys[1].as_py()] or "")
    # Any zstandard reader gets the ids of all documents.
    with open(path, "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert len(plain) == 4 * files.orderBy("part").first()["tokens"]
    assert read_token_files(write_token_files(docs.limit(0), scratch, tokenizer_file())).collect() == []


def test_damaged_frame_is_noticed(spark, docs, scratch):
    path = write_token_files(docs.coalesce(1), scratch, tokenizer_file()).first()["path"]
    with open(path, "r+b") as file:
        content = bytearray(file.read())
        content[-12] ^= 1  # a checksum in the seek table
        file.seek(0)
        file.write(content)
    with fs.LocalFileSystem().open_input_file(path) as file, pytest.raises(ValueError, match="damaged"):
        reader = TokenFileReader(file)
        reader.documents(0, len(reader))


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    def counts(*rows):
        return spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, tokens long")

    def totals():
        return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, scratch).collect()}

    first = counts((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", 7), (None, "a", "en", "v1", 1))
    assert commit_batch(scratch, "1", first)
    assert totals() == {("a", "en", "v1"): (3, 16), (None, "de", "v1"): (1, 7)}
    assert not commit_batch(scratch, "1", first)
    gone = spark.createDataFrame([(3,), (99,)], "doc_id long")
    assert commit_batch(scratch, "2", counts((1, "b", "en", "v1", 12), (2, "a", "en", "v2", 4)), gone)
    assert totals() == {("a", "en", "v1"): (2, 6), ("b", "en", "v1"): (1, 12), ("a", "en", "v2"): (1, 4)}

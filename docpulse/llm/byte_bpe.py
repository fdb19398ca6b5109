"""Byte-level BPE over whole texts: each distinct word of a task is encoded once.

``split_words`` cuts texts into the words that byte-level BPE merges within, for a few
megabytes at a time in numpy.  ``WordEncoder`` keeps the token ids of every distinct word
and puts the ids of the texts together from them; how a word becomes ids is its argument.
``PrefixTrieEncoder`` is one such way.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from docpulse.llm.tables import read
from docpulse.llm.words import SpanHasher, chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
# Classes of characters; EDGE stands between texts.
EDGE, LETTER, NUMBER, SPACE, OTHER = range(5)
# Apostrophe endings that are words of their own: one letter, or two.
ONE_LETTER_ENDINGS = "stmd"
TWO_LETTER_ENDINGS = ("re", "ve", "ll")
# Distinct words kept before the table starts anew, to bound a task's memory.
MAX_WORDS = 2_000_000


def character_classes() -> np.ndarray:
    """The class of every Unicode character."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(run.group()[0]), ord(run.group()[-1])
            classes[first:last + 1] = kind
    return classes


def split_words(texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts``: their UTF-8 bytes, each word's start and end, each text's first word.

    A word is a run of letters, of numbers or of other signs with the space before it, an
    apostrophe ending, or white space that is not such a space.
    """
    joined = "\0".join(["", *texts, "\0\0\0"])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = classes[points]
    edges = np.cumsum([0, *[len(t) + 1 for t in texts]])
    kind[edges] = EDGE
    kind[edges[-1]:] = EDGE
    start = np.concatenate([[True], kind[1:] != kind[:-1]])
    # The last white space before a word belongs to the word if it is a plain space.
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != EDGE)) + 1
    start[after - 1] = True
    start[after] = points[after - 1] != ord(" ")
    quote = np.flatnonzero((points[:-3] == ord("'")) & start[:-3] & (kind[1:-2] == LETTER))
    one, two = points[quote + 1], points[quote + 2]
    single = np.isin(one, [ord(c) for c in ONE_LETTER_ENDINGS])
    double = np.zeros(len(quote), bool)
    for first, second in TWO_LETTER_ENDINGS:
        double |= (one == ord(first)) & (two == ord(second)) & (kind[quote + 2] == LETTER)
    for ending, length in ((single, 1), (double, 2)):
        at = quote[ending]
        start[at + 1] = False
        rest = at + 1 + length
        start[rest[kind[rest] == LETTER]] = True
    start |= kind == EDGE
    offsets = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000), out=offsets[1:])
    begins = np.flatnonzero(start)
    ends = np.append(begins[1:], len(points))
    inside = kind[begins] != EDGE
    begins, ends = begins[inside], ends[inside]
    return (np.frombuffer(joined.encode("utf-8"), np.uint8), offsets[begins], offsets[ends],
            np.searchsorted(begins, edges))


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + size]``, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordEncoder:
    """Token ids of texts, from those of their distinct words."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], special: dict[str, int]) -> None:
        self.encode, self.special = encode, special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.classes, self.hasher = character_classes(), SpanHasher()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Add words with the sorted ``keys``."""
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts, self.sizes = np.insert(self.starts, place, starts), np.insert(self.sizes, place, sizes)

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts in which special tokens have no meaning."""
        data, begins, ends, first = split_words(texts, self.classes)
        self.hasher.fit(data)
        keys, at, word = np.unique(self.hasher.of(begins, ends), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_WORDS:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            self.learn(keys[new], [raw[a:b] for a, b in zip(begins[at[new]].tolist(), ends[at[new]].tolist())])
            place = np.searchsorted(self.keys, keys)
        place = place[word]
        sizes = self.sizes[place]
        ids = gather(self.ids, self.starts[place], sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[first]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the string of a special token gives its id."""
        marked = [k for k, t in enumerate(texts) if self.marks and self.marks.search(t)]
        out = self.plain(texts)
        for k in marked:
            parts = self.marks.split(texts[k])
            plain = iter(self.plain(parts[::2]))
            out[k] = np.concatenate([
                np.array([self.special[p]], np.uint32) if n % 2 else next(plain) for n, p in enumerate(parts)])
        return out


def encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and token ids of the documents ``(id, text)`` of a task; a null text is empty."""
    for batch in batches:
        raw = batch.column(1).cast(pa.binary()).to_pylist()
        for a, b in chunks(raw):
            yield batch.column(0).slice(a, b - a), encoder([(t or b"").decode("utf-8", "replace") for t in raw[a:b]])


class LibraryEncoder:
    """Encodes distinct words with the tokenizers library."""

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.line_end = self.ids("\n")[0]

    def ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        # A line end is a token of its own, so words can be encoded as the lines of one text.
        decoded = [w.decode() for w in words]
        ids = self.ids("\n".join([*[w for w in decoded if not w.isspace()], ""]))
        ends = np.flatnonzero(np.array(ids) == self.line_end).tolist()
        lines = (ids[a:b] for a, b in zip([0, *[e + 1 for e in ends]], ends))
        return [self.ids(w) if w.isspace() else next(lines) for w in decoded]


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, content: str) -> None:
        told = json.loads(content)
        # The file writes each byte as a printable character: itself, or the next one from U+0100.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.byte_of = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.ids = {self.raw(t): i for t, i in told["model"]["vocab"].items() if t not in self.special}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.ranks = {}
        for rank, pair in enumerate(told["model"]["merges"]):
            left, right = map(self.raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.ranks[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.parts = {whole: (rank, *pair) for pair, (rank, whole) in self.ranks.items()}

    def raw(self, token: str) -> bytes:
        return bytes(self.byte_of[c] for c in token)

    def merge(self, word: bytes) -> list[int]:
        """The encoding of ``word`` by definition: the earliest merge first, leftmost first."""
        ids = [self.ids[bytes([b])] for b in word]
        while len(ids) > 1:
            rank, at = min((self.ranks.get(p, (len(self.ranks),))[0], k) for k, p in enumerate(zip(ids, ids[1:])))
            if rank == len(self.ranks):
                break
            ids[at:at + 2] = [self.ranks[ids[at], ids[at + 1]][1]]
        return ids


class PrefixTrieEncoder:
    """Encodes distinct words by one depth-first walk over the trie of their prefixes.

    The state of a prefix is the last token of its encoding.  That token ends the prefix and
    can follow the state of what is left before it; exactly one token does.  Two tokens can
    follow each other when their joined bytes are encoded as these two.  A state needs only
    states above it in the trie, so a prefix that many words share is worked out once, and
    the encoding of a word is read backwards from its state.
    """

    TAIL = 5

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        # Sizes of the tokens longer than TAIL, by their last TAIL bytes.
        self.longer: dict[bytes, set[int]] = {}
        for token in vocabulary.ids:
            if len(token) > self.TAIL:
                self.longer.setdefault(token[-self.TAIL:], set()).add(len(token))
        self.endings: dict[bytes, tuple[list[int], list[tuple[int, int]]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int, float]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """What stands at the left (0) or right (1) edge while ``token`` is merged together.

        Each piece comes with the ranks of the merges that make it and that use it up.
        """
        if (token, side) not in self.edges:
            pieces, piece, used = [], token, float("inf")
            while piece in self.vocabulary.parts:
                rank, *pair = self.vocabulary.parts[piece]
                pieces.append((piece, rank, used))
                piece, used = pair[side], rank
            self.edges[token, side] = [*pieces, (piece, -1, used)]
        return self.edges[token, side]

    def can_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` stays as it is after ``last`` (-1: at the start of a word).

        It does not if, while both are merged together, the pieces at their common edge can
        be merged before one of them is used up.  Of equal merges, the left one is first.
        """
        vocabulary, answer = self.vocabulary, True
        if last < 0:
            answer = vocabulary.merge(vocabulary.tokens[token]) == [token]
        else:
            for left, made, used in self.edge(last, 1):
                for right, right_made, right_used in self.edge(token, 0):
                    if max(made, right_made) < min(used, right_used):
                        rank = vocabulary.ranks.get((left, right))
                        if rank and rank[0] < used and rank[0] <= right_used:
                            answer = False
            answer = answer and (self.follows.get((-1, token)) or self.can_follow(-1, token))
        self.follows[last, token] = answer
        return answer

    def tokens_at_end(self, tail: bytes) -> tuple[list[int], list[tuple[int, int]]]:
        """Sizes of longer tokens that may end in ``tail``; sizes and ids of those within it."""
        ids = self.vocabulary.ids
        within = [(size, ids[tail[-size:]]) for size in range(len(tail), 0, -1) if tail[-size:] in ids]
        if len(self.endings) > MAX_WORDS:
            self.endings.clear()
        self.endings[tail] = found = (sorted(self.longer.get(tail, ()), reverse=True), within)
        return found

    def state(self, word: bytes, end: int, states: list[int]) -> int:
        """The last token of ``word[:end]``, given the states of all shorter prefixes."""
        follows = self.follows
        tail = word[max(0, end - self.TAIL):end]
        longer, within = self.endings.get(tail) or self.tokens_at_end(tail)
        for size in longer:
            if size <= end:
                token = self.vocabulary.ids.get(word[end - size:end])
                if token is not None:
                    known = follows.get((states[end - size], token))
                    if known or known is None and self.can_follow(states[end - size], token):
                        return token
        for size, token in within:
            known = follows.get((states[end - size], token))
            if known or known is None and self.can_follow(states[end - size], token):
                return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        tokens = self.vocabulary.tokens
        out: list[list[int]] = [[]] * len(words)
        states, before = [-1], b""
        # In sorted order, each word goes on from the deepest prefix it shares with the last one.
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            depth = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                depth += 1
            del states[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                states.append(self.state(word, end, states))
            end, ids = len(word), []
            while end:
                ids.append(states[end])
                end -= len(tokens[states[end]])
            out[k] = ids[::-1]
            before = word
        return out


class Decoder:
    """Texts of token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.bytes = Pieces(tokens)

    def __call__(self, ids: np.ndarray) -> str:
        return self.bytes.join(ids).decode("utf-8", "replace")


class Pieces:
    """Joins numbered byte strings."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> bytes:
        return gather(self.flat, self.starts[numbers], self.sizes[numbers]).tobytes()


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the tokenizer file in ``folder``, by default the folder TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Token ids of every text, checked by decoding them.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file; it is sent to the tasks.
    Returns, for each row of ``docs``, ``(<id_col>, n_tokens, ids_sha256, decoded_sha256)`` and
    with ``keep_ids`` also ``ids``.  ``ids_sha256`` is of the decimal ids joined by commas,
    ``decoded_sha256`` of the text that the ids decode to.  The string of a special token gives
    that token.  Null texts are empty; an empty text has no ids.  Repeated rows and rows without
    an id each give a row.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer)
        encoder = WordEncoder(PrefixTrieEncoder(vocabulary), vocabulary.special)
        decode = Decoder(vocabulary)
        decimal = Pieces([b"%d," % i for i in range(len(decode.bytes.sizes))])
        for keys, ids in encoded(batches, encoder):
            columns = {
                id_col: keys,
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(decimal.join(i)[:-1]).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(decode(i).encode()).hexdigest() for i in ids],
            }
            if keep_ids:
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(docs[id_col], docs[text_col])
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    return encode_documents(read(spark, root, "documents"), tokenizer_file(), keep_ids=False)


def encode_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, with their count and digests."""
    return encode_documents(docs, tokenizer_file())

"""Byte-pair encoding with a given byte-level vocabulary, and its exact inverse.

A text is cut into words by the vocabulary's split pattern.  Inside a word the
parts and the ranks of their adjacent pairs lie in two contiguous arrays: take
the lowest rank, join that pair by deleting the boundary, refresh the two ranks
beside it, and repeat.  Words of similar length go through these steps
together, a row each.  Words recur, so each worker remembers encoded words up
to a fixed number.

The vocabulary file is read once on the driver and sent to the tasks (its size
is that of the vocabulary, about 1.5 MB), so executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import small_batches
from reelhouse.sources.tables import read_table

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.V0
)
VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_WORDS = 300_000
SHORT_WORD = 64
CHARS_AT_ONCE = 1_000_000
NO_PAIR = np.iinfo(np.int32).max
NOTHING = np.iinfo(np.int32).max


def printable_bytes() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairRanks:
    """Ranks of token pairs, looked up for whole arrays: two hash tables, the second for what collides in the first."""

    BITS = 20
    FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.keys = np.append(self.key(left, right), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.tables = []
        rest = np.arange(len(left))
        for factor in self.FACTORS:
            table = np.full(1 << self.BITS, len(left), np.int32)
            slots = self.slot(self.keys[rest], factor)
            table[slots] = rest
            self.tables.append(table)
            rest = rest[table[slots] != rest]
        self.rest = {int(self.keys[r]): int(r) for r in rest}

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def slot(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys * np.uint64(factor)) >> np.uint64(64 - self.BITS)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_PAIR where the vocabulary never joins it."""
        keys = self.key(left, right)
        ranks = np.full(keys.shape, NO_PAIR, np.int32)
        for table, factor in zip(self.tables, self.FACTORS):
            found = table[self.slot(keys, factor)]
            ranks = np.where(self.keys[found] == keys, found, ranks)
        for key, rank in self.rest.items():
            ranks[keys == np.uint64(key)] = rank
        return ranks


class Tokenizer:
    """Encodes and decodes texts with a byte-level vocabulary in JSON form."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        byte_of = printable_bytes()
        ids = model["vocab"]
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.token_bytes = [b""] * (1 + max([*ids.values(), *(t["id"] for t in added)]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        self.added = {t["content"]: t["id"] for t in added}
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len)[::-1])) + ")")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = PairRanks(np.array([ids[a] for a, _ in pairs]), np.array([ids[b] for _, b in pairs]))
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.byte_id = np.zeros(256, np.int32)
        for char, byte in byte_of.items():
            self.byte_id[byte] = ids[char]
        self.words: dict[str, bytes] = {}

    def encode_short(self, words: list[bytes]) -> list[bytes]:
        """Words of similar length at once, a row each: their parts, and the ranks of adjacent parts.

        Each step finds every row's lowest rank (the leftmost of equals),
        deletes that boundary and refreshes the ranks on both sides of it.
        """
        width = max(map(len, words)) + 1
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        column = np.arange(width)
        parts = np.where(column < sizes[:, None], self.byte_id[data], NOTHING)
        ranks = self.ranks.of(parts[:, :-1], parts[:, 1:])
        rows, out = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_PAIR
            if done.any():
                for row, ids, size in zip(rows[done].tolist(), parts[done].astype("<u4"), sizes[done].tolist()):
                    out[row] = ids[:size].tobytes()
                left = ~done
                rows, parts, ranks, sizes, at, lowest = (x[left] for x in (rows, parts, ranks, sizes, at, lowest))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            after = column[:-1] > at[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            parts[every, at] = self.joined[lowest]
            ranks[:, :-1] = np.where(column[:-2] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_PAIR
            sizes = sizes - 1
            ranks[every, at] = self.ranks.of(parts[every, at], parts[every, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[every, before] = self.ranks.of(parts[every, before], parts[every, before + 1])
        return out

    def encode_long(self, word: bytes) -> bytes:
        """The same result for one very long word: all pairs of the lowest rank in one pass.

        A joined token only takes part in later merges, so pairs of one rank
        never wait for each other.
        """
        parts = self.byte_id[np.frombuffer(word, np.uint8)]
        while len(parts) > 1:
            ranks = self.ranks.of(parts[:-1], parts[1:])
            lowest = ranks.min()
            if lowest == NO_PAIR:
                break
            at = np.flatnonzero(ranks == lowest)
            # Of overlapping pairs (a run of one token) every other one is joined, from the left.
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
            at = at[place % 2 == 0]
            parts[at] = self.joined[lowest]
            parts = np.delete(parts, at + 1)
        return parts.astype("<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words not met before and remember them."""
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            self.words.clear()
        new = sorted(((w.encode(), w) for w in words if w not in self.words), key=lambda x: len(x[0]))
        short = [x for x in new if len(x[0]) <= SHORT_WORD]
        for i in range(0, len(short), 4096):
            data, names = zip(*short[i : i + 4096])
            self.words.update(zip(names, self.encode_short(data)))
        self.words.update((name, self.encode_long(data)) for data, name in new[len(short) :])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; added tokens in it keep their own ids."""
        pieces = [self.added_split.split(text) if self.added else [text] for text in texts]
        words = [[SPLIT.findall(p) for p in own[::2]] for own in pieces]
        self.learn({w for own in words for part in own for w in part})
        known = self.words.__getitem__
        out = []
        for own, parts in zip(pieces, words):
            ids = [b"".join(map(known, part)) for part in parts]
            for i, token in enumerate(own[1::2]):
                ids[i] += self.added[token].to_bytes(4, "little")
            out.append(b"".join(ids))
        return out

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, a few million characters at a time; a missing text has none."""
        some, size = [], 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size >= CHARS_AT_ONCE:
                yield from self.encode_all(some)
                some, size = [], 0
        yield from self.encode_all(some)

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode(errors="replace")


@lru_cache(maxsize=2)
def tokenizer(source: str) -> Tokenizer:
    """One tokenizer for each worker process and vocabulary."""
    return Tokenizer(source)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def with_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """docs with a column `tokens`: the ids of each text as little-endian 32-bit numbers.

    Every row comes back.  A missing text is encoded as an empty one, which has
    no ids.  An existing column named tokens is replaced.
    """
    small_batches(spark)
    source = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = tokenizer(source.value)
        return pa.array(own.encode(texts), pa.binary())

    return docs.withColumn("tokens", encode(F.col(text)))


def decoded(spark: SparkSession, vocabulary: str, tokens: str = "tokens"):
    """The text that a column of ids stands for."""
    source = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = tokenizer(source.value)
        return pa.array([own.decode(i.as_py() or b"") for i in ids], pa.string())

    return decode(F.col(tokens))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Documents as training input: their columns but for the text, the ids and their number."""
    encoded = with_tokens(spark, docs, read_vocabulary(folder))
    return encoded.withColumn("n_tokens", (F.length("tokens") / 4).cast("long")).drop("text")


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    small_batches(spark)
    vocabulary = read_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    source = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        own = tokenizer(source.value)
        rows = []
        for ids in own.encode(texts):
            rows.append(
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
            )
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")

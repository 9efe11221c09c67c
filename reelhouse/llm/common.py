"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import new_run_folder

# Words are runs of anything but ASCII white space; bytes.split() cuts UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers a thousand at a time; a worker and its executor hold a few batches at once."""
    if int(spark.conf.get(BATCH_CONF)) > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_CONF, str(TEXTS_PER_BATCH))


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """The rows of df, stored in the cluster's shared folder and read back.

    Later steps then start from files: a lost executor costs no recomputation,
    and a result that is read twice is computed once.
    """
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


FILTER_BITS = 26


def split_by_ids(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """docs in two parts: rows whose key may be among ids, and rows whose key surely is not.

    The first part holds all rows with such a key and few others, so that an
    exact join need not shuffle whole texts to find them.  Every task gets a
    bitmap of the ids' hashes, which has 2**FILTER_BITS bits (8 MB) at most,
    however many ids there are; only beyond some ten million does it let much through.
    """
    slot = f"pmod(xxhash64({key}), {1 << FILTER_BITS})"
    bits = F.expr(f"shiftleft(1L, cast({slot} & 63 AS int))")
    held = ids.groupBy(F.expr(f"shiftright({slot}, 6)").alias("held_word")).agg(F.bit_or(bits).alias("held_bits"))
    marked = docs.join(F.broadcast(held), F.expr(f"shiftright({slot}, 6)") == F.col("held_word"), "left")
    hit = F.coalesce(F.col("held_bits").bitwiseAND(bits) != 0, F.lit(False))
    return marked.filter(hit).select(*docs.columns), marked.filter(~hit).select(*docs.columns)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that df does not have, case aside."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of distinct words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n words; fewer words than n count as one run, no word as none."""
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return mix64(total)

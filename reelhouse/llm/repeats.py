"""Byte passages that an earlier document already holds, found by prefix-free parsing.

A rolling hash picks triggers in every text: the least hash among the strings of
TRIGGER bytes inside a window of LEAST bytes.  Equal windows pick equal triggers
at equal places, so triggers cut all texts into phrases alike.  A phrase here is
the run of windows that share a trigger, read on to the end of the last one.

Most of a repetitive corpus is settled by its dictionary of phrases: a phrase
that an earlier document holds is covered whole.  What is left are phrases that
share a trigger with another document but end differently.  Only their suffixes
are sorted, by their first LEAST bytes, since order beyond that changes nothing;
equal neighbours in that suffix array are the same string, and the smallest
document of each run keeps it.  The parse, the documents' phrases by number,
stays spread over the cluster throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import free_name, mix64, small_batches, written
from reelhouse.sources.tables import read_table

LEAST = 50
TRIGGER = 20
STARTS = LEAST - TRIGGER + 1
FACTOR = 0x9E3779B97F4A7C15
BYTE_HASH = mix64(np.arange(1, 257, dtype=np.uint64))
RECORD = np.dtype([("key", "<u8"), ("phrase", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "u1")])
RUNS = "doc_id bigint, start bigint, n bigint, key bigint"


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each string of width bytes, built from those of half the width."""
    if width == 1:
        return BYTE_HASH[data]
    half = width // 2
    part = rolling_hashes(data, half)
    whole = part[: len(part) - half] * np.uint64(pow(FACTOR, half, 1 << 64)) + part[half:]
    if width % 2:
        whole = whole[:-1] * np.uint64(FACTOR) + BYTE_HASH[data[width - 1 :]]
    return whole


def phrases(text: bytes, doc: int) -> np.ndarray:
    """The phrases of a text of LEAST bytes or more: trigger, content hash, first window and number of windows."""
    grams = mix64(rolling_hashes(np.frombuffer(text, np.uint8), TRIGGER))
    place = np.arange(len(grams), dtype=np.uint64)
    # The hash above and the place below: the minimum is the leftmost of the least hashes.
    least, size = grams & np.uint64(0xFFFFFFFF00000000) | place, 1
    while 2 * size <= STARTS:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = STARTS - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(trigger, prepend=-1))
    end = np.append(start[1:], len(trigger))
    last = end - 1 + LEAST - TRIGGER
    # Strings of TRIGGER bytes, one after the other and one at the end, cover the phrase.
    content = (end - start).astype(np.uint64) + (trigger[start] - start).astype(np.uint64) * np.uint64(256)
    for step in range(0, LEAST + STARTS - 1, TRIGGER):
        content = mix64(content * np.uint64(FACTOR) + grams[np.minimum(start + step, last)])
    out = np.empty(len(start), RECORD)
    out["key"], out["phrase"], out["doc"] = grams[trigger[start]], content, doc
    out["start"], out["n"] = start, end - start
    return out


def firsts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by trigger, phrase and document; which records begin a phrase, and which begin a trigger."""
    records = records[np.lexsort((records["doc"], records["phrase"], records["key"]))]
    trigger = np.append(True, records["key"][1:] != records["key"][:-1])[: len(records)]
    return records, trigger | np.append(True, records["phrase"][1:] != records["phrase"][:-1])[: len(records)]


def parse(docs: DataFrame, buckets: int) -> DataFrame:
    """Phrases of all texts by bucket of their trigger, packed as arrays.

    Of a phrase that several documents of a batch hold, only the first goes to
    the phrase's bucket.  The others are settled; they travel packed with any
    bucket, so copies do not pile up.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, RECORD)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = (text.as_py() or "").encode()
                if len(data) >= LEAST and doc_id is not None:
                    found.append(phrases(data, doc_id))
            records, first = firsts(np.concatenate(found))
            # A document that repeats a phrase itself is not an earlier one.
            number = np.cumsum(first) - 1
            later = records["doc"] > records["doc"][np.flatnonzero(first)][number] if len(records) else first
            for settled, part in ((False, records[~later]), (True, records[later])):
                by = part["doc"].astype(np.uint64) if settled else part["key"]
                bucket = (mix64(by) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                packed = [p.tobytes() for p in np.split(part[order], cuts[1:])] if len(cuts) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order][cuts]), pa.array([settled] * len(packed), pa.bool_()), pa.array(packed, pa.binary())],
                    names=["bucket", "settled", "records"],
                )

    return docs.select("doc_id", "text").mapInArrow(pack, "bucket bigint, settled boolean, records binary")


def look_up(rows: pa.Table) -> pa.Table:
    """Runs of covered windows (key missing), and phrases whose ends must be compared (key given)."""
    settled = rows["settled"].to_numpy()
    packed = rows["records"].to_pylist()
    unpack = lambda which: np.frombuffer(b"".join(p for p, s in zip(packed, settled) if s == which), RECORD)
    records, first = firsts(unpack(False))
    done = unpack(True)
    if len(records):
        begins = np.flatnonzero(first)
        phrase = np.cumsum(first) - 1
        covered = records["doc"] > records["doc"][begins][phrase]
        trigger = np.cumsum(np.append(True, records["key"][1:] != records["key"][:-1])) - 1
        several = np.bincount(trigger[begins])[trigger] > 1
        done = np.concatenate([done, records[covered]])
        open_ = records[several & ~covered]
    else:
        open_ = records
    both = np.concatenate([done, open_])
    keys = pa.array(both["key"].view(np.int64), mask=np.arange(len(both)) < len(done))
    return pa.table({"doc_id": both["doc"], "start": both["start"].astype(np.int64), "n": both["n"].astype(np.int64), "key": keys})


def compare_ends(rows: pa.Table) -> pa.Table:
    """Windows that an earlier document also holds, from the sorted suffixes of the phrases of a bucket."""
    texts = rows["phrase"].to_pylist()
    n = np.array([len(t) - LEAST + 1 for t in texts])
    line = np.frombuffer(b"".join(texts), np.uint8)
    phrase = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(n + LEAST - 1) - n - LEAST + 1)[phrase] + offset
    suffixes = np.lib.stride_tricks.sliding_window_view(line, LEAST)[at].copy().view(f"S{LEAST}")[:, 0]
    order = np.argsort(suffixes, kind="stable")
    run = np.cumsum(np.append(True, suffixes[order][1:] != suffixes[order][:-1])) - 1
    doc = rows["doc_id"].to_numpy()[phrase]
    least = np.full(run[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, run, doc[order])
    covered = np.zeros(len(order), bool)
    covered[order] = doc[order] > least[run]
    some = np.flatnonzero(covered)
    start = rows["start"].to_numpy()[phrase] + offset
    return pa.table({"doc_id": doc[some], "start": start[some], "n": np.ones(len(some), np.int64)})


def covered_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and `runs`, the windows of the text that an earlier document holds: start * 256 + number of windows."""
    small_batches(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    looked_up = written(spark, parse(docs, buckets).groupBy("bucket").applyInArrow(look_up, RUNS), "phrases")
    open_ = looked_up.filter("key IS NOT NULL").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "key")).alias("runs")
    )

    @F.arrow_udf("array<struct<start:bigint,key:bigint,phrase:binary>>")
    def contents(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, runs):
            data = (text.as_py() or "").encode() if own.is_valid else b""
            out.append(
                [
                    {"start": r["start"], "key": r["key"], "phrase": data[r["start"] : r["start"] + r["n"] + LEAST - 1]}
                    for r in own.as_py() or []
                ]
            )
        kind = pa.struct([("start", pa.int64()), ("key", pa.int64()), ("phrase", pa.binary())])
        return pa.array(out, pa.list_(kind))

    # An outer join, like the one that applies the runs, so that both read one shuffle of the texts.
    ends = (
        docs.select("doc_id", "text")
        .join(open_, "doc_id", "left")
        .select("doc_id", F.explode(contents("text", "runs")).alias("p"))
        .select("doc_id", "p.*")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)))
        .applyInArrow(compare_ends, "doc_id bigint, start bigint, n bigint")
    )
    runs = looked_up.filter("key IS NULL").select("doc_id", "start", "n").union(ends)
    return runs.groupBy("doc_id").agg(F.collect_list(F.col("start") * 256 + F.col("n")).alias("runs"))


def removed(size: int, runs: np.ndarray) -> np.ndarray:
    """Which bytes of a text the runs cover."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs >> 8, 1)
    np.add.at(change, (runs >> 8) + (runs & 255) + LEAST - 1, -1)
    return np.cumsum(change[:-1]) > 0


def cut(text: str | None, runs: list[int] | None) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went and in how many stretches."""
    data = (text or "").encode()
    if not runs:
        return data, 0, 0
    gone = removed(len(data), np.array(runs))
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with the passages of LEAST bytes or more that an earlier document holds cut from their text.

    Documents come in the order of doc_id; rows with the same doc_id do not
    count as earlier than one another.  A cut inside a character drops the
    whole character.  Documents of which nothing but white space is left go; a
    text that was missing or blank before stays as it was.
    """

    @F.arrow_udf("string")
    def rest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(
            [
                cut(text.as_py(), own.as_py())[0].decode(errors="ignore") if own.is_valid else text.as_py()
                for text, own in zip(texts, runs)
            ],
            pa.string(),
        )

    runs = free_name(docs, "runs")
    whole = docs.join(covered_runs(spark, docs).withColumnRenamed("runs", runs), "doc_id", "left")
    # A deterministic function would be copied into the filter and run twice, in two Python workers a task.
    return (
        whole.withColumn("text", rest.asNondeterministic()("text", runs))
        .filter(F.col(runs).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select(*docs.columns)
    )


def digests() -> Column:
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def digest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs):
            kept, gone, spans = cut(text.as_py(), own.as_py())
            rows.append((len(kept) + gone, gone, spans, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return digest("text", "runs")


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is cut from every document, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.join(covered_runs(spark, docs), "doc_id", "left")
    return found.select("doc_id", digests().alias("d")).select("doc_id", "d.*")

"""Quality rules that vote, with accuracies learned from how they agree.

Each rule looks at one property of a text and votes "good", "bad" or abstains.
No rule is trusted outright: expectation-maximisation over the vote patterns of
the whole corpus estimates how often each rule gives each vote on good and on
bad texts, and a document is kept when its posterior probability of being good
is at least one half.

Only vote patterns are counted, and there are at most 3 ** rules of them, so
what the model reads does not grow with the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.common import free_name, small_batches
from reelhouse.sources.tables import read_table

WINDOW = 5
STRETCH = 2000
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
SPACES = b" \t\n\v\f\r"

STATS = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_letters", "n_upper", "n_shouts",
]
STATS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATS])


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of five words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def distinct_words(words: list[bytes]) -> int:
    """Distinct words of each stretch of 2000, summed up.

    The share of repeated words in a whole text rises with its length in any
    prose; within stretches of one length it does not.
    """
    return sum(len(set(words[i : i + STRETCH])) for i in range(0, len(words), STRETCH))


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in STATS; a missing text counts as an empty one."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    without = lambda drop: len(data) - len(data.translate(None, drop))
    return (
        len(words),
        len(text) - without(SPACES),
        without(SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        distinct_words(words),
        without(LETTERS),
        without(UPPER),
        data.count(b"!"),
    )


def stats_of(text: str) -> Column:
    """The counts of a text column as a struct."""

    @F.arrow_udf(STATS_TYPE)
    def stats(texts: pa.Array) -> pa.Array:
        rows = [text_stats(text.as_py()) for text in texts]
        columns = zip(*rows) if rows else [[] for _ in STATS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=STATS)

    return stats(F.col(text))


def base_failed(s: Column) -> Column:
    """Too short, or more than a fifth of the words lie in repeated runs."""
    return (s.n_words < 10) | (100 * s.n_repeat_words > 20 * s.n_words)


def rules(s: Column) -> list[Column]:
    """The votes: 1 good, 0 bad, NULL abstains.

    Most rules know one kind of bad text and say nothing about others; the last
    two recognise ordinary prose by its words and by its variety.
    """

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    symbols, capitals, shouts = share(s.n_symbols, s.n_words), share(s.n_upper, s.n_letters), share(s.n_shouts, s.n_words)
    repeats = share(s.n_words - s.n_distinct_words, s.n_words)
    plain = (symbols <= 0.02) & (capitals <= 0.15) & (shouts <= 0.02)
    return [
        F.when(symbols >= 0.1, 0),
        F.when(capitals >= 0.5, 0),
        F.when(shouts >= 0.2, 0),
        F.when(share(s.n_dup_lines, s.n_lines) >= 0.2, 0),
        F.when(share(s.n_repeat_words, s.n_words) >= 0.2, 0),
        F.when(repeats >= 0.75, 0),
        F.when(plain & (repeats < 0.75) & share(s.word_chars, s.n_words).between(3, 10), 1),
        F.when(plain & (repeats <= 0.5), 1),
    ]


N_RULES = 8


def pattern(s: Column) -> Column:
    """All votes of a text as one number, two bits a rule."""
    total = F.lit(0).cast("long")
    for i, vote in enumerate(rules(s)):
        total = total + F.coalesce(vote, F.lit(2)) * (4**i)
    return total


def learn(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each vote pattern are good.

    Every rule has one accuracy, the chance that a vote it casts is right, and
    abstaining says nothing.  Each round weighs the votes by the accuracies so
    far, then counts how often each rule agrees with the result.  Rules count as
    no worse than a coin.
    """
    votes = (patterns[:, None] >> (2 * np.arange(N_RULES))) & 3
    cast = votes != 2
    accuracy, good = np.full(N_RULES, 0.8), np.full(len(patterns), 0.5)
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        odds = np.where(cast, 2 * votes - 1, 0) @ weight
        updated = 1 / (1 + np.exp(-odds))
        right = np.where(votes == 1, updated[:, None], 1 - updated[:, None]) * cast
        accuracy = np.clip((counts @ right + 8) / (counts @ cast + 10), 0.5, 0.999)
        if np.abs(updated - good).max(initial=0) < 1e-9:
            break
        good = updated
    return good


def judge(spark: SparkSession, docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """docs with one more column that holds each text's counts, votes and verdict.

    Fields: those of STATS, base_failed, p_good (posterior probability) and kept.
    Every row comes back, repeated rows too.  A missing or empty text has no
    words and fails.  An existing column named like `into` is replaced.
    """
    small_batches(spark)
    rated = docs.withColumn(into, stats_of(text))
    q = F.col(into)
    votes, p_good = free_name(rated, "votes"), free_name(rated, "p_good")
    rated = rated.withColumn(votes, pattern(q))
    seen = rated.groupBy(votes).count().toPandas().sort_values(votes)
    patterns = seen[votes].to_numpy(np.int64)
    chances = learn(patterns, seen["count"].to_numpy(float)).tolist()
    # At most 3 ** N_RULES rows, whatever the corpus holds.
    model = spark.createDataFrame(list(zip(patterns.tolist(), chances)), f"{votes} bigint, {p_good} double")
    failed = base_failed(q)
    verdict = (
        q.withField("base_failed", failed)
        .withField("p_good", F.col(p_good))
        .withField("kept", ~failed & (F.col(p_good) >= 0.5))
    )
    return rated.join(F.broadcast(model), votes).withColumn(into, verdict).drop(votes, p_good)


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    into = free_name(docs, "quality")
    return judge(spark, docs, into=into).filter(f"{into}.kept").select(*docs.columns)


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, posterior and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(spark, docs).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
        "quality.p_good",
    )

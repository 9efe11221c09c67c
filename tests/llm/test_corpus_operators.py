"""Each corpus operator against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as LibraryTokenizer

from reelhouse.llm import bpe, classifier, licenses, mixing, quality_rules, repeats, sharding, similar_sets, vectors, warc
from reelhouse.llm.common import split_by_ids
from reelhouse.llm.components import components

# Made up for these tests: prose-like texts, and odd ones.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id bigint, text string, source string, quality string, votes int, runs int, `size` int, doc string, copies int"


def prose(seed: int, n: int) -> str:
    pick = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(pick.integers(0, len(WORDS), n), pick.integers(0, 50, n)))


def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    return [
        None,
        "",
        " \n\t ",
        "one",
        "two words",
        base,
        base,
        base.replace("a", "b", 1),
        prose(2, 80) + base[100:300],
        "é" * 60 + base[100:300] + " \x85 <|endoftext|> don't",
        "x" * 3000,
        "same line here\n" * 40,
        prose(3, 30_000),
        "### $$$ " * 30,
    ]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "q", 1, 2, 3, "d", 4) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[5:7], SCHEMA)


@pytest.fixture(scope="module")
def unique(spark, odd):
    return odd.dropDuplicates(["doc_id"])


def test_counts_of_quality_rules(spark, odd):
    for row in quality_rules.judge(spark, odd, into="rated").collect():
        text, s = row.text or "", row.rated
        words = [w for w in text.encode().split()]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert s.n_words == len(words)
        assert s.word_chars == sum(len(w.decode()) for w in words)
        assert s.n_repeat_words == len(covered)
        assert s.n_dup_lines == len(lines) - len(set(lines))
        assert s.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (s.base_failed and s.kept)


def test_quality_rules_agree_with_labels(spark, sf001):
    rated = quality_rules.rate_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.1


def test_long_clean_texts_are_kept(spark, sf001):
    """Made-up prose of 60,000 words from a vocabulary of 8,000: most words come again, though seldom soon."""
    long = " ".join(f"{WORDS[i % len(WORDS)]}{chr(97 + i // 18 % 26)}{chr(97 + i // 468)}" for i in np.random.default_rng(4).integers(0, 8000, 60_000))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    both = docs.union(spark.createDataFrame([(-1, long)], "doc_id bigint, text string"))
    assert quality_rules.keep_good(spark, both).filter("doc_id = -1").count() == 1


def test_byte_pairs_match_the_library_and_decode_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, own = LibraryTokenizer.from_file(path), bpe.Tokenizer(bpe.read_vocabulary())
    texts = [t or "" for t in odd_texts()] + [f"a{chr(c)} {chr(c)}1" for c in range(1, 0x3000, 7)]
    for text, ids in zip(texts, own.encode_all(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_archives_hold_every_page_once(spark, scratch_dir):
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>é</p>", "<p>a</p>", ""]
    pages = spark.createDataFrame(
        [(i, f"http://x.example/{i} \n", h) for i, h in enumerate(html)] + [(2, "http://x.example/2 \n", "<p>a</p>")],
        "page_id bigint, url string, html string",
    )
    warc.write_archives(spark, pages, f"{scratch_dir}/archive", file_bytes=400)
    rows = warc.read_archives(spark, f"{scratch_dir}/archive").orderBy("page_id", "record_type").collect()
    assert [r.page_id for r in rows] == [0, 1, 2, 2, 3, 4, 5, 6]
    first = {}
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if payload in first else ("response", None))
        first.setdefault(payload, r.page_id)


def test_archives_are_the_same_files_on_every_run(spark, scratch_dir):
    html = lambda i: None if i % 50 == 0 else f"<p>{i % 900}</p>" * 400
    rows = [(None if i % 97 == 0 else i * 7 - 3000, f"http://x.example/{i}", html(i)) for i in range(3000)]
    rows += [(-(1 << 63), "http://x.example/least", "a"), (2**63 - 1, "http://x.example/most", "b")]
    schema, before = "page_id bigint, url string, html string", spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for run, (order, partitions) in enumerate([(1, 3), (-1, 7)]):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            pages, folder = spark.createDataFrame(rows[::order], schema).repartition(partitions), f"{scratch_dir}/archive-{run}"
            listed = warc.write_archives(spark, pages, folder, file_bytes=20_000).select("file", "records", "bytes").collect()
            files = {r.file: hashlib.sha256(open(f"{folder}/{r.file}", "rb").read()).hexdigest() for r in listed}
            runs.append((sorted(map(tuple, listed)), files))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]
    assert sum(records for _, records, _ in runs[0][0]) == len(rows)
    assert len({name.split("-")[1] for name in runs[0][1]}) > 2 and any(name.endswith("-000001.warc.gz") for name in runs[0][1])


def test_a_row_belongs_to_the_shard_of_its_id(spark):
    for borders in ([], [5], [-4, 0, 3, 9, 10], list(range(-500, 500, 7))):
        ids = range(-510, 510)
        got = spark.range(-510, 510).select(F.col("id").alias("page_id"), F.lit("").alias("html"), F.lit("").alias("url"))
        shards = [r[0] for r in got.select(warc.shard_of(borders), "page_id").orderBy("page_id").collect()]
        assert shards == [sum(b <= i for b in borders) for i in ids]


def test_archives_of_an_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(spark, pages, f"{scratch_dir}/empty")
    assert warc.read_archives(spark, f"{scratch_dir}/empty").count() == 0


def test_mix_reaches_its_targets(spark, sf001):
    rows = mixing.mix_documents(spark, sf001)
    again = mixing.mix_documents(spark, sf001)
    assert rows.exceptAll(again).count() == 0
    assert rows.filter("taken > 3 * size").count() == 0
    names = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source")
    by_source = rows.join(names, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")
    )
    found = by_source.orderBy(F.col("source").isNull(), "source").collect()
    total, open_ = sum(r.size for r in found), dict(enumerate(found))
    weights, targets, left = [(5, 2, 1)[i % 3] for i in range(len(found))], {}, sum(r.size for r in found)
    while True:  # share, stop those above three times their size, share the rest again
        level = left / sum(weights[i] for i in open_)
        full = [i for i, r in open_.items() if weights[i] * level > 3 * r.size]
        if not full:
            break
        for i in full:
            targets[i] = 3 * open_.pop(i).size
            left -= targets[i]
    targets |= {i: weights[i] * level for i in open_}
    assert sum(targets.values()) == pytest.approx(total)
    for i, r in enumerate(found):
        assert r.target == pytest.approx(targets[i])
        assert abs(r.taken - r.target) <= 2 * mixing.BLOCK_WORDS


def test_mix_stops_small_sources_and_keeps_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, "d", "a", 10) for i in range(3)] + [(i, "d", "b", 1000) for i in range(3, 40)] + [(99, "d", None, 0)],
        "doc_id bigint, doc string, source string, `size` bigint",
    )
    rows = {r.doc_id: r for r in mixing.mix(spark, docs).collect()}
    assert len(rows) == 41 and rows[99].taken == 0
    assert all(rows[i].target == 90 and rows[i].taken == 30 for i in range(3))


def test_license_notices_are_found_whole_or_nearly_whole(spark):
    texts = ["x y z " * 9 + "Licensed under the Apache License, Version 2.0. " + "q w e " * 9,
             "This work is licensed under the GNU General Public License, version 3.", "licensed under nothing", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()}
    assert found == {(0, "Apache-2.0"), (1, "GPL-3.0")}


def test_license_texts_headers_tags_and_altered_notices_are_found():
    finder = licenses.Finder(licenses.templates(), 0.8)
    found = lambda text: {name for name, *_ in finder.find(text)}
    for name, text in licenses.templates():
        assert found(f"some code {text} more code") == {name}
        assert found("# " + text.replace("\n", "\n# ")) == {name}
    assert found("Licensed under the MIT License") == found("Released with the MIT licence") == {"MIT"}
    assert found("distributed under the terms of the GNU GPL v3") == {"GPL-3.0"}
    assert found("// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\n") == {"MIT", "Apache-2.0", "GPL-2.0-only"}
    assert found("/* SPDX-License-Identifier: MIT */ int main(void) { return 0; }") == {"MIT"}
    assert found("SPDX-License-Identifier: ISC and this is prose") == {"ISC"} and not found("SPDX-License-Identifier: */ int x;")
    assert not found("The MIT License is short. The GNU Affero General Public License, version 3, is long.")


def test_licenses_match_brute_force_containment():
    """Templates made up for this test, whole or with words changed, against every stretch of a text."""
    made_up = {f"L{k}": prose(200 + k, 40) for k in range(4)}
    finder = licenses.Finder(list(made_up.items()), 0.8, named=False)
    grams = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    pick, both = np.random.default_rng(3), Counter()
    for name, template in list(made_up.items()) * 15:
        words = template.split()
        for i in pick.integers(0, len(words), pick.integers(0, 4)):
            words[i] = "changed"
        words = [*prose(int(pick.integers(1000)), 30).split(), *words, *prose(int(pick.integers(1000)), 30).split()]
        own, span = set(grams(template.split())), len(grams(template.split())) * 5 // 4
        held = max(len(own & set(grams(words)[i : i + span])) for i in range(len(words)))
        got = {n: share for n, share, _ in finder.find(" ".join(words))}
        assert got == ({name: held / len(own)} if held >= 0.8 * len(own) else {})
        both[bool(got)] += 1
    assert min(both[True], both[False]) > 5


def test_bands_retrieve_every_template_from_altered_copies_anywhere_in_a_text():
    """Texts of made-up words around copies whose words are partly replaced, so that about 0.8 of the shingles stay."""
    finder, pick = licenses.Finder(licenses.templates(), 0.8), np.random.default_rng(3)
    noise = lambda n: [f"w{i}" for i in pick.integers(0, 1 << 30, n)]
    for number, (_, text) in enumerate(licenses.templates()):
        for before in (0, 77, 20_011):
            words = text.split()
            for i in range(13, len(words), 27):
                words[i] = f"altered{i}"
            mixed = " ".join([*noise(before), *words, *noise(before // 2)])
            grams = licenses.shingle_hashes(finder.hashes.of(licenses.words_of(mixed)), licenses.SHINGLE)
            assert number in finder.bands.retrieved(grams)
    assert finder.bands.retrieved(licenses.shingle_hashes(finder.hashes.of(licenses.words_of(" ".join(noise(50_000)))), 5)) == []
    assert list(licenses.Finder([("none", " ")], 0.8, named=False).find("a b c d e f")) == []


def test_many_tags_take_time_in_proportion():
    finder = licenses.Finder(licenses.templates(), 0.8)
    start = time.perf_counter()
    assert [r[0] for r in finder.find("// SPDX-License-Identifier: MIT\n" * 16_000)] == ["MIT"]
    assert time.perf_counter() - start < 5


def test_classifier_on_held_out_labels(spark, sf001):
    rows = classifier.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    held = rows.filter("held_out").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in held.doc_id)
    assert (held.predicted == held.quality).mean() > 0.95
    assert held.score.between(0, 1).all()


def test_shards_weigh_the_same_and_have_no_gaps(spark, sf001):
    rows = sharding.shard_documents(spark, sf001).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.min()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_copies_stay_in_one_shard_while_they_fit(spark):
    """Made-up texts: copies that are 3 % of the corpus, copies that are 20 %, and others."""
    text = "text number {:05}".format  # of one length, so that bytes, words and rows fill a shard together
    texts = [text(1)] * 300 + [text(2)] * 2000 + [text(10 + i) for i in range(7700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sharding.deal(spark, docs).toPandas().sort_values("doc_id")
    assert rows["shard"][rows.doc_id < 300].nunique() == 1
    assert rows["shard"][rows.doc_id.between(300, 2299)].nunique() == 4
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def test_repeated_passages_match_brute_force(spark, unique):
    cut = {r.doc_id: r.runs for r in repeats.covered_runs(spark, unique).collect()}
    seen: set[bytes] = set()
    for row in unique.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(windows)
        kept, n, _ = repeats.cut(row.text, cut.get(row.doc_id))
        assert n == gone.sum() and kept == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_near_vectors_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((40, 32))
    data = [*(centres[i % 40] + 0.1 * pick.standard_normal(32) for i in range(400))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(400 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    matrix = vectors.unit(np.array(data))
    near = matrix @ matrix.T >= 0.95
    assert [found[i].n_links for i in range(400)] == (near.sum(1) - 1).tolist()
    assert [found[400 + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_near_vectors_are_found_among_many_copies(spark):
    """1,000 pairs just above the threshold, each vector 20 times."""
    pick = np.random.default_rng(8)
    a, b = vectors.unit(pick.standard_normal((1000, 64))), pick.standard_normal((1000, 64))
    b = vectors.unit(b - (a * b).sum(1, keepdims=True) * a)
    data = np.stack([a, 0.951 * a + np.sqrt(1 - 0.951**2) * b], 1).reshape(2000, 64)
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "i bigint, embedding array<double>")
    rows = once.crossJoin(spark.range(20)).selectExpr("20 * i + id AS vec_id", "embedding")
    found = vectors.near_vectors(spark, rows).toPandas()
    assert (found.n_links == 39).all() and (found.component_id == found.vec_id // 40 * 40).all()


def test_vectors_with_a_common_direction_keep_their_links(spark):
    """Like text embeddings: 20,000 vectors with a mean cosine of 0.77, half of them with a partner near the threshold."""
    pick = np.random.default_rng(9)
    common = vectors.unit(pick.standard_normal((1, 64)))
    a = vectors.unit(common + 0.55 * vectors.unit(pick.standard_normal((10_000, 64))))
    b = pick.standard_normal(a.shape)
    b = vectors.unit(b - (a * b).sum(1, keepdims=True) * a)
    data = np.stack([a, 0.952 * a + np.sqrt(1 - 0.952**2) * b], 1).reshape(20_000, 64)
    assert 0.7 < float((vectors.unit(data)[::7] @ vectors.unit(data)[3]).mean()) < 0.8
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = vectors.near_vectors(spark, rows).toPandas()
    exact = sum(int((data[i : i + 2000] @ data.T >= 0.95).sum()) for i in range(0, 20_000, 2000)) - 20_000
    assert 0.99 * exact <= found.n_links.sum() <= exact


def test_a_filter_by_ids_loses_none(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'t' AS text").union(spark.sql("SELECT NULL, 'u'"))
    ids = docs.filter("doc_id % 50 = 0 OR doc_id IS NULL").select("doc_id")
    near, rest = split_by_ids(docs, ids, "doc_id")
    assert near.count() + rest.count() == 5001 and near.columns == ["doc_id", "text"]
    assert rest.join(ids, rest.doc_id.eqNullSafe(ids.doc_id)).isEmpty() and near.count() < 150
    assert split_by_ids(docs, ids.limit(0), "doc_id")[0].isEmpty()


def test_similar_sets_match_brute_force(spark, unique):
    for words, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: r for r in similar_sets.similar_documents(spark, unique, words, percent).collect()}
        sets = {}
        for row in unique.collect():
            own = (row.text or "").encode().lower().split()
            n = min(words, len(own))
            sets[row.doc_id] = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            assert found[row.doc_id].n_shingles == len(sets[row.doc_id])
        group = {i: i for i in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        assert {i: found[i].component_id for i in found} == group


def test_similar_sets_of_every_size_share_a_key():
    """Pairs just above the threshold, with their differences on either side."""
    pick = np.random.default_rng(6)
    for percent in (80, 90):
        for union in range(2, 60):
            apart = (100 - percent) * union // 100
            for left in range(apart + 1):
                for _ in range(20):
                    both = pick.integers(0, 2**63, union).astype(np.uint64)
                    a, b = both[left:], np.delete(both, slice(left, apart))
                    assert np.intersect1d(similar_sets.group_keys(a, percent), similar_sets.group_keys(b, percent)).size


def test_short_similar_texts_are_linked(spark):
    texts = {}
    for i in range(40):  # nine words and the same with one more, eight words and the same with one more
        words = prose(100 + i, 10).split()
        texts |= {4 * i: words[:9], 4 * i + 1: words, 4 * i + 2: ["x", *words[1:8]], 4 * i + 3: ["x", *words[1:9]]}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in similar_sets.similar_documents(spark, docs).collect()}
    assert all(found[i + 1] == found[i] for i in range(0, 160, 2))


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    a, b, c = prose(1, 30), prose(2, 30), prose(3, 30)
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, c), (None, a), (4, None), (4, None)]
    kept = similar_sets.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (3, b), (None, c), (None, a), (4, None)])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    found = components(spark, spark.createDataFrame(links, "a bigint, b bigint").repartition(8)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


@pytest.mark.parametrize(
    "step",
    [
        quality_rules.keep_good,
        similar_sets.one_of_each,
        repeats.without_repeats,
        mixing.mixed_documents,
        bpe.encode_documents,
        lambda spark, docs: licenses.find_notices(docs),
        sharding.deal,
        similar_sets.similar_documents,
    ],
)
def test_odd_and_empty_tables_pass_through(spark, odd, step):
    """Missing values, repeated rows, no rows, and columns named like the operators' own."""
    out = step(spark, odd)
    if "doc" in out.columns:
        assert {c: t for c, t in odd.dtypes if c != "text"}.items() <= dict(out.dtypes).items()
        assert {r.doc for r in out.collect()} <= {"d"}
    else:
        out.collect()
    assert step(spark, odd.limit(0)).count() == 0

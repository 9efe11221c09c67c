"""License texts, headers, one-line notices and SPDX tags in running text.

Full texts and standard headers are templates of five-word shingles.  MinHash
bands over overlapping windows of a text say which templates it may hold; those
are compared shingle by shingle, and one counts as found where a stretch about
as long as itself holds enough of them.

One-line notices are a license's name after words such as "licensed under the".
The name has to be there; some of the words before it may differ.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.common import WordHashes, mix64, shingle_hashes
from reelhouse.sources.tables import read_table

SHINGLE = 5
FOUND = "doc_id bigint, license string, containment double, first_word bigint"
TEXTS = Path(__file__).with_name("license_texts")

# A tag's expression: identifiers, perhaps with an exception, joined by AND and OR, in any brackets.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*", re.IGNORECASE)
OPEN, CLOSE = re.compile(r"(?:[ \t]*\()*+[ \t]*"), re.compile(r"(?:[ \t]*\))*+")
IDENTIFIER = re.compile(r"(?:DocumentRef-[A-Za-z0-9.-]+:)?[A-Za-z0-9][A-Za-z0-9.-]*\+?")
EXCEPTION = re.compile(r"[ \t]+WITH[ \t]+[A-Za-z0-9.-]+")
JOINED = re.compile(r"[ \t]+(?:AND|OR)(?=[ \t(])")

# What the Free Software Foundation asks to put at the start of each file.
GRANT = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
NO_WARRANTY = (
    " {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
GNU = [
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]
LEADS = [f"{verb} {rest}".split() for verb, rest in product(VERBS, ["under", "under the", "under the terms of the"])]
LEADS.append("this work is licensed under the".split())


def spdx(family: str, version: str) -> str:
    return f"{family}-{version}" if "." in version else f"{family}-{version}.0"


def templates() -> list[tuple[str, str]]:
    """Full texts and standard headers, each with its SPDX identifier."""
    out = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    out += [("Apache-2.0", APACHE), ("MPL-2.0", MOZILLA)]
    for family, name, versions in GNU:
        for version, work in product(versions, ("This program", "This library")):
            out += [(spdx(family, version), form.format(work, name, version)) for form in (GRANT, GRANT + NO_WARRANTY)]
    return out


def names() -> list[tuple[str, str]]:
    """The names that one-line notices use, each with its SPDX identifier."""
    out = [("MIT", "MIT License"), ("MIT", "MIT/X11 License"), ("ISC", "ISC License"), ("Zlib", "zlib License")]
    for n in "23":
        out += [(f"BSD-{n}-Clause", f"{a} License") for a in (f"BSD {n}-Clause", f"BSD-{n}-Clause", f"{n}-Clause BSD")]
    out += [("BSD-3-Clause", f"{a} BSD License") for a in ("New", "Modified")]
    out += [("BSD-2-Clause", "Simplified BSD License"), ("Apache-2.0", "Apache-2.0 License"), ("Apache-2.0", "Apache 2.0 License")]
    families = [("Apache", "Apache License", ("2.0",)), ("MPL", "Mozilla Public License", ("1.1", "2.0")), *GNU]
    for family, name, versions in families:
        for version, long in product(versions, (name, family, f"GNU {family}")):
            numbers = {version, spdx("", version)[1:]}
            for number in numbers:
                out += [(spdx(family, version), f"{long} {v}{number}") for v in ("", "v", "v ", "version ")]
                out += [(spdx(family, version), f"version {number} of the {long}"), (spdx(family, version), f"{long}v{number}")]
    for (short, long), version in product(CREATIVE_COMMONS.items(), ("2.0", "2.5", "3.0", "4.0")):
        forms = (f"CC {short}", f"CC-{short}", f"Creative Commons {long}")
        out += [(f"CC-{short}-{version}", f"{form} {version}") for form in forms]
        out += [(f"CC-{short}-{version}", f"CC-{short}-{version}"), (f"CC-{short}-{version}", f"Creative Commons {long} International {version}")]
    return out


def tagged(text: str) -> Iterator[tuple[int, str]]:
    """The place of each SPDX tag with each license of its expression; words after the expression are none."""
    for tag in TAG.finditer(text):
        at = tag.end()
        while True:
            name = IDENTIFIER.match(text, OPEN.match(text, at).end())
            if not name:
                break
            yield tag.start(), name[0].rstrip(".-")
            end = (EXCEPTION.match(text, name.end()) or name).end()
            more = JOINED.match(text, CLOSE.match(text, end).end())
            if not more:
                break
            at = more.end()


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without the marks that differ between copies of a notice."""
    data = (text or "").encode().lower().translate(None, b".,;:\"'()*#/<>")
    return data.replace(b"licence", b"license").split()


def densest(at: np.ndarray, kinds: np.ndarray, span: int) -> tuple[int, int, int]:
    """The most distinct kinds within `span` places, and the first and last place of that stretch."""
    best, low, held = (0, 0, 0), 0, {}
    at, kinds = at.tolist(), kinds.tolist()
    for place, kind in zip(at, kinds):
        held[kind] = held.get(kind, 0) + 1
        while place - at[low] >= span:
            held[kinds[low]] -= 1
            if not held[kinds[low]]:
                del held[kinds[low]]
            low += 1
        if len(held) > best[0]:
            best = (len(held), at[low], place)
    return best


def stretch(length: int) -> int:
    """The places that a copy of a template may take, words put in between included."""
    return length + length // 4


class Bands:
    """Which templates a text may hold, by MinHash over overlapping windows.

    Each template is looked for in windows of its own size: runs of blocks, one
    block apart, long enough that any stretch with a copy lies whole in one.  Such
    a window and the template have a known least similarity.  Bands have one row,
    as there are few templates and what they retrieve is verified; there are so
    many that a copy goes unnoticed with a chance of at most MISSED.
    """

    MISSED = 1e-6
    CHUNK = 1 << 14
    MARKS = 20

    def __init__(self, templates: list[tuple[str, np.ndarray, int]], least: float):
        # (places in a block, blocks in a window) -> the fewest shingles that a text with such a template has
        self.windows: dict[int, dict[int, float]] = {}
        similarity = 1.0
        for _, grams, length in templates:
            span = stretch(length)
            block = 1 << max(0, (span // 4).bit_length() - 1)
            blocks = -(-(span + block - 1) // block)
            fewest = least * len(grams)
            sizes = self.windows.setdefault(block, {})
            sizes[blocks] = min(sizes.get(blocks, fewest), fewest)
            similarity = min(similarity, fewest / (blocks * block + len(grams) - fewest))
        bands = math.ceil(math.log(self.MISSED) / math.log1p(-min(similarity, 0.999)))
        seeds = mix64(np.arange(1, 2 * bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.flips, self.factors = seeds[:bands, None], seeds[bands:, None] | np.uint64(1)
        self.owners: dict[int, set[int]] = {}
        for number, (_, grams, _) in enumerate(templates):
            for value in self.ordered(grams).min(axis=1).tolist():
                self.owners.setdefault(value, set()).add(number)
        self.marked = np.zeros(1 << self.MARKS, bool)
        self.marked[np.array(list(self.owners), np.uint64) >> np.uint64(64 - self.MARKS)] = True

    def ordered(self, grams: np.ndarray) -> np.ndarray:
        """The shingles' ranks in the random order of each band."""
        return (grams[None, :] ^ self.flips) * self.factors

    @staticmethod
    def halved(blocks: np.ndarray) -> np.ndarray:
        """The minima of blocks twice as long; an odd one out stays as it is."""
        out = blocks[:, ::2].copy()
        pairs = blocks.shape[1] // 2
        np.minimum(out[:, :pairs], blocks[:, 1::2], out=out[:, :pairs])
        return out

    def retrieved(self, grams: np.ndarray) -> list[int]:
        sizes = {b: [m for m, fewest in ms.items() if fewest <= len(grams)] for b, ms in self.windows.items()}
        sizes = {b: ms for b, ms in sizes.items() if ms}
        if not sizes:
            return []
        block, parts = min(sizes), []
        for start in range(0, len(grams), max(self.CHUNK, block)):
            part = self.ordered(grams[start : start + max(self.CHUNK, block)])
            for _ in range(block.bit_length() - 1):
                part = self.halved(part)
            parts.append(part)
        blocks, found = np.concatenate(parts, axis=1), set()
        while block <= max(sizes):
            for size in sizes.get(block, ()):
                n = max(blocks.shape[1] - size + 1, 1)
                least = blocks[:, :n].copy()
                for i in range(1, min(size, blocks.shape[1])):
                    np.minimum(least, blocks[:, i : i + n], out=least)
                for value in np.unique(least[self.marked[least >> np.uint64(64 - self.MARKS)]]).tolist():
                    found |= self.owners.get(value, set())
            blocks, block = self.halved(blocks), 2 * block
        return sorted(found)


class Finder:
    def __init__(self, texts: list[tuple[str, str]], least: float, named: bool = True):
        self.hashes, self.least = WordHashes(), least
        self.templates = []
        for name, text in texts:
            grams = shingle_hashes(self.hashes.of(words_of(text)), SHINGLE)
            if len(grams):
                self.templates.append((name, np.unique(grams), len(grams)))
        self.bands = Bands(self.templates, least)
        self.names: dict[bytes, list[tuple[str, list[bytes]]]] = {}
        self.named = named
        for name, text in names() if named else []:
            words = words_of(text)
            self.names.setdefault(words[0], []).append((name, words))
        self.leads = [[word.encode() for word in lead] for lead in LEADS]
        self.starts = self.hashes.of(list(self.names))

    def long_ones(self, hashes: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
        grams = shingle_hashes(hashes, SHINGLE)
        for number in self.bands.retrieved(grams):
            name, template, length = self.templates[number]
            kinds = np.minimum(np.searchsorted(template, grams), len(template) - 1)
            at = np.flatnonzero(template[kinds] == grams)
            if len(at) >= self.least * len(template):
                n, first, last = densest(at, kinds[at], stretch(length))
                if n >= self.least * len(template):
                    yield n + SHINGLE - 1, n / len(template), name, first, last + SHINGLE

    def short_ones(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
        for at in np.flatnonzero(np.isin(hashes, self.starts)).tolist():
            for name, own in self.names.get(words[at], []):
                if words[at : at + len(own)] != own:
                    continue
                for lead in self.leads:
                    start = at - len(lead)
                    held = [i for i, word in enumerate(lead, start) if i >= 0 and words[i] == word]
                    n, total = len(held) + len(own), len(lead) + len(own)
                    if 2 * len(held) >= len(lead) and n >= self.least * total:
                        yield n, n / total, name, held[0], at + len(own)

    def find(self, text: str | None) -> Iterator[tuple[str, float, int]]:
        """Each license found in a text with its best containment and the word it begins at."""
        words = words_of(text)
        if not words:
            return
        hashes = self.hashes.of(words)
        # Licenses share passages; where several match, the one with most words in common names the place.
        taken: list[tuple[str, int, int]] = []
        best: dict[str, tuple[float, int]] = {}
        for _, share, name, first, end in sorted([*self.long_ones(hashes), *self.short_ones(words, hashes)], key=lambda x: (-x[0], -x[1], x[2:])):
            if any(name != other and 2 * (min(end, e) - max(first, f)) > end - first for other, f, e in taken):
                continue
            taken.append((name, first, end))
            if share > best.get(name, (0.0, 0))[0]:
                best[name] = (share, first)
        place, counted = 0, 0
        for start, name in tagged(text) if self.named else ():
            # Words are counted on from the tag before, and the tag is no part of a word that began before it.
            place, counted = place + len(words_of(text[counted:start])), start
            best.setdefault(name, (1.0, place))
        for name, (share, first) in best.items():
            yield name, share, first


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """A row for each document and license found: doc_id, license, containment and the word it begins at.

    A text or header counts when the document holds at least `least` of its
    shingles in one place, a one-line notice when it holds that share of its
    words, and an SPDX tag always, for each license it names.  Missing and empty
    texts hold none; repeated rows repeat theirs.  With `notices`, texts by name,
    only those are looked for.
    """
    texts = list(notices.items()) if notices else templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(texts, least, named=not notices)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            yield found(ids, ((i, *row) for i, text in enumerate(batch["text"]) for row in finder.find(text.as_py())))

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def found(ids: list[int], rows: Iterator[tuple[int, str, float, int]]) -> pa.RecordBatch:
    columns = list(zip(*((ids[i], *rest) for i, *rest in rows))) or [[], [], [], []]
    kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "license", "containment", "first_word"]
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return find_notices(read_table(spark, tables_dir, "documents"))

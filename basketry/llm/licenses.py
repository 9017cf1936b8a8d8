"""Licence scans with a positional index of rare words.

Licences are known by their names and by passages of their notices and terms. The index
holds the rarest words of each passage's key phrase, with their places. A file's rarest
licence words are looked up first: each tells where a passage would have to start, and
only starts on which all its indexed words agree are left. A passage counts if its
key phrase stands there word for word, and most of its other words at their places.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks


class Notice(NamedTuple):
    """A passage that licensed files carry, and the phrase in it that must stand word for word."""

    label: str
    words: str
    key: str


#: The names by which files refer to a licence.
NAMES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)
#: Longer names, and passages of notices and terms. A licence's passages are apart, so that text filled in between them moves nothing.
NOTICES = (
    Notice("agpl", "affero general public license", "affero general public license"),
    Notice("lgpl", "lesser general public license", "lesser general public license"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "not use this file except in compliance with the license"),
    Notice(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "distributed under the License is distributed on an AS IS BASIS",
    ),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice(
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "must retain the above copyright notice, this list of conditions",
    ),
    Notice(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "in binary form must reproduce the above copyright notice",
    ),
    Notice(
        "gpl",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "this software for any purpose with or without fee is hereby granted",
    ),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "to any person obtaining a copy of this software"),
    Notice(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "shall be included in all copies or substantial portions of the Software",
    ),
    Notice(
        "mit",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
        "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM",
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.", "free and unencumbered software released into the public domain"),
    Notice(
        "zlib",
        "In no event will the authors be held liable for any damages arising from the use of this software.",
        "will the authors be held liable for any damages",
    ),
)
#: Words of a key phrase that are indexed, the rarest first.
INDEXED_WORDS = 3
#: A notice needs this share of its words at their places.
LEAST_SHARE = 0.8
#: Upper-case ASCII becomes lower case; what is neither a digit, a letter nor beyond ASCII separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "struct<n_words:long,places:array<long>,base_labels:array<string>,labels:array<string>,score:double>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def notice_words() -> frozenset[bytes]:
    return frozenset(w for notice in (*NAMES, *NOTICES) for w in words_of(notice.words))


def count_texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a partition each word of the notices occurs; the null word counts all texts."""
    wanted, counts = notice_words(), defaultdict(int)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            for text in block:
                counts[None] += 1
                for word in wanted.intersection(words_of(text)):
                    counts[word] += 1
    words = [w and w.decode() for w in counts]
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


class NoticeIndex:
    """Notices by the rarest words of their key phrases, with each word's place."""

    def __init__(self, rarity: dict[bytes, float]):
        self.notices = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate((*NAMES, *NOTICES)):
            words, key = words_of(notice.words), words_of(notice.key)
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.notices.append((notice.label, words, at, key, number < len(NAMES)))
            # The key phrase has to be there in full, so no place of the notice lacks one of these words.
            for i in sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:INDEXED_WORDS]:
                self.postings[key[i]].append((number, at + i))
        self.rarest_first = sorted(self.postings, key=lambda w: (-rarity[w], w))

    def starts(self, words: list[bytes]) -> dict[int, set[int]]:
        """Where each notice would have to start by all of its indexed words."""
        present = self.postings.keys() & set(words)
        places: dict[bytes, list[int]] = {word: [] for word in present}
        for i, word in enumerate(words) if present else ():
            if word in present:
                places[word].append(i)
        agreed: dict[int, set[int]] = {}
        for word in self.rarest_first:
            for number, offset in self.postings[word]:
                known = agreed.get(number)
                if known is None:
                    agreed[number] = {i - offset for i in places.get(word, ())}
                elif known:
                    known.intersection_update([i - offset for i in places.get(word, ())])
        return agreed

    def scan(self, text: str) -> dict:
        words = words_of(text)
        places, base, labels, best = [], set(), set(), 0.0
        for number, starts in self.starts(words).items():
            label, notice, at, key, is_name = self.notices[number]
            for start in starts:
                if start + at < 0 or words[start + at : start + at + len(key)] != key:
                    continue
                share = sum(0 <= j < len(words) and words[j] == w for j, w in enumerate(notice, start)) / len(notice)
                if share >= LEAST_SHARE:
                    labels.add(label)
                    best = max(best, share)
                    if is_name:
                        places.append(start)
                        base.add(label)
        return {"n_words": len(words), "places": sorted(places), "base_labels": sorted(base), "labels": sorted(labels), "score": best}


def scan_licenses(texts: DataFrame, text: str = "text", into: str = "license") -> DataFrame:
    """Add column ``into``: what the text says about its licence.

    ``n_words`` counts the text's words; ``places`` are the words, from 0, at which a
    licence is named, and ``base_labels`` those licences; ``labels`` also has the licences
    recognised by other notices. ``score`` is the share of the best notice's words that
    stand at their places. Null and empty texts have no words and labels and score 0. A
    column that is already named ``into`` is replaced. How rare a word is, is counted over
    all texts.
    """
    counts = texts.select(text).mapInArrow(count_texts_with, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = {row.word: row.n for row in counts.collect()}
    rarity = {w: math.log((1 + known.get(None, 0)) / (1 + known.get(w.decode(), 0))) for w in notice_words()}

    @F.arrow_udf(returnType=FOUND)
    def scan(column: pa.Array) -> pa.Array:
        index = NoticeIndex(rarity)
        strings = pa.list_(pa.string())
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base_labels", strings), ("labels", strings), ("score", pa.float64())])
        return pa.array([index.scan(x) for block in text_blocks(column) for x in block], kind)

    return texts.withColumn(into, scan(F.col(text)))

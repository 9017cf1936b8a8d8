"""Collocations against plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from basketry.llm import phrases
from basketry.llm.phrases import find_collocations

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, least=10, most=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * frequent[q]}
        ranked = []
        for p in frequent.keys() - inner:
            a = f[p]
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(1)
    words = ["The", "the", "of", "éa", "ÉA", "x\x00y", "a-b", "　", *(f"w{i}" for i in range(40))]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "\r\n", ","]) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    odd = [None, "", " ", "...", "one", "new york city " * 3000, "new york\vcity", "in new york " * 40, "A b. " * 30]
    return [(rng.choice(["en", "de", None, "und"]), text) for text in [*texts, *odd]]


def collected(spark, rows, **options):
    table = spark.createDataFrame([(*row, 0, "kept") for row in rows], "lang string, text string, n long, phrase string")
    return sorted(tuple(r) for r in find_collocations(table.repartition(3), **options).collect())


def test_collocations(spark):
    rows = made_up_rows()
    assert collected(spark, rows) == plain_collocations(rows)
    assert collected(spark, rows, most=7) == plain_collocations(rows, most=7)
    assert collected(spark, [("en", None)]) == collected(spark, []) == []


def test_spilled_and_burst_containers_lose_nothing(monkeypatch):
    for name, value in {"STEP": 200, "VOCABULARY": 30, "CONTAINER": 50, "HELD": 400, "ID_BITS": 10, "SHIFTS": phrases.np.array([20, 10, 0])}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = [(lang or "und", text or "") for lang, text in made_up_rows()]
    counter = phrases.PhraseCounter(4)
    runs = [run for lang, text in rows for run in counter.count(lang, [text])] + list(counter.spill())
    assert len(runs) > 20
    whole = phrases.pa.Table.from_batches(runs)
    merged = [phrases.merge_runs(3, whole.filter(phrases.pc.equal(whole["partition"], i))) for i in range(4)]
    found = {(r["lang"], r["phrase"]): r["n"] for table in merged for r in table.to_pylist() if r["phrase"]}
    wanted = defaultdict(int)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", text.translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    wanted[lang, " ".join(words[i : i + size])] += 1
    assert found == {phrase: n for phrase, n in wanted.items() if n >= 3}


def test_more_partitions_hardly_add_to_the_runs():
    text = " ".join(random.Random(2).choices([f"w{i}" for i in range(500)], k=20_000))

    def spilled(partitions):
        counter = phrases.PhraseCounter(partitions)
        return sum(run.nbytes for run in [*counter.count("en", [text]), *counter.spill()])

    assert spilled(4096) < 1.5 * spilled(4)

"""Operators that compare or weigh many texts or vectors, against brute force. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import vector_dedup
from basketry.operators.components import connected_components
from basketry.llm.fingerprints import count_near, fingerprint_texts
from basketry.llm.mixing import mix_sources
from basketry.llm.text_dedup import find_near_duplicates, fit_rarity, weigh
from basketry.llm.vector_dedup import link_vectors


def classes_of(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """Smallest reachable node of each node."""
    least = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = classes_of(links, [x for link in links for x in link])
    del wanted[200]  # it is linked to nothing but itself
    assert found == wanted


def test_near_duplicate_texts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choices(words, k=200) for _ in range(30)]
    rows, groups = [], {}
    for i, text in enumerate(base):
        for copy in range(rng.randint(1, 5)):
            changed = list(text)
            if copy:
                changed[rng.randrange(200)] = "new"
            rows.append((len(rows), " ".join(changed)))
            groups[rows[-1][0]] = i
    first = {i: min(k for k, v in groups.items() if v == i) for i in range(30)}
    odd = [(1000, None), (1001, ""), (1002, "!?"), (1003, "!?"), (1004, "..."), (1005, "one two"), (1006, "One, two"), (None, "one two three"), (1007, "x " * 50_000), (0, rows[0][1])]
    table = spark.createDataFrame([(i, t, "kept") for i, t in [*rows, *odd]], "doc_id long, text string, digest string")
    found = find_near_duplicates(table).collect()
    assert len(found) == len(rows) + len(odd)
    wanted = {i: first[groups[i]] for i, _ in rows} | {1000: 1000, 1001: 1000, 1002: 1002, 1003: 1002, 1004: 1004, 1005: 1005, 1006: 1005, 1007: 1007, None: None}
    assert {r.doc_id: r.class_id for r in found} == wanted
    assert find_near_duplicates(table.limit(0)).count() == 0


def test_texts_that_repeat_a_part_are_near_duplicates(spark):
    texts = [[f"w{i}x{j}" for j in range(500)] for i in range(60)]
    rows = [(2 * i + k, " ".join(text + text[:100] * 20 * k)) for i, text in enumerate(texts) for k in (0, 1)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_rare_shingles_keep_their_weight_among_many(spark):
    common = " ".join(f"c{j}" for j in range(5))
    texts = spark.range(4000).select(F.concat(F.lit(common + " "), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda j: F.concat_ws("x", "id", j)), " ")).alias("text"))
    rarity = fit_rarity(texts)
    assert weigh([common], rarity)[2].tolist() == pytest.approx([1 + np.log(2) / np.log(65537)])
    own = weigh([" ".join(f"7x{j}" for j in range(1, 201))], rarity)[2]
    assert own == pytest.approx(np.full(196, 1 + np.log(4001) / np.log(65537)), rel=1e-4)


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 24))
    vectors = np.concatenate([c + rng.standard_normal((n, 24)) * 0.15 for c, n in zip(centres, rng.integers(1, 30, 60))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0, 2.0]), (9005, [2.0, 4.0]), (9006, []), (None, [1.0, 2.0])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    least = classes_of(list(zip(*np.nonzero(near))), range(len(rows)))
    assert all((found[i].n_links, found[i].component_id) == (near[i].sum(), least[i]) for i, _ in rows)
    assert [found[i].n_links for i in range(9000, 9007)] == [0, 0, 0, 0, 1, 1, 0]


def test_a_group_between_two_others_joins_them(spark):
    angles = np.radians(np.repeat([0, 30, 15], 10))
    rows = [(i, [float(np.cos(x)), float(np.sin(x))]) for i, x in enumerate(angles)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (19 if i < 20 else 29, 0) for i in range(30)}


def test_lost_pairs_show_beside_a_large_group_and_are_found_in_the_end(spark, monkeypatch):
    places = [0] * 300 + [i for i in range(1, 51) for _ in "ab"]
    rows = [(i, np.eye(51)[place].tolist()) for i, place in enumerate(places)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").checkpoint()
    large = spark.range(300).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    assert vector_dedup.measure_recall(vectors, large, 400) == pytest.approx(0.75)
    # A search in which no vectors ever meet.
    monkeypatch.setattr(vector_dedup, "planes_apart", lambda vectors, *_: vectors.select(F.col("id").alias("group"), "id"))
    monkeypatch.setattr(vector_dedup, "MOST_ROUNDS", 2)
    found = {r.id: (r.n_links, r.component_id) for r in link_vectors(vectors, "id", "vector").collect()}
    assert found == {i: (299, 0) if i < 300 else (1, i - i % 2) for i in range(400)}


def test_vectors_without_links_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "compare_all", lambda vectors: pytest.fail("all vectors were compared"))
    vectors = np.random.default_rng(11).standard_normal((5000, 32))
    vectors[4321] = vectors[17] * 1e200
    found = link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in found if r.n_links} == {17: 17, 4321: 17}
    assert len(found) == 5000 and {r.recall for r in found} == {1.0}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), " ".join(["w"] * rng.choice([0, 3, 50, 400]))) for i in range(600)]
    table = spark.createDataFrame([*rows, (700, "a", None), (701, "only empty", "")], "doc_id long, source string, text string")
    mixed = mix_sources(table).collect()
    assert len(mixed) == 602 and all(0 <= r.copies <= 2 for r in mixed)
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    sizes = {s: sum(r.size for r in mixed if r.source == s) for s in targets}
    # Sources by name, null last, weigh 5, 2, 1, 5, 2, 1; a target is its weight's share or twice the size.
    weights = dict(zip(["a", "b", "c", "d", "only empty", None], [5, 2, 1, 5, 2, 1]))
    level = max(t / weights[s] for s, t in targets.items())
    assert all(targets[s] == pytest.approx(min(2 * sizes[s], level * weights[s])) for s in targets)
    for source, target in targets.items():
        assert sum(r.size * r.copies for r in mixed if r.source == source) == pytest.approx(target, abs=25)  # half of a document of 50 words
    assert sorted(mixed, key=str) == sorted(mix_sources(table.repartition(5)).collect(), key=str)
    assert mix_sources(table.limit(0)).count() == 0


def test_fingerprints_of_similar_texts_are_near(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=120)) for _ in range(40)]
    rows = [None, "", "!", "one", *texts, *(t + " end" for t in texts), texts[0].upper()]
    prints = fingerprint_texts(spark.createDataFrame(list(enumerate(rows)), "id long, text string")).collect()
    bits = {r.id: r.fingerprint & (1 << 64) - 1 for r in prints}
    assert len(bits) == len(rows) and bits[0] == bits[1] == bits[2] == 0 and bits[4] == bits[len(rows) - 1]
    assert all((bits[4 + i] ^ bits[44 + i]).bit_count() < 12 for i in range(40))
    assert sum((bits[4 + i] ^ bits[5 + i]).bit_count() for i in range(39)) / 39 > 26
    close = [(x, v ^ flips) for x, v in bits.items() for flips in (0, 1, 7 << 40, 15 << 20)]
    signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for _, v in close], "fingerprint long")
    near = {r.fingerprint & (1 << 64) - 1: r.n_near for r in count_near(signed).collect()}
    assert all(n == sum((v ^ w).bit_count() <= 3 for _, w in close) for v, n in near.items())


def test_mix_can_shrink_a_source(spark):
    table = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.lit("w "), F.col("id").cast("int")).alias("text"))
    assert mix_sources(table, growth=0.5).agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == pytest.approx(0.5 * 299 * 150, rel=0.001)

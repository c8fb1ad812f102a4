"""Near-duplicate documents and vectors against brute force over all pairs; all rows are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from carepath.llm import embeddings as emb
from carepath.llm import simhash as sim


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain_simhash(text):
    words = []
    for word in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" "):
        if word:
            words.append(word)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Alpha", "bêta", "GAMMA", "delta", "ÉPSILON", "zeta", "eta", "theta"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 300]))) for _ in range(60)]
    near = [b + rng.choice(["", " eta", "\n", "\tzeta theta"]) for b in base for _ in range(3)]
    return [None, "", " \n\t", "one word", *base, *near, *[base[0]] * 40]


@pytest.mark.parametrize("common_part", [10, sim.COMMON_PART])
def test_groups_equal_all_pairs(spark, texts, common_part, monkeypatch):
    # At 10 only the texts repeated most often count as common, at the default all of so few rows do.
    monkeypatch.setattr(sim, "COMMON_PART", common_part)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r[0]: (r[1], r[2]) for r in sim.simhash_groups(
        spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    marks = {i: plain_simhash(t) for i, t, _ in rows}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    groups = components(marks, links)
    assert got == {i: (f"{marks[i]:016x}", groups[i]) for i in marks}
    assert any(marks[a] != marks[b] for a, b in links)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    marks = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(0, 300, 3):
        marks[i + 1] = marks[i] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)))
    planes = sim.bit_planes(marks)
    skip = np.packbits(np.tile(np.arange(planes.shape[1] * 64) >= 300, (300, 1)), axis=1, bitorder="little").view(np.uint64)
    q, lane = sim.within_radius(marks, planes, skip, radius)
    expected = {(i, j) for i in range(300) for j in range(300) if int(marks[i] ^ marks[j]).bit_count() <= radius}
    assert set(zip(q.tolist(), lane.tolist())) == expected


def test_hot_keys_split_without_losing_links(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(sim.simhash_groups(docs).collect())
    monkeypatch.setattr(sim, "MOST_PER_KEY", 2)
    monkeypatch.setattr(sim, "CELL_ROWS", 16)
    assert sorted(sim.simhash_groups(docs).collect()) == whole


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (None, "a b c d", 3), (7, "something else entirely", 4), (7, "something else entirely", 4)]
    kept = sim.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert sorted(r["component_id"] for r in kept.collect()) == [2, 3, 4, 4]
    assert kept.columns == ["doc_id", "text", "component_id"]


def test_empty_tables(spark):
    assert sim.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert emb.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def vectors():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((80, 16))
    near = np.repeat(base, 4, axis=0) + rng.standard_normal((320, 16)) * rng.uniform(0, .4, (320, 1))
    rows = [[float(x) for x in v.astype(np.float32)] for v in (*base, *near, *[near[0]] * 30, near[0] * 8)]
    return [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], *rows]


@pytest.mark.parametrize("most", [4096, 5])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(emb, "MOST_PER_KEY", most)
    rows = list(enumerate(vectors()))
    got = {r[0]: tuple(r)[1:] for r in emb.embedding_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.9999).collect()}
    x = np.array([v for _, v in rows[7:]], np.float64)
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    close = x @ x.T >= 0.95
    links = [(a + 7, b + 7) for a, b in zip(*np.nonzero(close)) if a != b]
    groups = components(range(len(rows)), links)
    n = {i: 0 for i in range(7)} | {i + 7: int(c) - 1 for i, c in enumerate(close.sum(axis=1))}
    assert got == {i: (n[i], groups[i], groups[i] == i) for i in n}

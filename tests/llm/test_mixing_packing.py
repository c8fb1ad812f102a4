"""Source mixes and packed sequences: targets, totals, limits and conflicts; all rows are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.llm import mixing
from carepath.llm.packing import best_fit, cut_text, pack_documents

SCHEMA = "doc_id long, text string, source string, size string"


def documents(n=900):
    rng = random.Random(2)
    rows = [(i, "w\t " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "é", None]), "") for i in range(n)]
    return rows + [(n, None, "a", ""), (n + 1, " \n ", "b", ""), (n + 2, "", "empty source", ""), (n + 3, "w " * 5000, "b", None)]


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, got = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(w[s] for s in open_)
        over = {s for s in open_ if level * w[s] > most * sizes[s]}
        if not over:
            return got | {s: level * w[s] for s in open_}
        for s in over:
            got[s] = most * sizes[s]
            left -= got[s]
        open_ -= over
    return got


@pytest.mark.parametrize("group", [128, 4])
def test_mix_meets_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    docs = spark.createDataFrame(documents(), SCHEMA)
    rows = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == r["copies"] * r["size"]
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in documents())
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").split()) for i, t, _, _ in documents()}
    targets = plain_targets(sizes)
    longest = {s: max(r["size"] for r in rows if r["source"] == s) for s in sizes}
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s]
    assert sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(repr, rows))


def test_chances_are_kept(spark):
    docs = spark.createDataFrame([(20 * s + i, "w " * (i + 1), f"s{s}", "") for s in range(80) for i in range(12)], SCHEMA)
    taken = Counter()
    for r in mixing.mix_sources(docs, weights=[1], share=0.5).collect():
        taken[r["doc_id"] % 20] += r["copies"]
    assert all(22 <= taken[i] <= 58 for i in range(12)), taken


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "p"), (2, "c", "x", "q"), (3, None, "x", "r")], SCHEMA)
    got = mixing.mixed_documents(docs, share=2.0).collect()
    assert sorted(r["size"] for r in got) == ["p", "p", "q", "q"] and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_packing_places_every_word_once(spark):
    rows = documents(300) + [(2000 + i, "same words here", "b", "") for i in range(40)]
    out = pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=100, per_source=3).collect()
    source = {i: s for i, _, s, _ in rows}
    length, bins = Counter(), defaultdict(list)
    for r in out:
        length[r["doc_id"]] += r["n_words"]
        if r["bin_id"] is not None:
            bins[r["bin_id"]].append(r)
    assert length == {i: len((t or "").split()) for i, t, _, _ in rows}
    for inside in bins.values():
        inside.sort(key=lambda r: r["bin_offset"])
        end = 0
        for r in inside:
            assert r["bin_offset"] == end
            end += r["n_words"]
        assert end <= 100
        assert max(Counter(source[r["doc_id"]] for r in inside).values()) <= 3
        assert sum(r["doc_id"] >= 2000 for r in inside) <= 1
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    rng = random.Random(4)
    sizes = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    clusters, sources = [rng.randint(0, 150) for _ in sizes], [rng.choice("abc") for _ in sizes]
    bins, _ = best_fit(sizes, clusters, sources, 100, 2)
    held = defaultdict(list)
    for n, b in enumerate(bins):
        room = {k: 100 - sum(sizes[i] for i in v) for k, v in held.items()}
        fits = [room[k] for k, v in held.items() if room[k] >= sizes[n] and all(clusters[i] != clusters[n] for i in v)
                and sum(sources[i] == sources[n] for i in v) < 2]
        assert (room[b] == min(fits)) if fits else b not in held
        held[b].append(n)


def test_part_numbers_of_a_huge_source(spark):
    hashes = [0, 1, -1, (1 << 63) - 1, -(1 << 63), 123456789012345678]
    rows = spark.createDataFrame([(h,) for h in hashes], "h long").select("h", mixing.part_number(F.col("h"), 1 << 24).alias("p")).collect()
    assert {r.h: r.p for r in rows} == {h: (h % (1 << 40)) * (1 << 24) >> 40 for h in hashes}


def test_pieces_are_the_text():
    text = " a  b\n c d\te f "
    assert cut_text(text, 2) == [" a  b\n ", "c d\t", "e f "] and cut_text("", 2) == [""] and cut_text("a b", 2) == ["a b"]

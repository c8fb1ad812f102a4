"""Toxicity, quality and main text on held-out rows; all texts and pages are made up for the tests."""

import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm.html_text import block_features, main_text, page_blocks, train
from carepath.llm.labelled_pages import labelled_pages
from carepath.llm.quality import quality_scores, rising_steps
from carepath.llm.toxicity import NearestExamples, calibration, telling_terms, term_counter, text_terms, toxicity_scores, without_toxic


def prose(rng, n):
    return " ".join("".join(rng.choices(["ba", "do", "ki", "le", "mu", "sé"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled():
    """Texts with invented insults and shouted ones, with both labels."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(600):
        toxic, good = rng.random() < 0.25, rng.random() < 0.6
        words = prose(rng, rng.randint(5, 200)).split()
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(["grumbolt", "snarfling", "zwackelig", "zwackelos"]))
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "clash"))
        labels.append((i, int(good), int(toxic)))
    return rows, labels


def test_toxic_texts_found(spark, labelled):
    rows, labels = labelled
    docs = spark.createDataFrame([*rows, (1000, None, ""), (1001, "", ""), (None, "grumbolt", "")], "doc_id long, text string, label string")
    known = spark.createDataFrame([*labels[:400], (7, 1, None), (None, 1, 1), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in toxicity_scores(docs, known).collect()}
    assert len(got) == 603 and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([(got[i]["score"] >= 0.5) == toxic for i, _, toxic in labels[400:]]) > 0.98
    assert got[1000]["score"] == got[1001]["score"] < 0.5 and got[1000]["evidence"] == []
    kept = without_toxic(docs, known)
    assert kept.columns == docs.columns and 1000 in [r[0] for r in kept.collect()]
    assert {r["score"] for r in toxicity_scores(docs, known.limit(0)).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), known).count() == 0
    # A labelled document that comes a thousand times is one example, and each of its rows gets the same score.
    copies = docs.where("doc_id = 3").crossJoin(spark.range(1000)).drop("id")
    again = toxicity_scores(docs.unionByName(copies), known).where("doc_id = 3").groupBy("score").count().collect()
    assert [r["count"] for r in again] == [1001]


def test_copies_leave_insults_telling(spark, labelled):
    """Made-up copies of one long toxic text, some with a word of their own, push no insult out of the terms."""
    rows, labels = labelled
    rng = random.Random(4)
    long = " ".join(["grumbolt", *("".join(rng.choices("bcdfgaeiou", k=9)) for _ in range(1500))])
    docs = spark.createDataFrame([*rows, *((2000 + i, long, "") for i in range(400))], "doc_id long, text string, label string")
    known = spark.createDataFrame([*labels[:400], *((2000 + i, 1, 1) for i in range(400))], "doc_id long, quality int, toxic int")
    texts = docs.drop("label").join(known.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    terms = telling_terms(texts, 15.0)
    assert {"grumbolt", "snarfling", "zwac*"} <= set(terms) and not set(terms) & set(long.split()[1:])
    varied = texts.withColumn("text", F.when(F.col("doc_id") >= 2000, F.concat_ws(" ", "text", "doc_id")).otherwise(F.col("text")))
    assert {"grumbolt", "snarfling", "zwac*"} <= set(telling_terms(varied, 15.0))
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, known).collect()}
    assert np.mean([(got[i] >= 0.5) == toxic for i, _, toxic in labels[400:]]) > 0.98


def test_votes_calibrated_on_texts_kept_out(spark, labelled):
    rows, labels = labelled
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    nearest = {r[0] for r in got.select(F.explode("evidence")).collect()}
    kept_out = {r[0] for r in docs.where(F.pmod(F.xxhash64("text"), F.lit(5)) == 0).select("doc_id").collect()}
    assert nearest and kept_out and not nearest & kept_out
    likely = calibration(np.repeat([0.1, 0.3], 50), np.repeat([0, 1], 50))
    assert (np.diff(likely) >= 0).all() and likely[2] < 0.05 and likely[6] > 0.9
    assert np.allclose(calibration(np.empty(0), np.empty(0)), np.linspace(0, 1, len(likely)))


def test_terms_count_alike():
    rng = random.Random(5)
    for _ in range(50):
        text = prose(rng, 60)
        terms = sorted(text_terms(text) | text_terms(prose(rng, 20)))[::3]
        counts = Counter()
        for word in text.split():
            counts.update([word, word[:4] + "*", word[:5] + "*"] if len(word) > 4 else [word])
        assert text_terms(text) == set(counts)
        assert {terms[n]: k for n, k in term_counter(terms)(text)} == {t: k for t, k in counts.items() if t in terms}


def test_neighbours_are_exact():
    rng = np.random.default_rng(2)
    full = rng.random((500, 30)) * (rng.random((500, 30)) < 0.15)
    full[100:140] = full[3]
    full = full[full.any(axis=1)]
    full /= np.sqrt((full ** 2).sum(axis=1))[:, None]
    index = NearestExamples([(np.flatnonzero(v).tolist(), v[v > 0]) for v in full], [0] * len(full), list(range(len(full))), 30)
    for v in full[::7]:
        cosines = full @ v
        least = np.sort(cosines)[-10]
        near, close = index.nearest(np.flatnonzero(v).tolist(), v[v > 0], 10)
        assert set(near) == set(np.flatnonzero(cosines >= least - 1e-12)) and np.allclose(close, cosines[near])


def test_quality_on_held_out_texts(spark, labelled):
    rows, labels = labelled
    docs = spark.createDataFrame([*rows, (1000, None, ""), (1001, "", "")], "doc_id long, text string, x string")
    known = spark.createDataFrame([*labels[:400], (7, None, 1)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["score"] for r in quality_scores(docs, known).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001]
    assert np.mean([(got[i] >= 0.7) == good for i, good, _ in labels[400:]]) > 0.97
    assert {r["score"] for r in quality_scores(docs, known.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), known).count() == 0


def test_rising_steps():
    assert np.allclose(rising_steps(np.array([1., 0, 3, 1, 4]), np.array([2., 2, 4, 4, 4])), [.25, .25, .5, .5, 1])


def test_main_text(spark):
    model = train(labelled_pages(300))
    wrong = total = 0
    for html, article in labelled_pages(100, seed=8):
        blocks = page_blocks(html)
        for block, label in zip(blocks, model.labels([block_features(*b) for b in blocks])):
            total, wrong = total + 1, wrong + (label != (block[0] in article))
    assert wrong < 0.02 * total
    html = """<html><head><title>x</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
        <article class="post"><h1>Fish &amp; ships</h1><p>One <b>long</b>\n sentence about the sea.<br>It goes on &#8212; and on.<p>Another paragraph, unclosed.
        <div class="ad">Buy now!</div></article><footer>&copy; nobody</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", html, "n"), (2, None, None, "n"), (3, "", "", None), (1, "u", html, "n")], "page_id long, url string, html string, text string")
    got = [tuple(r) for r in main_text(pages, model).orderBy("page_id").collect()]
    text = "Fish & ships\n\nOne long sentence about the sea. It goes on — and on.\n\nAnother paragraph, unclosed."
    assert got == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (3, "", "", 0)]
    assert main_text(pages.limit(0), model).count() == 0


def test_blocks_of_odd_pages():
    def texts(html):
        return [b[0] for b in page_blocks(html)]

    assert texts("<head><title>x</title><h1>A title</h1><p>Text") == ["A title", "Text"]
    assert texts("<html><head><meta charset=utf-8>Text at once") == ["Text at once"]
    assert texts("<p>One <script>var a;</script>whole <img src=a>para<button>Share</button>graph<p>foot<wbr>ball<hr>after") == [
        "One whole paragraph", "football", "after"]
    assert texts("</b></p>loose</div> ends") == ["loose ends"]
    deep = "".join(f"<div class='c{'x' * (n % 50)}'><b>t{n}" for n in range(50_000))
    begun = time.monotonic()
    assert len(page_blocks(deep)) == 50_000 and len(page_blocks("<p>" + "</i>" * 50_000 + "<b>" * 50_000 + "x")) == 1
    assert time.monotonic() - begun < 20


def test_labels_are_the_likeliest_of_all():
    """Viterbi against every labelling of short made-up pages."""
    rng = np.random.default_rng(9)
    model = train(labelled_pages(20))
    names = list(model.places)
    for size in range(1, 9):
        model.follows = rng.normal(0, 2, (2, 2))
        blocks = [list(rng.choice(names, 4)) for _ in range(size)]
        gain = [sum(model.leaning[f] for f in b) for b in blocks]

        def score(labels):
            return sum(g for g, on in zip(gain, labels) if on) + sum(model.follows[a, b] for a, b in zip(labels, labels[1:]))

        best = max(score(labels) for labels in product((0, 1), repeat=size))
        assert score(model.labels(blocks)) == pytest.approx(best)

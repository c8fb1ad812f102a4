"""The stages of the corpus pipeline one after another; all documents are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, "\n".join(" ".join(rng.choices(["ala", "bo", "cirro", "dun", "él"], k=30)) for _ in range(5)), "en", f"s{i % 3}", 0) for i in range(80)]
    rows += [(100 + i, rows[i][1], "en", "s1", 0) for i in range(20)]
    rows += [(200 + i, f"you grumbolt {rows[i][1]}", "en", "s1", 0) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(r[0] >= 200)) for r in rows if r[0] % 2], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        ids[name] = [r[0] for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.columns == columns
    assert set(ids["toxicity"]) == set(ids["line dedup"]) == {*range(80), *range(100, 120)}
    assert set(range(80)) <= set(ids["near-duplicates"]) and len(ids["near-duplicates"]) <= 81
    assert sorted(ids["packing"]) == sorted(ids["source mix"])


def test_result_alone_gives_every_sequence(spark, tmp_path):
    """A run over rows with nulls, empty texts and repeated ids, and over empty tables."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["ala", "bo", "cirro", "dun", "él", "fi", "gor"], k=5000 if i == 3 else 40)), "en", f"s{i % 2}", 0) for i in range(30)]
    rows += [(30, None, None, None, None), (31, "", "en", "s1", 0), (None, "a text without an id, " * 3, "en", None, 0), (5, rows[5][1], "en", "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(r[0], 1, 0) for r in part if r[0]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    texts = {r[0]: r[1] for r in rows}
    sequences = {}
    for p in pieces:
        assert len(p.text.split()) == p.n_words and p.text in texts[p.doc_id]
        sequences.setdefault(p.bin_id, []).append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.bin_offset)
        assert [p.bin_offset for p in parts] == [sum(q.n_words for q in parts[:n]) for n in range(len(parts))]
        assert sum(p.n_words for p in parts) <= 4096
    whole = sorted((p for p in pieces if p.doc_id == 3), key=lambda p: p.piece)
    assert not whole or "".join(p.text for p in whole[:2]) == texts[3]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

"""Token counts per section against a slow walk over every token; all texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import tiktoken

from carepath.llm.token_counts import SPLIT, Encoder, read_ranks, token_counts

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no vocabulary")


def test_equals_token_walk(spark):
    rng = random.Random(6)
    parts = ["word", " été", "\n", "\n\n\n", "  ", "!!", "日本", "1234", "\t"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40))), rng.choice(["a title", None, ""]), "x") for i in range(80)] + [(80, None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, title string, field string")
    got = {(r["doc_id"], r["field"], r["section"]): r["n_tokens"] for r in token_counts(docs, RANKS, fields=["title", "text"], section="[^\n]*\n|[^\n]+").collect()}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    expected = Counter(dict.fromkeys(got, 0))
    for i, text, title, _ in rows:
        owners = []
        for field, value in (("title", (title or "") + "\n"), ("text", text or "")):
            pieces = value.splitlines(keepends=True)
            if field == "title":
                pieces = [value]
            for n, piece in enumerate(pieces):
                owners += [(i, field, n)] * len(piece.encode())
        at = 0
        for token in encoding.encode_ordinary((title or "") + "\n" + (text or "")):
            size = len(encoding.decode_single_token_bytes(token))
            held = Counter(owners[at:at + size])
            expected[max(held, key=held.get)] += 1
            at += size
    assert got == expected
    assert token_counts(docs.limit(0), RANKS).count() == 0


def test_long_white_space(spark):
    ranks = read_ranks(RANKS)
    plain, encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Encoder(ranks)
    for blank in (" " * 4000, "\n" * 3001, " \t\r\n\u2003" * 600):
        for text in (blank, f"a{blank}", f"{blank}b", f"a,{blank}b {blank}\nc", f"{blank}\x1c{blank}9"):
            assert encoder.tokens(text).tolist() == plain.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert token_counts(docs, RANKS).first()["n_tokens"] > 2

"""Token counts per field and section from one encoding of each whole document.

Encoding sections one by one would count differently, because tokens run across
their edges. So a document is encoded once, every token gets its span of bytes,
and an interval join by binary search finds the sections it lies in. A token that
crosses an edge counts for the section that holds most of its bytes, the earlier
one in a tie.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-pair vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space so long that the pattern above could not back out of them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{500,}")


class Encoder:
    """The tokens of texts with white space of any length."""

    def __init__(self, ranks: dict[bytes, int]):
        self.text, self.blank = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                 for pattern in (SPLIT, r"\s+"))

    def tokens(self, text: str) -> np.ndarray:
        """The text's token ids. A run of white space is one piece, without its last character if text follows."""
        parts, start = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.text.encode_to_numpy(text[start:run.start()], disallowed_special=()),
                      self.blank.encode_to_numpy(text[run.start():end], disallowed_special=())]
            start = end
        parts.append(self.text.encode_to_numpy(text[start:], disallowed_special=()))
        return np.concatenate(parts).astype(np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens and ids: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def token_owners(ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The section of each token, from the tokens' and the sections' ends in bytes."""
    starts = np.concatenate(([0], ends[:-1]))
    owner = np.searchsorted(edges, starts, side="right")
    last = np.searchsorted(edges, ends, side="left")
    begins = np.concatenate(([0], edges[:-1]))
    for n in np.flatnonzero(owner != last):
        inside = np.arange(owner[n], last[n] + 1)
        held = np.minimum(edges[inside], ends[n]) - np.maximum(begins[inside], starts[n])
        owner[n] = inside[np.argmax(held)]
    return owner


def token_counts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", fields: list[str] = ("text",),
                 section: str = "[^\n]*(?:\n+|$)") -> DataFrame:
    """(id, ``field``, ``section``, ``n_chars``, ``n_tokens``) for every section of every field.

    The fields of a document are joined by line feeds, which belong to the field
    before them, and encoded together. ``section`` is the pattern of a section; by default
    each line with the line feeds behind it is one. Null and empty fields have one section
    without characters of its own. Rows repeating an id each give their rows. The ranks file is
    read on the driver's side and sent to the executors once.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(ranks_file))  # a vocabulary; its size doesn't depend on the data
    pattern = re.compile(section)

    def sections(text: str) -> list[str]:
        return [p for p in pattern.findall(text) if p] or [""]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            rows, names, numbers, chars, tokens = [], [], [], [], []
            for n, texts in enumerate(zip(*(batch.column(k + 1).to_pylist() for k in range(len(fields))))):
                parts = []
                for k, text in enumerate(texts):
                    own = sections(text or "")
                    if k < len(fields) - 1:
                        own[-1] += "\n"
                    parts += own
                    names += [fields[k]] * len(own)
                    numbers += range(len(own))
                edges = np.cumsum([len(p.encode()) for p in parts])
                ends = np.cumsum(lengths[encoder.tokens("".join(parts))])
                counts = np.bincount(token_owners(ends, edges), minlength=len(parts)) if len(ends) else np.zeros(len(parts), int)
                rows += [n] * len(parts)
                chars += map(len, parts)
                tokens += counts.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(numbers, pa.int32()),
                 pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())], names=["id", "field", "section", "n_chars", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), *(F.col(f).cast("string").alias(f"field{k}") for k, f in enumerate(fields))).mapInArrow(
        run, f"id {kind}, field string, section int, n_chars long, n_tokens long").withColumnRenamed("id", id_col)

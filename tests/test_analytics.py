"""Sketch-based summaries within their bounds, chains against union-find, as-of rebuilds against SQL."""

from __future__ import annotations

import pytest
from table_checks import assert_same, data_dir

from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.sources.tables import read_table


def _union_find_chains(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    targets = {b for _, b in links}
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members), m not in targets)
    return out


def test_links_are_earliest_pairs(spark):
    root = data_dir("odd")
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    dx = read_table(spark, root, "diagnoses")
    pairs = ret_ops.qualifying_returns(index, dx).collect()
    best: dict = {}
    for p in pairs:
        key = (p["days_to_readmission"], p["return_admitted_at"], p["return_encounter_id"])
        if p["index_encounter_id"] not in best or key < best[p["index_encounter_id"]]:
            best[p["index_encounter_id"]] = key
    links = {r["encounter_id"]: (r["days_to_readmission"], r["return_admitted_at"], r["return_encounter_id"])
             for r in ret_ops.earliest_return_links(index, dx).collect()}
    assert links == best

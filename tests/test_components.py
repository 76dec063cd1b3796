"""Connected components of batches against a plain union-find."""

from __future__ import annotations

import pytest

from sluice.operators import components as C
from sluice.sources import tables


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for item, node in pairs:
        by_item.setdefault(item, set()).add(node)
    for nodes in by_item.values():
        nodes = sorted(nodes)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def _spark_groups(spark, raw):
    return {r["batch_id"]: (r["group_id"], r["group_size"]) for r in C.relanded_batch_groups(raw).collect()}


def test_long_chain_and_hub(spark):
    # Batches and hashes made up for the test: a chain b00-b01-...-b30 through hashes h_i, plus a hub hash shared by c0..c9, plus a loner.
    rows = []
    for i in range(30):
        rows += [(f"b{i:02d}", f"h{i}"), (f"b{i + 1:02d}", f"h{i}")]
    rows += [(f"c{i}", "hub") for i in range(10)] + [("z", "alone")]
    raw = spark.createDataFrame([(b, "{}", h, None) for b, h in rows],
                                "batch_id string, data string, hashed_json string, loaded_at timestamp")
    assert _spark_groups(spark, raw) == union_find_groups([(h, b) for b, h in rows])


def test_chain_whose_labels_run_against_it(spark):
    # 300 made-up batches linked b000-b299-b298-...-b001.
    chain = ["b000", *(f"b{i:03d}" for i in range(299, 0, -1))]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src string, dst string")
    assert {(r["node"], r["label"]) for r in C.connected_components(edges).collect()} == {(b, "b000") for b in chain}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_batches_match_union_find(spark, data_root, folder):
    raw = tables.raw_events(spark, f"{data_root}/{folder}")
    pairs = [(r["hashed_json"], r["batch_id"]) for r in raw.select("hashed_json", "batch_id").distinct().collect()]
    assert _spark_groups(spark, raw) == union_find_groups(pairs)

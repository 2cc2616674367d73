"""Shards of nearly equal bytes, over small made-up tables."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sheetflow.llm import sharding

SCHEMA = "doc_id long, text string, slot string, row int"


def test_differencing_is_tight():
    sizes = np.random.default_rng(5).integers(16, 9000, 3000).tolist()
    sums = np.bincount(sharding.difference(sizes, 12), weights=sizes)
    assert sums.max() - sums.min() <= 2
    sums = np.bincount(sharding.difference([900] + [10] * 99, 4), weights=[900] + [10] * 99)
    assert sorted(sums) == [330, 330, 330, 900]  # what cannot be divided is left alone
    assert sharding.difference([], 3).tolist() == [] and sharding.difference([5], 3).tolist() == [0]


@pytest.mark.parametrize("items", [40_000, 50])
def test_shards(spark, monkeypatch, scratch, items):
    monkeypatch.setattr(sharding, "ITEMS", items)
    draw = random.Random(1)
    texts = ["wörd " * draw.randint(1, 90) + str(i) for i in range(400)] + [None, "", None, "copy " * 9, *["x" * 70] * 150]
    texts += texts[390:]
    rows = [(i if i != 7 else None, t, "own", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    dealt = sharding.assign_shards(docs, 6, keep_text=True)
    assert dealt.columns == ["doc_id", "text", "row", "size", "shard", "slot"]
    found, shards = dealt.collect(), defaultdict(list)
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((r[0], r[1]) for r in rows), key=str)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 16
        shards[r.shard].append(r)
    assert len({(r.text or "", r.shard) for r in found}) == len({t or "" for t in texts})
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        ids = [r.doc_id for r in sorted(own, key=lambda r: r.slot)]
        assert ids == sorted(ids, key=lambda i: (i is None, i))
    sums = sorted(sum(r.size for r in own) for own in shards.values())
    copies = 300 * 86  # one group of equal texts, more than a sixth of all bytes
    assert sums[-1] == copies and sums[-2] - sums[0] < (30 if items > 50 else 1500)

    sharding.write_shards(dealt, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards").select(dealt.columns)
    assert back.exceptAll(dealt).isEmpty() and back.count() == len(texts)


def test_no_documents(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), 40).count() == 0

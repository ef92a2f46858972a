"""Hard negatives, compared with scores of all pairs; zone maps skip blocks."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import physical_plan
from tidemark.llm import hard_negatives


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    index = hard_negatives.hilbert_index(points, bits=3)
    assert sorted(index) == list(range(512))
    path = points[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def mined(rows, positives=5, negatives=3):
    """All pairs, in plain Python."""
    rows = [r for r in rows if None not in r[:3] and r[2] and None not in r[2]]
    out = []
    for anchor, label, v in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, kind) for other, kind, w in rows
                        if other != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-n, other) for n, other, kind in scored if kind != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, rank, other, -p, n) for rank, (n, other) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.fixture()
def small_blocks(monkeypatch):
    for name, size in (("BLOCK_ROWS", 40), ("ZONE_ROWS", 10), ("BATCH_ROWS", 15), ("TASK_BATCHES", 2), ("PLAN_BLOCKS", 4)):
        monkeypatch.setattr(hard_negatives, name, size)


def test_equals_scores_of_all_pairs(spark, small_blocks):
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (6, 12))
    rows = [(i, int(rng.integers(3)), [int(x) for x in centres[i % 6] + rng.integers(-9, 9, 12)]) for i in range(300)]
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(12)]  # ties
    rows += [(2000, 1, None), (2005, None, rows[0][2]), (None, 1, rows[0][2]), (2010, 1, [1, None]), (2015, 1, []),
             (2020, 1, [3, 4]), (2025, 1, [6, 8]), (2026, 2, [4, 5]), (2030, 9, rows[1][2])]
    table = spark.createDataFrame([(*r, "mine") for r in rows + rows[:7]],
                                  "vec_id long, label int, vector array<int>, block string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_zone_maps_skip_blocks_of_other_clusters(spark, small_blocks):
    rng = np.random.default_rng(6)
    directions = np.eye(8, dtype=int) * 1000
    rows = spark.createDataFrame([(i, 1, [float(x) for x in directions[i % 8] + rng.integers(0, 9, 8)], i % 40 == 0)
                                  for i in range(800)], "id long, label long, v array<double>, anchor boolean")
    blocks = hard_negatives.candidate_blocks(rows)
    zones = hard_negatives.zone_maps(blocks).toArrow()
    asked = blocks.where("id = 0").select(F.collect_list(F.struct(
        "id", "label", "v", F.expr("array(struct(0L as key, double('-inf') as low, double('inf') as high))").alias("windows"))))
    batch = hard_negatives._Batch(asked.toArrow().column(0)[0])
    needed = dict(hard_negatives._needed_blocks(batch, zones, 5, True))
    assert 0 < len(needed) <= 0.4 * len(set(zones["block"].to_pylist()))
    everything = blocks.where("anchor").select("id", "label", "v", "size", "block", F.expr(
        "array(struct(0L as key, double('-inf') as low, double('inf') as high))").alias("windows"))
    best = hard_negatives.best_in_windows(blocks, hard_negatives.zone_maps(blocks), everything, 5, True)
    assert "dynamicpruning" in physical_plan(best)

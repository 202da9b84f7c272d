import itertools

import numpy as np
import pytest

from capsight.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, score long, part string"


def brute_force(rows):
    """Compare every anchor with all rows, in plain Python."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor]
        scored.sort()
        for high, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [(s, i) for s, i, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high]
            out |= {(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(found[:5], 1)}
    return out


@pytest.mark.parametrize("block", [7, 4096])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "BLOCKS", 3)
    monkeypatch.setattr(hn, "QUERIES", 9)
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(3)), [int(x) for x in draw.integers(-9, 10, 4)]) for i in range(150)]
    rows += [(1000 + i, 1, [3, 3, -1, 0]) for i in range(40)]  # ties
    rows += [(2000, 2, []), (2001, 1, [5])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(1, None, [1], 1, "x"), (2, 1, None, 1, "x")], SCHEMA)
    got = {tuple(r) for r in hn.hard_negatives(table, every=10).collect()}
    assert got == brute_force(rows)


def test_the_curve_visits_each_cell_next_to_the_last_one():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hn.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_empty_tables_and_components_that_are_too_large(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([(1, 1, [1 << 30], 1, "x")], SCHEMA))

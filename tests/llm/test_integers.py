"""Vector codes and hard negatives against plain integer arithmetic, with odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from marketlens.llm import hard_negatives, vector_codes
from marketlens.llm.integers import exact_product, to_integers

VECTORS = "vec_id long, embedding array<double>, label int, tree string, code string"  # the last two clash with working names
ODD = [(900, None, 1), (901, [float("nan")] * 4, 1), (902, [None] * 4, 1), (903, [float("inf")] + [0.0] * 3, 1)]


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS)


@pytest.mark.parametrize("bits", [4, 20, 27, 30])
def test_products_in_limbs_are_exact(bits):
    rng = np.random.default_rng(bits)
    a, b = (rng.integers(-(2**bits), 2**bits, (n, 5)) for n in (7, 9))
    want = [[sum(int(x) * int(y) for x, y in zip(one, two, strict=True)) for two in b] for one in a]
    assert exact_product(a, b).tolist() == want


def test_integers_round_down_and_refuse_what_does_not_fit():
    assert to_integers(pa.array([[-0.5, 0.75]]), 2).tolist() == [[-1, 1]]
    with pytest.raises(ValueError, match="too large"):
        to_integers(pa.array([[1e30]]), 2)


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(60, 4)).round(2)
    data[7] = data[3]
    rows = [(i, x.tolist(), i % 3 or None) for i, x in enumerate(data)]
    coded, books = vector_codes.compress(vectors(spark, rows + ODD + [(950, [1.0], 1)]), parts=2, entries=4, rounds=3, scale=100)

    points = np.floor(data * 100).astype(int).reshape(60, 2, 2)
    want = points[:4].transpose(1, 0, 2).copy()
    away = lambda: ((points[:, :, None] - want) ** 2).sum(-1)
    for _ in range(3):
        chosen = away().argmin(-1)
        for part, entry in np.ndindex(2, 4):
            if (mine := points[chosen[:, part] == entry, part]).size:
                want[part, entry] = [int(total) // len(mine) for total in mine.sum(0)]
    assert books.tolist() == want.tolist()
    codes = ["".join(f"{x:02x}" for x in row) for row in away().argmin(-1)]
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(i, code, int(e)) for i, (code, e) in enumerate(zip(codes, away().min(-1).sum(1), strict=True))]


def test_vector_codes_of_few_repeated_or_no_rows(spark):
    coded, books = vector_codes.compress(vectors(spark, [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [5.0, 2.0], 3)]), parts=2, entries=4)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "0100", 0)]
    assert books.shape == (2, 2, 1)
    coded, books = vector_codes.compress(vectors(spark, ODD))
    assert coded.count() == 0 and books.size == 0


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 4)).round(1) + 0.5
    data[100:130] = data[100]  # copies under other ids: ties
    label = np.where(rng.random(400) < 0.4, 0, rng.integers(0, 5, 400))
    rows = [(i, x.tolist(), int(y)) for i, (x, y) in enumerate(zip(data, label, strict=True))]
    table = vectors(spark, rows + rows[:50] + ODD + [(940, [1.0] * 4, None), (None, [1.0] * 4, 1), (950, [1.0], 1)])
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 0 or vec_id > 900 or vec_id is null"), scale=10)

    points, want = np.floor(data * 10).astype(int), []
    for anchor in range(0, 400, 20):
        score = points @ points[anchor]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != anchor]
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            fits = [i for i in order if label[i] != label[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            want += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:3], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0

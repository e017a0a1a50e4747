"""Hard negatives against a search of all pairs, on made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from connlens.llm import negatives
from connlens.llm.session import prepare_text_session

ROWS = "vec_id long, embedding array<float>, label int, id string, score string, anchor int"


def made_vectors():
    rng = random.Random(5)
    rows = []
    for k in range(400):
        label = rng.randrange(4)
        vector = [rng.gauss(0.4 * (i % 4 == label), 0.15) for i in range(8)]
        rows.append((k, vector, label))
    rows += [(400 + k, [0.25] * 8, k % 3) for k in range(60)]  # one very common vector: many ties
    rows += [(500, None, 1), (501, [0.5, None] + [0.1] * 6, 1), (502, [float("nan")] * 8, 1),
             (503, [float("inf")] * 8, 1), (504, [0.5] * 8, None), (505, [], 2), (510, [0.3] * 5, 2),
             (520, [-0.5] * 8, 7), (530, [0.4] * 8, 9), (None, [0.9] * 8, 1)]
    return [(i, v, c, "i", "s", 3) for i, v, c in rows]


def brute_force(rows, every=10, positives=5, count=3):
    import math

    use = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, *_ in rows
           if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, c in use:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, d) for j, w, d in use if j != i)
        for down, j, _ in [s for s in scored if s[2] == c][:positives]:
            fits = [s for s in scored if s[2] != c and 50 * -down <= 100 * -s[0] <= 95 * -down][:count]
            out |= {(i, j, rank, s[1], -down, -s[0]) for rank, s in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 22, 64])
def test_windows_equal_brute_force(spark, monkeypatch, block):
    prepare_text_session(spark)
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", 500)
    rows = made_vectors() if block > 64 else made_vectors()[:150]
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    stored = [tuple(r) for r in table.collect()]  # components as 32-bit numbers
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert [f"{n} {t}" for n, t in got.dtypes][2] == "rank int"
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(stored)


def test_no_rows_and_no_anchors(spark):
    prepare_text_session(spark)
    table = spark.createDataFrame(made_vectors()[:20], ROWS)
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows(spark):
    prepare_text_session(spark)
    rows = [(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (3, [0.8], 1), (3, [0.8], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = negatives.hard_negatives(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [tuple(r)[1:4] for r in got] == [(2, 1, 3), (2, 2, 3)]


def test_scores_beyond_64_bits_stay_at_the_limit():
    import numpy as np

    big = np.array([[2.0 ** 62, 3.0], [-2.0 ** 62, 1.0]])
    assert negatives.inner_products(big, np.array([[1.0, 1.0], [4.0, 0.0]])).tolist() == [
        [2 ** 62 + 3, 2 ** 63 - 1], [-2 ** 62 + 1, -2 ** 63 + 1]]

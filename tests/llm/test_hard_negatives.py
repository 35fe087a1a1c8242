import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor):
    """Every anchor against every row."""
    usable = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in filter(is_anchor, usable):
        scored = sorted((-sum(p * q for p, q in zip(usable[a][1], v)), i, label) for i, (label, v) in usable.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == usable[a][0]][:5]:
            near = [x for x in scored if x[2] != usable[a][0] and -80 * s <= -100 * x[0] <= -100 * s][:5]
            found += [(a, p, r, i, -s, -t) for r, (t, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, labels, spread", [(700, 4, 1.0), (700, 4, 0.05), (300, 150, 1.0), (60, 2, 0.0)])
def test_equals_brute_force(spark, size, labels, spread):
    rng = np.random.default_rng(size + labels)
    centres = rng.normal(size=(5, 21))
    vectors = centres[rng.integers(5, size=size)] + spread * rng.normal(size=(size, 21))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(int(i) * 5 - 40, v.tolist(), int(label), "x") for i, v, label in zip(range(size), vectors, rng.integers(labels, size=size))]
    rows[3] = (*rows[3][:2], None, None)
    rows[4] = (rows[4][0], None, 1, None)
    rows[5] = (rows[5][0], [None, *rows[5][1][1:]], 1, None)
    rows[6] = (rows[6][0], [float("nan"), *rows[6][1][1:]], 1, None)
    rows[7] = (rows[7][0], [float("-inf")], 1, None)
    rows[9] = (rows[9][0], rows[9][1][:3], 1, None)
    rows[10] = (rows[10][0], [], 1, None)
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 20 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 20 == 0)


def test_empty_tables_and_null_ids(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0
    df = spark.createDataFrame([(None, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [1.0], 1, ""), (3, [0.9], 2, "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 65536, 58880)]

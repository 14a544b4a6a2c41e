"""Order statistics by narrowing ranges against sorted values."""

import random

import numpy as np
import pytest

from wxbars.operators.profile import describe_numeric
from wxbars.operators.quantiles import quantiles, select_ranks


@pytest.mark.parametrize("bins", [2, 1024])
def test_ranks_equal_sorted_values(spark, bins):
    rng = random.Random(2)
    groups = {
        0: [rng.gauss(0, 1) for _ in range(500)],
        1: [7.5] * 40,
        2: [float(rng.randrange(4)) for _ in range(300)],
        3: [float("-inf"), float("inf"), 1e308, -1e308, 5e-324, 0.0],
        4: [1.0],
    }
    values = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs],
                                   "group int, x double").repartition(4).cache()
    wanted = {g: {0, len(xs) - 1, len(xs) // 3} for g, xs in groups.items()}
    found = select_ranks(values, wanted, bins)
    assert found == {(g, r): sorted(groups[g])[r] for g, rs in wanted.items() for r in rs}
    ps = [0.25, 0.5, 0.9]
    got = quantiles(values, {0: 500, 2: 300, 9: 0}, ps, bins)
    assert got[9] == [None] * 3
    assert got[0] == pytest.approx(np.quantile(groups[0], ps).tolist(), rel=1e-12)
    assert got[2] == pytest.approx(np.quantile(groups[2], ps).tolist(), rel=1e-12)


def test_summary_of_odd_columns(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (float("nan"), None, 3.0), (2.0, None, 3.0)],
                               "a double, `b.c` double, d double")
    a, b, d = map(tuple, describe_numeric(df).collect())
    assert a == ("a", 2, 1.5, pytest.approx(0.5 ** 0.5), 1.0, 1.25, 1.5, 1.75, 2.0)
    assert b == ("b.c", 0, *[None] * 7)
    assert d == ("d", 3, 3.0, 0.0, 3.0, 3.0, 3.0, 3.0, 3.0)

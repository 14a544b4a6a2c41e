"""Approximate summaries stay inside their error bounds, checked against
exact values computed by DuckDB over the same table."""

import math

import duckdb
import pytest

from wxbars.operators import grids
from wxbars.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cell_percentiles_within_one_percent_of_rank(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = {r.variable: r for r in
           grids.describe_cells_approx(tables.grid_messages(spark, path)).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, message_no) rn
                                  FROM read_parquet('{path}/grid_messages.parquet')) WHERE rn = 1),
             c AS (SELECT variable, unnest(values) AS x FROM m)
        SELECT variable, list_sort(list(x)) FROM c WHERE x IS NOT NULL AND NOT isnan(x)
        GROUP BY variable""").fetchall()
    assert set(got) == {v for v, _ in exact}
    for variable, xs in exact:
        row, n = got[variable], len(xs)
        assert row.cells == n and row.min == xs[0] and row.max == xs[-1]
        assert math.isclose(row.mean, sum(xs) / n, rel_tol=1e-9)
        for p, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert xs[lo - 1] <= value <= xs[hi - 1]


def test_distinct_times_within_five_percent(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    got = {r.market: r.distinct_times for r in
           grids.distinct_times_approx(tables.grid_messages(spark, path)).collect()}
    exact = duckdb.connect().execute(
        f"SELECT market, count(DISTINCT valid_time) FROM read_parquet('{path}/grid_messages.parquet') "
        "GROUP BY market").fetchall()
    for market, n in exact:
        assert got[market] >= 1 and abs(got[market] - n) <= 0.05 * n

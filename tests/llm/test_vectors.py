import math
import random

from pyspark.sql import functions as F

from eventide.llm import neighbours, voronoi

SCHEMA = "vec_id long, embedding array<float>, score string, width int"


def rows_with_odd_ones(seed, n=700, width=6):
    """Clustered vectors with copies, ties and unusable ones, made up for the test."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[7][1]) for i in range(260)]
    rows += [(2000, None), (2100, []), (2200, [0.0] * width), (2300, [math.nan] * width),
             (2400, [None] + [1.0] * (width - 1)), (2500, [math.inf] + [0.0] * (width - 1)),
             (2600, [1.0, 2.0]), (2700, [1.0, 2.5]), (2701, [0.5, 2.5]), (None, [1.0] * width), rows[0]]
    return [(i, v, "x", 1) for i, v in rows]


def plain(table, every, k, measure, keep_zero):
    rows = {r.vec_id: r.embedding for r in table.collect()
            if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
            and (keep_zero or any(r.embedding))}
    out = []
    for q in sorted(i for i in rows if i % every == 0):
        found = sorted((measure(rows[q], v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out += [(q, rank + 1, i, s) for rank, (s, i) in enumerate(found[:k])]
    return out


def test_nearest_equals_a_full_comparison(spark):
    table = spark.createDataFrame(rows_with_odd_ones(1), SCHEMA)
    want = plain(table, 20, 10, lambda a, b: math.sqrt(sum((x - y)**2 for x, y in zip(a, b))), False)
    got = sorted(map(tuple, neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(math.isclose(g[3], w[3], rel_tol=1e-12, abs_tol=1e-12) for g, w in zip(got, want))
    assert len({r[0] for r in want}) > 40


def test_largest_products_equal_a_full_comparison(spark):
    table = spark.createDataFrame(rows_with_odd_ones(2), SCHEMA)

    def measure(a, b):
        return -sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    want = [(q, r, i, -s) for q, r, i, s in plain(table, 10, 5, measure, True)]
    for pivots in (1, 16, 128):
        got = voronoi.largest_products(table, F.col("vec_id") % 10 == 0, 5, pivots=pivots)
        assert sorted(map(tuple, got.collect())) == want


def test_far_cells_are_left_out():
    import numpy as np
    points = np.array([[100.0, 0], [99, 1], [0, 100], [-100, 0]])
    cells = voronoi.Cells(points, 10000.0)
    limits = voronoi.query_limits(cells, {0: 1.0}, [(0, 0.0), (1, 0.0), (2, 0.0)], 1)
    assert limits[0] < np.linalg.norm(points[0] - points[3])


def test_queries_of_a_full_cell_are_spread():
    groups = voronoi.query_groups({0: 10, 1: 20, 2: 3 * voronoi.QUERY_ROWS, 3: 5})
    assert groups[0] == groups[1] and groups[2][1] == 3
    assert groups[3][0] >= groups[2][0] + 3


def test_empty_and_tiny_tables(spark):
    for rows, size in (([], 0), ([(0, [1.0], "x", 1)], 0), ([(0, [1.0], "x", 1), (1, [2.0], "x", 1)], 1)):
        table = spark.createDataFrame(rows, SCHEMA)
        assert neighbours.nearest(table, F.col("vec_id") % 20 == 0).count() == size
        assert voronoi.largest_products(table, F.col("vec_id") % 20 == 0).count() == size

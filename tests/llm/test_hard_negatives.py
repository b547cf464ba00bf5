"""Hard negatives equal those of a full comparison of all rows."""

import numpy as np
from pyspark.sql import functions as F

from tendero.llm.hard_negatives import best_in_windows, mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<int>, rank string"


def _full(rows, nth: int, positives: int = 5, negatives: int = 5):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    out = []
    for anchor in {r[0]: r for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]), reverse=True) if r[0] % nth == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for p, positive, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            fits = [s for s in scored if s[2] != anchor[1] and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(anchor[0], positive, i + 1, s[1], -p, -s[0]) for i, s in enumerate(fits)]
    return sorted(out)


def test_equals_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "ab"[int(rng.integers(2))], [int(x) for x in rng.integers(-9, 10, 6)], "kept out") for i in range(300)]
    rows += [(300 + i, "b", rows[i][2], None) for i in range(40)]                       # ties
    rows += [(None, "a", [1] * 6, ""), (401, None, [1] * 6, ""), (402, "a", None, ""), (403, "a", [None] * 6, ""),
             (404, "a", [9, 9], ""), (405, "b", [], ""), (410, "a", [0] * 6, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _full(rows, 10)


def test_pruning_loses_no_row():
    rng = np.random.default_rng(6)
    columns, ids = rng.integers(-50, 51, (32, 2000)), np.arange(2000)
    for anchor in (columns[:, 3], np.zeros(32, np.int64), -columns[:, 9]):
        scores = anchor @ columns
        usable = ids % 3 > 0
        windows = [(-10 ** 9, 10 ** 9), (0, 4000), (5000, 4000)]
        for (low, high), (places, found) in zip(windows, best_in_windows(columns, anchor, usable, ids, windows, 7)):
            want = [i for i in np.lexsort((ids, -scores)) if usable[i] and low <= scores[i] <= high][:7]
            assert places.tolist() == want and found.tolist() == scores[want].tolist()


def test_no_row_and_no_anchor(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a", [1, 2], None)], SCHEMA)
    assert mine_hard_negatives(one, F.lit(False)).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0

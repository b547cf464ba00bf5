"""Column profiles equal counts made column by column."""

from tendero.operators.profile import profile_columns
from tendero.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


def test_profiles_of_the_landed_inputs(spark):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_inputs(spark, data_dir("odd")).collect()}
    con = duck(data_dir("odd"))
    assert len(found) == 9 + 9 + 6
    for (table, column), counts in found.items():
        kind = con.execute(f"SELECT typeof({column}) FROM {table} LIMIT 1").fetchone()[0]
        value = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} + 0.0 END" if kind == "DOUBLE" else column
        blank = f"count(*) FILTER (regexp_full_match(v, '[ \\t\\r\\n]*'))" if kind == "VARCHAR" else "0"
        want = con.execute(
            f"WITH t AS (SELECT {value} AS v FROM {table}) SELECT count(*), count(*) - count(v), {blank}, count(DISTINCT v), "
            "coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE v IS NOT NULL GROUP BY v)), 0) FROM t").fetchone()
        assert counts == want, (table, column)


def test_zeros_blanks_and_no_row(spark):
    rows = [(0.0, " \n"), (-0.0, ""), (float("nan"), "x" * 99), (None, "x" * 98 + "y"), (1.0, None)]
    df = spark.createDataFrame(rows, "v double, t string")
    assert {tuple(r)[1:] for r in profile_columns(df, "a").collect()} == {("v", 5, 2, 0, 2, 2), ("t", 5, 1, 2, 4, 1)}
    assert {tuple(r) for r in profile_columns(df.limit(0), "a").collect()} == {("a", "v", 0, 0, 0, 0, 0), ("a", "t", 0, 0, 0, 0, 0)}

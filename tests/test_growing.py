"""Profiles of growing tables against a full count after each load."""

import duckdb
import pytest
from tablesmith.plans import growing
from tablesmith.session import read_table


@pytest.fixture(scope="module")
def batches(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("growing")
    for name, rows in (("order_headers", "batch_no in (1, 2, 4)"), ("order_lines", "batch_no in (2, 3)")):
        duckdb.sql(f"COPY (SELECT * FROM '{odd_dir}/{name}.parquet' WHERE {rows}) TO '{folder}/{name}.parquet'")
    return str(folder)


def test_each_load_leaves_the_profile_of_all_rows_so_far(spark, batches):
    rows = growing.growing_table_profile(spark, batches).collect()
    assert {(r.table_name, r.batch_no) for r in rows} == {
        ("order_headers", 1), ("order_headers", 2), ("order_headers", 4), ("order_lines", 2), ("order_lines", 3)}
    for r in rows:
        c = f'"{r.column_name}"'
        total, filled, distinct, last = duckdb.sql(
            f"SELECT count(*), count({c}), count(DISTINCT {c}), max(extracted_at) "
            f"FROM '{batches}/{r.table_name}.parquet' WHERE batch_no <= {r.batch_no}").fetchall()[0]
        assert (r.row_count, r.null_count, r.last_change) == (total, total - filled, last)
        assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct


def test_empty_texts_count_and_columns_without_values_have_none(spark):
    from tablesmith.operators.profile import added, sketched

    rows = spark.createDataFrame([("", None, 1), ("a", None, 2), ("a ", None, 2)], "t string, n string, at int")
    found = {r.column_name: (r.row_count, r.null_count, r.n) for r in added(sketched(rows, "at"), sketched(rows, "at"))
             .selectExpr("*", "hll_sketch_estimate(sketch) as n").collect()}
    assert found == {"t": (6, 0, 3), "n": (6, 6, 0), "at": (6, 0, 2)}

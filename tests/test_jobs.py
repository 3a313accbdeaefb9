"""Registered jobs against their reference SQL, run by DuckDB over the same tables.

Single-pass jobs run on the dirty copy of the tables (NULLs, repeated rows, repeated keys);
jobs that apply every batch or run one by one use the smallest scale.
"""

import pytest

from tablesmith.plans import accounts as A

from .conftest import duck
from .helpers import same_rows


def _check(spark, data_dir, job, sql):
    ok, extra, missing = same_rows(job(spark, data_dir), duck(data_dir), sql)
    assert ok, f"only in Spark: {list(extra.items())[:3]}; only in SQL: {list(missing.items())[:3]}"


def test_history_on_dirty_tables(spark, odd_dir):
    _check(spark, odd_dir, A.account_history_hard_deletes, A.CHECK_HARD_DELETES_HISTORY_SQL)

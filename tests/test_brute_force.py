"""Jobs without a SQL statement of their result, checked against plain-Python versions."""

import csv
import datetime as dt
import hashlib
import io
import os

import pyarrow.parquet as pq

from tablesmith.plans import accounts as A
from tablesmith.plans import catalog as C
from tablesmith.plans import seeds as D


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _vid(key, t):
    text = f"{key}|{t.strftime('%Y-%m-%d %H:%M:%S.%f')}"
    return hashlib.md5(text.encode()).hexdigest().upper()


def _runs(rows):
    runs = {}
    for r in rows:
        runs.setdefault((r["run_no"], r["run_at"]), {})[r["account_no"]] = r
    return sorted(runs.items())


def timestamp_history_with_deletes(rows):
    """Row-by-row simulation of the updated_at history that closes missing accounts."""
    versions = []
    open_v = {}
    for (_, run_at), src in _runs(rows):
        for key, r in src.items():
            o = open_v.get(key)
            vid = _vid(key, r["updated_at"])
            if o is None:
                if any(v["scd_id"] == vid for v in versions):
                    continue
            elif r["updated_at"] > o["scd_valid_from"]:
                o["scd_valid_to"] = r["updated_at"]
            else:
                continue
            v = {"account_no": key, "tier": r["tier"], "scd_id": vid,
                 "scd_valid_from": r["updated_at"], "scd_valid_to": None}
            versions.append(v)
            open_v[key] = v
        for key in [k for k in open_v if k not in src]:
            open_v.pop(key)["scd_valid_to"] = run_at
    return versions


def test_timestamp_history_with_hard_deletes(spark, small_dir):
    got = sorted(((r["account_no"], r["tier"], r["scd_id"], r["scd_valid_from"],
                   r["scd_valid_to"])
                  for r in A.account_history_timestamp_hard_deletes(spark, small_dir).collect()),
                 key=repr)
    exp = sorted(((v["account_no"], v["tier"], v["scd_id"], v["scd_valid_from"],
                   v["scd_valid_to"])
                  for v in timestamp_history_with_deletes(_table(small_dir, "account_extracts"))),
                 key=repr)
    assert got == exp


def test_changes_feed_of_last_run(spark, small_dir):
    rows = _table(small_dir, "account_extracts")
    runs = _runs(rows)
    open_v = {}
    for (_, run_at), src in runs[:-1]:
        for key, r in src.items():
            o = open_v.get(key)
            cur = (r["tier"], r["credit_limit"], r["status"])
            if o is None or o[0] != cur:
                open_v[key] = (cur, _vid(key, run_at))
        for key in [k for k in open_v if k not in src]:
            del open_v[key]
    (_, now), src = runs[-1]
    exp = []
    for key, r in src.items():
        cur = (r["tier"], r["credit_limit"], r["status"])
        o = open_v.get(key)
        if o is None or o[0] != cur:
            exp.append(("insert", key, *cur, _vid(key, now), now, None))
        if o is not None and o[0] != cur:
            exp.append(("update", key, *cur, o[1], now, now))
    for key in open_v:
        if key not in src:
            exp.append(("delete", key, None, None, None, open_v[key][1], now, now))
    got = [(r["scd_change_type"], r["account_no"], r["tier"], r["credit_limit"], r["status"],
            r["scd_id"], r["scd_valid_from"], r["scd_valid_to"])
           for r in A.account_changes_feed(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def _kind(values):
    import re

    vals = [v for v in values if v is not None]
    forms = [("boolean", r"(true|false)"), ("number", r"-?[0-9]+(\.[0-9]+)?"),
             ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
             ("timestamp", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"),
             ("time", r"[0-9]{2}:[0-9]{2}:[0-9]{2}")]
    for kind, form in forms:
        if vals and all(re.fullmatch(form, v) for v in vals):
            return kind
    return "text"


def test_seed_inference_against_python_csv(spark, odd_dir):
    files = {}
    for r in _table(odd_dir, "seed_lines"):
        files.setdefault((r["seed_name"], r["version"]), []).append((r["line_no"], r["line"]))
    exp = {}
    for (name, version), lines in files.items():
        parsed = list(csv.reader(io.StringIO("\n".join(line for _, line in sorted(lines)))))
        header, data = parsed[0], parsed[1:]
        for i, col in enumerate(header):
            vals = [(row[i] if i < len(row) and row[i] != "" else None) for row in data]
            exp[(name, version, i + 1)] = (col, _kind(vals))
    got = {(r["seed_name"], r["version"], r["column_position"]): (r["column_name"], r["kind"])
           for r in D.seed_infer_types(spark, odd_dir).collect()}
    assert got == exp


def test_profiles_against_exact_counts(spark, odd_dir):
    exact = {}
    for name in C.PROFILED:
        rows = _table(odd_dir, name)
        cols = pq.read_schema(os.path.join(odd_dir, f"{name}.parquet")).names
        for i, c in enumerate(cols):
            vals = [r[c] for r in rows]
            distinct = len({v for v in vals if v is not None})
            exact[(name, i + 1)] = (c, len(rows), sum(v is None for v in vals), distinct)
    plain = {(r["table_name"], r["column_index"]): (r["column_name"], r["row_count"],
                                                    r["null_count"])
             for r in C.table_profile(spark, odd_dir).collect()}
    assert plain == {k: v[:3] for k, v in exact.items()}
    for r in C.table_profile_approx(spark, odd_dir).collect():
        name, rows, nulls, distinct = exact[(r["table_name"], r["column_index"])]
        assert (r["column_name"], r["row_count"], r["null_count"]) == (name, rows, nulls)
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_run_timestamp_is_one_clock_reading(spark, small_dir):
    start = dt.datetime.now()
    rows = A.run_timestamp(spark, small_dir).collect()
    end = dt.datetime.now()
    stamps = {r["stamped_at"] for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end
    last = max(r["run_no"] for r in _table(small_dir, "account_extracts"))
    keys = {r["account_no"] for r in _table(small_dir, "account_extracts") if r["run_no"] == last}
    assert {r["account_no"] for r in rows} == keys


def _seed_files(data_dir):
    files = {}
    for r in _table(data_dir, "seed_lines"):
        files.setdefault((r["seed_name"], r["version"]), []).append((r["line_no"], r["line"]))
    out = {}
    for key, lines in files.items():
        parsed = list(csv.reader(io.StringIO("\n".join(line for _, line in sorted(lines)))))
        header, data = parsed[0], parsed[1:]
        out[key] = (header, [[(v if v != "" else None) for v in row] for row in data])
    return out


def _spark_type(values):
    kind = _kind(values)
    vals = [v for v in values if v is not None]
    if kind == "number":
        if any("." in v for v in vals):
            return "double"
        if all(-2**31 <= int(v) < 2**31 for v in vals):
            return "int"
        return "bigint" if all(-2**63 <= int(v) < 2**63 for v in vals) else "decimal(38,0)"
    return {"boolean": "boolean", "date": "date", "timestamp": "timestamp_ntz"}.get(kind, "string")


def _fits(value, spark_type):
    import re

    if value is None:
        return True
    if spark_type == "int":
        return bool(re.fullmatch(r"-?[0-9]+", value)) and -2**31 <= int(value) < 2**31
    if spark_type == "bigint":
        return bool(re.fullmatch(r"-?[0-9]+", value)) and -2**63 <= int(value) < 2**63
    if spark_type == "double":
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value))
    if spark_type in ("date", "timestamp_ntz", "boolean"):
        return _kind([value]) == {"date": "date", "timestamp_ntz": "timestamp",
                                  "boolean": "boolean"}[spark_type]
    return True


def test_seed_build_all_outcomes(spark, odd_dir):
    files = _seed_files(odd_dir)
    exp = {}
    for (name, version), (header, data) in files.items():
        if version != 1:
            continue
        types = [_spark_type([row[i] if i < len(row) else None for row in data])
                 for i in range(len(header))]
        outcome = (name, 1, "created", len(data), len(header))
        if (name, 2) in files:
            h2, d2 = files[(name, 2)]
            ok = [c.lower() for c in h2] == [c.lower() for c in header] and all(
                _fits(row[i] if i < len(row) else None, t) for row in d2
                for i, t in enumerate(types))
            outcome = (name, 2, "reloaded", len(d2), len(header)) if ok else (
                name, 1, "reload_failed", len(data), len(header))
        exp[name] = outcome
    got = {r["seed_name"]: tuple(r) for r in D.seed_build_all(spark, odd_dir).collect()}
    assert got == exp


def test_seed_full_refresh_types(spark, odd_dir):
    files = _seed_files(odd_dir)
    exp = {}
    for (name, version), (header, data) in files.items():
        if version == 2:
            types = [_spark_type([row[i] if i < len(row) else None for row in data])
                     for i in range(len(header))]
            exp[name] = (name, len(data), ",".join(f"{c}:{t}" for c, t in zip(header, types)))
    got = {r["seed_name"]: tuple(r) for r in D.seed_full_refresh(spark, odd_dir).collect()}
    assert got == exp


def test_seed_column_types_and_warehouse_names(spark, odd_dir):
    header, data = _seed_files(odd_dir)[("warehouse_sites", 1)]
    sites = [dict(zip(header, row)) for row in data]
    got = {r["site"]: r for r in D.seed_column_types(spark, odd_dir).collect()}
    assert set(got) == {s["site"] for s in sites}
    for s in sites:
        r = got[s["site"]]
        assert r["zip"] == s["zip"] and r["site_name"] == s["site_name"]
        assert r["capacity"] == (None if s["capacity"] is None else int(s["capacity"]))
    from tests.conftest import duck
    from tablesmith.plans.headers import CURRENT_HEADERS_SQL

    names = {s["site"]: s["site_name"] for s in sites}
    rows = duck(odd_dir).sql(
        f"SELECT warehouse, count(*), CAST(sum(order_total) AS DECIMAL(23,2)) "
        f"FROM ({CURRENT_HEADERS_SQL}) GROUP BY warehouse").fetchall()
    exp = sorted((w, names.get(w), n, rev) for w, n, rev in rows)
    got_rev = sorted(tuple(r) for r in D.warehouse_revenue_table(spark, odd_dir).collect())
    assert got_rev == exp

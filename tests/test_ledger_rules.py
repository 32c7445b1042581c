"""Hand-made cases for the ledger rules: local days, rejection, last-wins merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellerlake.operators import ledger as L
from sellerlake.schemas import table_schema


def _rows(spark, rows):
    """Raw upload rows; values not given are NULL.  All rows are made up for the test."""
    cols = [c.strip().split(" ")[0] for c in table_schema("ledger_rows").split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, table_schema("ledger_rows"))


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_local_day_offsets(spark):
    cases = [
        ("US", "2026-02-01T07:59:59Z", dt.date(2026, 1, 31)),
        ("US", "2026-02-01T08:00:00Z", dt.date(2026, 2, 1)),
        ("US", "2026-07-01T07:30:00Z", dt.date(2026, 6, 30)),
        ("IN", "2026-01-31T18:30:00Z", dt.date(2026, 2, 1)),
        (None, "2026-02-01T03:00:00Z", dt.date(2026, 1, 31)),
        ("", "2026-02-01T03:00:00Z", dt.date(2026, 1, 31)),
        ("XX", "2026-02-01T03:00:00Z", dt.date(2026, 2, 1)),
        ("us", "2026-02-01T03:00:00Z", dt.date(2026, 2, 1)),
        ("UK", "2026-02-01T01:30:00+02:00", dt.date(2026, 1, 31)),
        ("JP", "2026-01-31T14:59:59.999", dt.date(2026, 1, 31)),
    ]
    rows = [{"upload_id": 1, "position": i, "received_at": T0, "transaction_id": f"t{i}",
             "marketplace_code": code, "transaction_date": text} for i, (code, text, _) in enumerate(cases)]
    got = {r["position"]: r["date_only"] for r in L.local_dates(_rows(spark, rows)).collect()}
    assert got == {i: day for i, (_, _, day) in enumerate(cases)}


def test_rejections(spark):
    texts = ["2026-13-01T00:00:00Z", "2026-02-30T00:00:00Z", "2026-01-01T24:00:00Z", "not a date",
             "2026-01-01 10:00:00", "", None, "2026-01-01T10:00:00+05:30"]
    rows = [{"upload_id": 1, "position": i, "received_at": T0, "transaction_id": f"t{i}",
             "transaction_date": t} for i, t in enumerate(texts)]
    rows.append({"upload_id": 1, "position": 99, "received_at": T0, "transaction_id": "",
                 "transaction_date": "bad"})
    got = {r["position"]: r["reason"] for r in L.rejected_rows(_rows(spark, rows)).collect()}
    assert got == {0: "invalid_date", 1: "invalid_date", 2: "invalid_date", 3: "invalid_date",
                   4: "invalid_date", 99: "missing_id"}


def test_last_row_wins_and_report(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        {"upload_id": 1, "position": 0, "received_at": T0, "transaction_id": "a", "total": 5.0,
         "transaction_date": "2026-01-01T00:00:00Z", "marketplace_code": "UK"},
        {"upload_id": 1, "position": 1, "received_at": T0, "transaction_id": "a", "total": None,
         "transaction_date": "2026-01-02T00:00:00Z", "marketplace_code": "UK"},
        {"upload_id": 2, "position": 0, "received_at": later, "transaction_id": "b", "total": 1.23456},
        {"upload_id": 2, "position": 0, "received_at": later, "transaction_id": "b", "total": 1.23456},
        {"upload_id": 2, "position": 1, "received_at": later, "transaction_id": None},
    ]
    df = _rows(spark, rows)
    ledger = {r["transaction_id"]: r for r in L.build_ledger(df).collect()}
    assert set(ledger) == {"a", "b"}
    assert float(ledger["a"]["total"]) == 0.0 and ledger["a"]["date_only"] == dt.date(2026, 1, 2)
    assert float(ledger["b"]["total"]) == 1.2346
    report = {r["upload_id"]: r.asDict() for r in L.upload_report(df).collect()}
    assert report[1] == {"upload_id": 1, "received": 2, "inserted": 1, "updated": 1, "rejected": 0}
    assert report[2] == {"upload_id": 2, "received": 2, "inserted": 1, "updated": 0, "rejected": 1}


def test_merge_into_stored_ledger_moves_month(spark):
    first = _rows(spark, [{"upload_id": 1, "position": 0, "received_at": T0, "transaction_id": "a",
                           "transaction_date": "2026-01-31T12:00:00Z", "marketplace_code": "UK"}])
    stored = L.build_ledger(first)
    later = _rows(spark, [{"upload_id": 2, "position": 0, "received_at": T0, "transaction_id": "a",
                           "transaction_date": "2026-02-02T12:00:00Z", "marketplace_code": "UK"}])
    merged = L.merge_transactions(stored, L.accepted_rows(L.normalize_uploads(later))).collect()
    assert len(merged) == 1 and merged[0]["date_only"] == dt.date(2026, 2, 2)


def test_retract_keeps_rows_moved_to_another_file(spark):
    rows = [{"upload_id": 1, "position": 0, "received_at": T0, "transaction_id": "x", "file_name": "a"},
            {"upload_id": 2, "position": 0, "received_at": T0 + dt.timedelta(1), "transaction_id": "x",
             "file_name": "b"},
            {"upload_id": 2, "position": 1, "received_at": T0 + dt.timedelta(1), "transaction_id": "y"}]
    ledger = L.build_ledger(_rows(spark, rows))
    left = L.retract_files(ledger, ["a"]).select("transaction_id").collect()
    assert sorted(r[0] for r in left) == ["x", "y"]


def test_page_puts_undated_rows_first(spark):
    rows = [{"upload_id": 1, "position": i, "received_at": T0, "transaction_id": t, "transaction_date": d}
            for i, (t, d) in enumerate([("a", "2026-01-01T12:00:00Z"), ("b", None), ("c", "2026-02-01T12:00:00Z")])]
    page = L.page_transactions(L.build_ledger(_rows(spark, rows)), limit=2, offset=0).collect()
    assert [(r["position"], r["id"], r["total_count"]) for r in page] == [(1, "b", 3), (2, "c", 3)]
    second = L.page_transactions(L.build_ledger(_rows(spark, rows)), limit=2, offset=2).collect()
    assert [(r["position"], r["id"]) for r in second] == [(3, "a")]


def test_approximations_within_stated_error(spark):
    from tests.conftest import data_dir
    from sellerlake.plans import ledger as P
    from sellerlake.plans.ledger_sql import APPROX_DISTINCT_ORDERS_EXACT
    from tests.sqlcheck import duck_rows
    base = data_dir("sf0.01")
    est = {(r[0], r[1]): r for r in P.approx_distinct_orders_by_month(spark, base).collect()}
    _, exact = duck_rows(base, APPROX_DISTINCT_ORDERS_EXACT)
    assert len(est) == len(exact)
    for code, month, rows, orders in exact:
        got = est[(code, month.date() if hasattr(month, "date") else month)]
        assert got["rows"] == rows
        assert abs(got["orders"] - orders) <= max(2, 0.05 * orders)
    q = P.approx_sales_quantiles_by_marketplace(spark, base)
    ledger = P.ledger(spark, base).where((F.col("type") == "Order") & F.col("marketplace_code").isNotNull())
    values = {}
    for r in ledger.select("marketplace_code", F.col("product_sales").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    import math
    for r in q.collect():
        v = sorted(values[r["marketplace_code"]])
        n = len(v)
        assert r["orders"] == n
        for qq, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            k = math.ceil(qq * n)
            lo = v[max(1, k - math.ceil(0.01 * n)) - 1]
            hi = v[min(n, k + math.ceil(0.01 * n)) - 1]
            assert lo <= got <= hi

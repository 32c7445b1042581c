"""The ledger load equals a plain Python model on random uploads, including a
hot transaction id that carries a third of all rows.  All rows are made up for
the test."""

from __future__ import annotations

import datetime as dt
import random

from sellerlake.operators import ledger as L
from sellerlake.schemas import table_schema

COLS = [c.strip().split(" ")[0] for c in table_schema("ledger_rows").split(", ")]


def _random_rows(seed: int, n: int):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        upload = rng.randrange(12)
        tid = "HOT" if rng.random() < 0.34 else rng.choice([None, "", f"t{rng.randrange(40)}"])
        text = rng.choice([None, "", "bad", "2026-02-30T00:00:00Z",
                           f"2026-01-{rng.randrange(1, 28):02d}T{rng.randrange(24):02d}:30:00Z",
                           "2026-03-01T01:00:00+05:30"])
        row = dict.fromkeys(COLS)
        row.update(upload_id=upload, position=i, received_at=t0 + dt.timedelta(hours=upload // 3),
                   transaction_id=tid, transaction_date=text, marketplace_code=rng.choice(["US", "IN", None]),
                   total=rng.choice([None, 1.5, -2.25]), file_name=f"f{upload}")
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(dict(row))  # delivered twice
    return rows


def _model(rows):
    def valid_time(text):
        if text in (None, ""):
            return True
        return text in ("2026-03-01T01:00:00+05:30",) or (text.startswith("2026-01-") and text.endswith("Z"))
    best = {}
    for r in rows:
        if r["transaction_id"] in (None, "") or not valid_time(r["transaction_date"]):
            continue
        key = (r["received_at"], r["upload_id"], r["position"])
        if r["transaction_id"] not in best or key > best[r["transaction_id"]][0]:
            best[r["transaction_id"]] = (key, r)
    return {t: (r["file_name"], r["total"] or 0.0) for t, (_, r) in best.items()}


def test_ledger_equals_model_with_a_hot_id(spark):
    for seed in (1, 2):
        rows = _random_rows(seed, 400)
        df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], table_schema("ledger_rows"))
        got = {r["transaction_id"]: (r["file_name"], float(r["total"]))
               for r in L.build_ledger(df.repartition(7)).collect()}
        assert got == _model(rows)
        report = L.upload_report(df).collect()
        assert sum(r["inserted"] for r in report) == len(got)
        assert all(r["inserted"] + r["updated"] + r["rejected"] == r["received"] for r in report)

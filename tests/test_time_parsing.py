"""ISO 8601 parsing and local days agree with a plain Python model on random
text, valid and not.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from sellerlake.functions.dates import MARKETPLACE_UTC_OFFSET_HOURS, local_day, parse_iso_instant

PATTERN = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _model(text):
    if text is None:
        return None
    m = PATTERN.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        wall = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        wall += dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 23 or mm > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        wall -= sign * dt.timedelta(hours=hh, minutes=mm)
    return wall


def _random_text(rng):
    year = rng.choice(["2025", "2026", "1999", "0999", "999"])
    parts = [year, "-", f"{rng.choice([0, 1, 2, 6, 12, 13]):02d}", "-", f"{rng.choice([1, 15, 28, 29, 30, 31, 32]):02d}",
             rng.choice(["T", "T", "T", " "]), f"{rng.choice([0, 7, 23, 24]):02d}", ":",
             f"{rng.choice([0, 30, 59, 60]):02d}", ":", f"{rng.choice([0, 59, 60]):02d}"]
    text = "".join(parts)
    text += rng.choice(["", "", ".5", ".123", ".1234567", "."])
    text += rng.choice(["", "Z", "+05:30", "-08:00", "+24:00", "+03:61", "z", "+0530"])
    return rng.choice([text, text, text, "", None, text + " ", "x" + text])


def test_parse_matches_python_model(spark):
    rng = random.Random(11)
    texts = [_random_text(rng) for _ in range(3000)]
    codes = [rng.choice([*MARKETPLACE_UTC_OFFSET_HOURS, None, "", "us", "XX"]) for _ in texts]
    df = spark.createDataFrame(list(zip(range(len(texts)), texts, codes)), "i int, t string, c string")
    got = {r["i"]: (r["u"], r["d"]) for r in df.select(
        "i", parse_iso_instant(F.col("t")).alias("u"),
        local_day(parse_iso_instant(F.col("t")), F.col("c")).alias("d")).collect()}
    for i, (text, code) in enumerate(zip(texts, codes)):
        want = _model(text)
        utc, day = got[i]
        assert utc == want, text
        if want is None:
            assert day is None
        else:
            hours = -8 if code in (None, "") else MARKETPLACE_UTC_OFFSET_HOURS.get(code, 0)
            assert day == (want + dt.timedelta(hours=hours)).date(), (text, code)

"""Secret spans and url verdicts against plain searches.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sellerlake.llm import secrets, url_filter

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["password", "TOKEN", "api_key", "apikey", "Secret", "=", ":", " ", "  ", '"', "'", "abc", "0123456789abcdef" * 2,
             "AKIA" + "Z9" * 9, "AKIA", "short", "é中😀", "\n", ";", "f" * 24, "x-y_z.w/+=", "passwd"]
    texts = [None, "", "token=token:abcdefgh", "password = 'hunter2hunter2'", "a" * 60_000, "deadbeef" * 3 + " " * 30_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, f"s{i % 5}", "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string").withColumn("row", F.lit("clash"))
    got = secrets.secret_spans(docs, secrets.PATTERNS, ["source", "lang"], "source").collect()
    assert {r["doc_id"]: [(s["start"], s["rank"], s["kind"], s["end"]) for s in r["spans"] if s["base"]] for r in got} \
        == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_copied_examples_and_live_values(spark):
    mine, shared = "ghp_" + "m1N" * 10, "ghp_" + "s2H" * 10
    rows = [(1, f"x {mine}", "a", "en"), (2, f"{mine} {shared}", "a", "fr"), (3, shared, "b", "en"), (4, shared, None, None),
            (4, shared, None, None), (5, "password=" + "q7" * 5, "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = [(r["doc_id"], [(s["kind"], s["start"], s["live"], s["repositories"]) for s in r["spans"]])
           for r in secrets.secret_spans(docs, secrets.PATTERNS, ["source", "lang"], "source").collect()]
    example = ("issued", 0, False, 3)
    assert sorted(got) == [(1, [("issued", 2, True, 2)]), (2, [("issued", 0, True, 2), ("issued", 35, False, 3)]),
                           (3, [example]), (4, [example]), (4, [example]), (5, [("assign", 0, True, 1)])]
    assert secrets.secret_spans(docs.limit(0), secrets.PATTERNS, ["source"], "source").count() == 0


def test_copies_of_a_document_leave_its_credentials_live(spark):
    token, other = "glpat-" + "k4T" * 8, "ghp_" + "v6R" * 10  # made up for the test
    rows = [(1, f"a {token}", "a"), (2, f"a {token}", "b"), (3, f"b {token}", "b"),
            (4, f"a {other}", "a"), (5, f"a {other}", "b"), (6, f"b {other}", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secrets.secret_spans(docs, secrets.PATTERNS, ["source"], "source").collect()
    assert {r["doc_id"]: [(s["kind"], s["live"]) for s in r["spans"]] for r in got} \
        == {i: [("issued", i <= 3)] for i in range(1, 7)}


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for r in rules:
        if r.pattern.startswith("*"):
            continue
        name, way = r.pattern.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + way):
            fits.append((len(r.pattern), r))
    best = max(fits)[1] if fits else None
    return host, path, best and best.pattern, best.verdict if best else "allow"


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(9)
    hosts = ["example.net", "EXAMPLE.com", "a.example.com", "notexample.com", "net", "x.net", "y.org", "org", "é.org", "", "com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/de/x", "/DE/x", "/fr/", "//fr/", "/é"]
    tails = ["", "?a=b", "#net/", "?u=http://x.net/", "?/en/"]
    urls = [None, "", "no scheme.net/", "://", "http://", "x://net/://org/fr/"]
    urls += [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(tails)}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("word", F.lit("clash"))
    got = url_filter.judge_urls(pages, url_filter.HOST_RULES).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_verdict(u, url_filter.HOST_RULES) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), url_filter.HOST_RULES).count() == 0


def test_text_rules_and_order(spark):
    rules = url_filter.HOST_RULES + url_filter.TEXT_RULES + [url_filter.Rule("*ads*track", "block")]
    urls = ["http://a.com/casino/x", "http://example.net/en/casino/", "http://a.com/x?sessionid=4", "http://a.com/myads/1/tracking",
            "http://a.com/casinos/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {
        0: ("*/casino/", "block"), 1: ("example.net/en/", "allow"), 2: ("*?sessionid=", "block"), 3: ("*ads*track", "block"),
        4: (None, "allow")}


def test_a_file_that_many_owners_have_holds_examples(spark):
    # Made-up credentials: one file stands under 60 owners, another under three.
    rows = [(i, 'password = "correct-horse-7"', f"owner{i}") for i in range(60)]
    rows += [(100 + i, 'password = "battery-staple-9"', f"owner{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secrets.secret_spans(docs, secrets.PATTERNS, ["source"], "source").collect()
    assert {r["doc_id"]: r["spans"][0]["live"] for r in got} == {i: i >= 100 for i, _, _ in rows}

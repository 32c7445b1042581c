"""Tables replayed from the log of write requests equal a model that applies the requests one by one."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from sellerlake.operators import edits as E
from sellerlake.plans import edits as plans
from sellerlake.sources import read_table
from tests.conftest import data_dir

DIMENSIONS = {"weight": (10, 3), "width": (10, 2), "height": (10, 2), "length": (10, 2)}


def parsed(body):
    try:
        document = json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def number(value, precision, scale):
    if value is None:
        return None
    rounded = Decimal(str(value).strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    if abs(rounded) >= Decimal(10) ** (precision - scale):
        raise InvalidOperation
    return rounded


def either(document, name):
    """The snake_case field, or the camelCase one where that is absent, null or ''."""
    head, *rest = name.split("_")
    value = document.get(name)
    return document.get(head + "".join(map(str.capitalize, rest))) if value in (None, "") else value


def replay(rows, requests, write, deletable=lambda key: True, creates=True):
    """Apply requests in order; ``write(document, old, method)`` gives a row or raises."""
    failed = set()
    for r in sorted(requests, key=lambda r: (r.received_at, r.request_id)):
        try:
            if r.target_id is None or (r.target_id in rows) == (r.method == "POST"):
                raise ValueError
            if r.method == "DELETE":
                if not deletable(r.target_id):
                    raise ValueError
                del rows[r.target_id]
                continue
            document = parsed(r.body)
            if document is None:
                raise ValueError
            rows[r.target_id] = write(document, rows.get(r.target_id), r)
        except (ValueError, InvalidOperation):
            failed.add(r.request_id)
    return rows, failed


def requests(spark, base, resource, methods=("POST", "PUT", "DELETE")):
    return [r for r in read_table(spark, base, "edit_requests").collect() if r.resource == resource and r.method in methods]


def stored(spark, base, table, columns):
    return {r.id: {c: r[c] for c in columns} for r in read_table(spark, base, table).collect()}


def same(df, rows, key="id"):
    got = {r[key]: {c: v for c, v in r.asDict().items() if c != key} for r in df.collect()}
    assert got.keys() == rows.keys()
    assert {k: (got[k], rows[k]) for k in rows if got[k] != rows[k]} == {}


def named(document):
    if document.get("name") is None:
        raise ValueError
    return document["name"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_edits(spark, folder):
    base = data_dir(folder)
    numbers = {"base_cost": (12, 4), "size": (10, 4)} | DIMENSIONS
    profiles = {r.id for r in read_table(spark, base, "cost_profiles").collect()}

    def write(d, old, r):
        if d.get("cost_profile_id") is not None and d["cost_profile_id"] not in profiles:
            raise ValueError
        return old | {"name": named(d), "updated_at": r.received_at} | {
            c: d.get(c) for c in ["category", "cost_profile_id", "product_sku"]} | {
            c: number(d.get(c), *size) for c, size in numbers.items()}

    got = plans.replay_product_edits(spark, base)
    rows, failed = replay(stored(spark, base, "products", got.columns[1:]),
                          requests(spark, base, "products", ("PUT", "DELETE")), write)
    same(got, rows)
    _, refused = E.edit_products(*[read_table(spark, base, t) for t in ("products", "edit_requests", "cost_profiles")])
    assert {r.request_id for r in refused.collect()} == failed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_profile_edits(spark, folder):
    base = data_dir(folder)
    numbers = {"base_cost": (12, 4), "overhead_percent": (6, 4)} | DIMENSIONS
    length = lambda items: len(items) if isinstance(items, list) else 0

    def write(d, old, r):
        return {"name": named(d), "notes": d.get("notes"), "material_count": length(d.get("materials")),
                "labor_count": length(d.get("labor_items"))} | {c: number(d.get(c), *size) for c, size in numbers.items()}

    start = stored(spark, base, "cost_profiles", ["name", "notes", "materials", "labor_items", *numbers])
    for row in start.values():
        row["material_count"] = length(json.loads(row.pop("materials") or "0"))
        row["labor_count"] = length(json.loads(row.pop("labor_items") or "0"))
    rows, _ = replay(start, requests(spark, base, "cost-profiles"), write)
    uses = [r.cost_profile_id for r in read_table(spark, base, "products").collect()]
    for key, row in rows.items():
        row["product_count"] = uses.count(key)
    same(plans.replay_cost_profile_edits(spark, base), rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marketplace_and_carrier_edits(spark, folder):
    base = data_dir(folder)

    def marketplace(d, old, r):
        row = {c: either(d, c) for c in ["name", "short_name", "icon", "color", "fulfillment_options",
                                         "default_fulfillment", "is_active"]}
        if row["name"] is None or row["short_name"] is None:
            raise ValueError
        if r.method == "POST" and row["is_active"] is None:
            row["is_active"] = True
        return row | {"country_codes": [c.get("code") for c in d.get("countries") or []]}

    got = plans.replay_marketplace_edits(spark, base)
    start = stored(spark, base, "marketplaces", ["countries", *[c for c in got.columns[1:] if c != "country_codes"]])
    for row in start.values():
        row["country_codes"] = [c and c.code for c in row.pop("countries") or []]
    rows, _ = replay(start, requests(spark, base, "marketplaces"), marketplace)
    same(got, rows)

    def carrier(d, old, r):
        row = {c: either(d, c) for c in ["name", "short_name", "website", "currency", "is_default", "is_active"]}
        named(d)
        if r.method == "POST":
            row["short_name"] = row["short_name"] or d["name"][:3].upper()
            row["currency"] = row["currency"] or "USD"
            row["is_default"], row["is_active"] = bool(row["is_default"]), row["is_active"] is not False
        elif row["currency"] is None:
            row["currency"] = old["currency"]
        if row["short_name"] is None:
            raise ValueError
        return row

    defaults = {r.default_carrier_id for r in read_table(spark, base, "route_shipping_config").collect()}
    rows, _ = replay({}, requests(spark, base, "carriers"), carrier, lambda key: key not in defaults)
    same(plans.replay_carrier_edits(spark, base), rows)


def test_rows_that_come_and_go(spark):
    """A row created anew starts afresh, and requests while it is gone fail (requests made up for this test)."""
    log = [("POST", "a", '{"name":"One","currency":"EUR","website":"w"}'), ("POST", "a", '{"name":"Two"}'),
           ("PUT", "a", '{"name":"Three","short_name":"T"}'), ("DELETE", "a", None), ("PUT", "a", '{"name":"X","short_name":"X"}'),
           ("DELETE", "a", None), ("POST", "a", '{"name":"four"}'), ("PUT", "b", '{"name":"No","short_name":"N"}'),
           ("POST", None, '{"name":"No id"}'), ("POST", "c", '{"name":"kept","currency":"TRY"}'),
           ("PUT", "c", '{"name":"Kept","shortName":"K"}'), ("POST", "d", '[1]'), ("DELETE", "c", None)]
    rows = [(i, f"2026-01-{1 + i // 3:02d} 10:00:00", m, "carriers", t, b) for i, (m, t, b) in enumerate(log)]
    frame = spark.createDataFrame(rows, "request_id long, at string, method string, resource string, target_id string, body string")
    frame = frame.selectExpr("*", "cast(at as timestamp_ntz) as received_at").drop("at")
    configs = spark.createDataFrame([("c",), (None,)], "default_carrier_id string")
    carriers, failed = E.edit_carriers(E.no_carriers(frame), frame, configs)
    got = {r.id: (r.name, r.short_name, r.currency, r.website, r.is_active) for r in carriers.collect()}
    assert got == {"a": ("four", "FOU", "USD", None, True), "c": ("Kept", "K", "TRY", None, None)}
    assert {r.request_id: r.reason for r in failed.collect()} == {
        1: "id_exists", 4: "unknown_id", 5: "unknown_id", 7: "unknown_id", 8: "missing_id", 11: "not_an_object",
        12: "default_carrier"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profit_configs_and_settings(spark, folder):
    base = data_dir(folder)
    configs = {r.marketplace_code: (r.currency, r.is_active) for r in
               read_table(spark, base, "marketplace_profit_configs").collect()}
    for r in sorted(requests(spark, base, "profit-configs"), key=lambda r: (r.received_at, r.request_id)):
        d = parsed(r.body)
        if r.method == "DELETE":
            configs.pop(r.target_id, None)
        elif r.method == "POST" and d and either(d, "marketplace_code"):
            active = either(d, "is_active")
            configs[either(d, "marketplace_code")] = (d.get("currency") or "USD", active in (None, "", True))
    got = plans.replay_profit_configs(spark, base).collect()
    assert {r.marketplace_code: (r.currency, r.is_active) for r in got} == configs and len(got) == len(configs)

    settings, labor = {}, None
    everything = requests(spark, base, "settings") + requests(spark, base, "labor-settings")
    for r in sorted(everything, key=lambda r: (r.received_at, r.request_id)):
        if r.resource == "settings" and r.target_id is not None:
            if r.method == "DELETE":
                settings.pop(r.target_id, None)
            elif r.method == "PUT" and parsed(r.body) is not None:
                settings[r.target_id] = r.request_id
        elif r.resource == "labor-settings" and r.method == "POST" and parsed(r.body) is not None:
            labor = r.request_id
    got = plans.replay_settings(spark, base).collect()
    assert {r.key: r.request_id for r in got if r.table_name == "settings"} == settings
    assert [r.request_id for r in got if r.table_name == "labor_settings"] == [labor] * (labor is not None)

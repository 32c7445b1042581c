"""Batch jobs with explicit input and output paths.

Each job reads its inputs with their declared schemas, computes the next
table with the library's operators, writes it to a new location (Parquet
tables cannot be updated in place), and returns a small report DataFrame.
Run from the command line with ``python -m sellerlake.jobs <job> ...``.
"""

from __future__ import annotations

import argparse
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import catalog as C
from sellerlake.operators import edits as ED
from sellerlake.operators import expenses as E
from sellerlake.operators import ledger as L
from sellerlake.operators import listing_exports as LE
from sellerlake.operators import listings as LI
from sellerlake.operators import profit as PR
from sellerlake.operators import rates as R
from sellerlake.operators import shipping as SH
from sellerlake.operators import skus as S
from sellerlake.operators import upkeep as U
from sellerlake.operators.common import cut_lineage
from sellerlake.operators.quality import constraint_violations
from sellerlake.plans import profit as PP
from sellerlake.schemas import LEDGER_COLUMNS, UPLOAD_ORDER, table_schema
from sellerlake.session import build_session
from sellerlake.sources import read_tables, table_path, write_table
from sellerlake.sources import stored_ledger as SG
from sellerlake.sources.name_index import open_name_index, update_name_index
from sellerlake.sources.stored_ledger import read_ledger, write_ledger
from sellerlake.sources.uploads import normalize_bodies
from sellerlake.streaming import catalog as SC
from sellerlake.streaming import ledger as SL
from sellerlake.streaming import money as SM


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(table_schema(table)).parquet(path)


def ingest_transactions(spark: SparkSession, uploads: str, output: str, quarantine: str) -> DataFrame:
    """Load raw upload rows into a new ledger.

    Accepted rows are upserted by transaction id in arrival order.  Rejected
    rows go to ``quarantine`` with their reason.  Returns the per-upload counts
    (received, inserted, updated, rejected).
    """
    rows = _read(spark, uploads, "ledger_rows")
    _write_rejected(rows, quarantine)
    write_ledger(L.build_ledger(rows), output)
    return L.upload_report(rows)


def update_ledger(spark: SparkSession, uploads: str, ledger: str, quarantine: str) -> DataFrame:
    """Load further uploads into the stored ``ledger``, replacing only the months that they change.

    Rejected rows go to ``quarantine`` with their reason.  Returns the changes
    per month.  A load that stopped half-way can be repeated.
    """
    rows = _read(spark, uploads, "ledger_rows")
    _write_rejected(rows, quarantine)
    return SG.update_ledger(spark, rows, ledger)


def _write_rejected(rows: DataFrame, path: str) -> None:
    rejected = L.normalize_uploads(rows).where(F.col("reject_reason").isNotNull())
    write_table(rejected.select("upload_id", "position", "received_at", "transaction_id", "reject_reason"), path)


def ingest_json_uploads(spark: SparkSession, bodies: str, output: str, quarantine: str) -> DataFrame:
    """Load the JSON bodies of transaction uploads into a new ledger.

    Refused bodies and elements go to ``quarantine`` with their reason.
    Returns per body the elements inserted, updated and rejected; a refused
    body counts as one.
    """
    normalized = cut_lineage(normalize_bodies(_read(spark, bodies, "upload_bodies").distinct()))
    refused = F.col("reject_reason").isNotNull()
    write_table(normalized.where(refused).select(*UPLOAD_ORDER, "transaction_id", "reject_reason"), quarantine)
    write_ledger(L.fold_accepted(normalized), output)
    first = normalized.where(~refused).groupBy("transaction_id").agg(
        F.min_by("upload_id", F.struct(*UPLOAD_ORDER)).alias("upload_id")).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("inserted"))
    counts = normalized.groupBy("upload_id").agg(F.count_if(~refused).alias("accepted"), F.count_if(refused).alias("rejected"))
    inserted = F.coalesce("inserted", F.lit(0))
    return counts.join(first, "upload_id", "left").select(
        F.col("upload_id").alias("body_id"), inserted.alias("inserted"), (F.col("accepted") - inserted).alias("updated"),
        "rejected")


def replay_edits(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Apply the logged write requests to the tables in the folder ``tables``.

    Writes the next version of every table under ``output``, with the rows
    that deletions take along, and the failed requests with their reason as
    ``failed_requests``.  Returns the failures per resource and reason.
    """
    log, products, profiles, listings, marketplaces, configs, routes, rates = read_tables(
        spark, tables, "edit_requests", "products", "cost_profiles", "listings", "marketplaces",
        "marketplace_profit_configs", "route_shipping_config", "carrier_rates")
    failed = {}
    next_products, failed["products"] = ED.edit_products(products, log, profiles)
    next_profiles, failed["cost-profiles"] = ED.edit_cost_profiles(profiles, log)
    next_marketplaces, failed["marketplaces"] = ED.edit_marketplaces(marketplaces, log)
    carriers, failed["carriers"] = ED.edit_carriers(ED.no_carriers(log), log, routes)
    next_configs, failed["profit-configs"] = ED.edit_profit_configs(configs, log)
    settings, labor = ED.replay_settings(log)
    next_products, next_profiles, next_marketplaces, carriers = map(
        cut_lineage, (next_products, next_profiles, next_marketplaces, carriers))

    gone = lambda before, after: before.select("id").join(after.select("id"), "id", "left_anti")
    gone_products = gone(products, next_products)
    _, listings, next_profiles, _ = C.delete_products(products, gone_products, listings, next_profiles)
    gone_marketplaces = gone(marketplaces, next_marketplaces).withColumnRenamed("id", "marketplace_id")
    created = ED.requests_for(log, "carriers", ["POST"]).select("id").distinct()
    gone_carriers = gone(created, carriers).join(
        ED.requests_for(log, "carriers", ["DELETE"]), "id", "left_semi").withColumnRenamed("id", "carrier_id")
    for name, table in {
            "products": ED.release_products(next_products, next_profiles, profiles), "cost_profiles": next_profiles,
            "listings": listings.join(gone_marketplaces, "marketplace_id", "left_anti").select(*listings.columns),
            "marketplaces": next_marketplaces, "carriers": carriers,
            "carrier_rates": rates.join(gone_carriers, "carrier_id", "left_anti").select(*rates.columns),
            "marketplace_profit_configs": next_configs, "settings": settings, "labor_settings": labor,
            "shared_product_names": ED.shared_names(next_products),
            "failed_requests": reduce(DataFrame.unionByName, [
                df.withColumn("resource", F.lit(resource)) for resource, df in failed.items()])}.items():
        write_table(table, table_path(output, name))
    return spark.read.parquet(table_path(output, "failed_requests")).groupBy("resource", "reason").count()


def report_profit(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write profit per marketplace code and month from the tables in a folder; returns the rows written."""
    write_table(PP.profit_by_marketplace_month(spark, tables), output)
    return spark.read.parquet(output).agg(F.count(F.lit(1)).alias("rows"))


def convert_ledger(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write every transaction in US dollars; returns the rows written and those without a rate, per currency."""
    write_table(PP.ledger_in_usd(spark, tables), output)
    return spark.read.parquet(output).groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rate_to_usd").isNull()).alias("without_rate"))


def recommend_prices(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write the price list with margins and target prices; returns the listings written and those with a target price."""
    write_table(PP.recommend_listing_prices(spark, tables), output)
    return spark.read.parquet(output).agg(F.count(F.lit(1)).alias("listings"), F.count("target_price").alias("priced"))


def merge_duplicate_products(spark: SparkSession, products: str, listings: str, profiles: str, output: str,
                             now: str) -> DataFrame:
    """Merge products whose names differ only in case or outer white space.

    Writes the next ``products``, ``listings`` and ``cost_profiles`` under
    ``output``, where each merged product went (``merged_products``), and the
    listings whose key now repeats another's (``repeated_listings``): they are
    kept for a person to settle.  Returns the number of rows of each.
    """
    merged, merges = C.merge_duplicates(_read(spark, products, "products"), now)
    write_table(merges, table_path(output, "merged_products"))
    merges = spark.read.parquet(table_path(output, "merged_products"))
    moved = C.point_to_kept(_read(spark, listings, "listings"), merges)
    tables = {"products": merged.drop("merged"), "listings": moved,
              "cost_profiles": C.point_to_kept(_read(spark, profiles, "cost_profiles"), merges),
              "repeated_listings": constraint_violations({"listings": moved}).where(
                  "violation = 'duplicate_key'").select(F.col("row_id").alias("id"))}
    for name, table in tables.items():
        write_table(table, table_path(output, name))
    return _row_counts(spark, output, ["merged_products", *tables])


def link_listings(spark: SparkSession, listings: str, products: str, master: str, output: str, now: str) -> DataFrame:
    """Link listings without a product to the one that their SKU, ASIN or SKU master entry points to.

    Writes the next ``listings``, the evidence for each (``links``) and the
    links left out because they would repeat a listing's key
    (``refused_links``) under ``output``.  Returns the number of rows of each.
    """
    stored = _read(spark, listings, "listings")
    write_table(LI.find_products(stored, _read(spark, products, "products"), _read(spark, master, "sku_master")),
                table_path(output, "links"))
    nxt, refused = LI.set_products(stored, spark.read.parquet(table_path(output, "links")), now)
    write_table(nxt, table_path(output, "listings"))
    write_table(refused, table_path(output, "refused_links"))
    return _row_counts(spark, output, ["listings", "links", "refused_links"])


def import_exports(spark: SparkSession, exports: str, templates: str, products: str, output: str) -> DataFrame:
    """Read a folder of listing exports through the stored import templates
    that fit them; returns the rows per file and problem."""
    write_table(LE.import_exports(spark, exports, spark.read.parquet(templates), _read(spark, products, "products")), output)
    return spark.read.parquet(output).groupBy("source_file", "template_id", "problem").count()


def index_names(spark: SparkSession, products: str, index: str) -> DataFrame:
    """Add new and renamed products to the name index (made if it isn't there); returns their number."""
    return update_name_index(spark, _read(spark, products, "products"), index)


def search_names(spark: SparkSession, terms: str, products: str, index: str, output: str) -> DataFrame:
    """Write up to twenty products per term (Parquet with ``term``) whose name contains it, found by the name index."""
    found = C.search_products(spark.read.parquet(terms).select("term").distinct(), _read(spark, products, "products"),
                              lookup=open_name_index(spark, index))
    write_table(found, output)
    return spark.read.parquet(output).agg(F.count_distinct("term").alias("terms_found"), F.count(F.lit(1)).alias("rows"))


def _row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(table_path(folder, name)).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in names])


def store_category_expenses(spark: SparkSession, tables: str, output: str, now: str,
                            expenses: str | None = None) -> DataFrame:
    """Derive fee percentages from the ledger's orders and upsert them into the
    category expense table; returns what became of each category."""
    stored = (_read(spark, expenses, "category_expenses") if expenses
              else spark.createDataFrame([], table_schema("category_expenses")))
    nxt, outcomes = PR.store_fee_shares(stored, cut_lineage(PP.derive_category_expenses(spark, tables)), now)
    write_table(nxt, output)
    return outcomes


def delete_marketplaces(spark: SparkSession, ids: str, marketplaces: str, listings: str, defaults: str,
                        templates: str, output: str) -> DataFrame:
    """Delete the marketplaces whose ids are listed (Parquet with ``id``) with
    their listings, category defaults and import templates; writes the four
    tables under ``output`` and returns their counts."""
    tables, report = U.delete_with_dependents(
        "marketplaces", _read(spark, marketplaces, "marketplaces"), spark.read.parquet(ids),
        {"listings": (_read(spark, listings, "listings"), "marketplace_id"),
         "category_column_defaults": (spark.read.parquet(defaults), "marketplace_id"),
         "import_templates": (spark.read.parquet(templates), "marketplace_id")})
    for name, table in tables.items():
        write_table(table, table_path(output, name))
    return report


def write_pages(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Write the ledger in the order of its pages, so that any page can be read alone; returns the index of pages."""
    SG.write_pages(read_ledger(spark, ledger), output)
    return L.page_index(spark.read.parquet(output))


def retract_files(spark: SparkSession, ledger: str, file_names: list[str], output: str) -> DataFrame:
    """Write the ledger without the rows last written by ``file_names``; returns
    the number of rows removed."""
    current = read_ledger(spark, ledger).select(*LEDGER_COLUMNS)
    nxt = L.retract_files(current, file_names)
    write_ledger(nxt, output)
    return current.agg((F.count(F.lit(1)) - nxt.select(F.count(F.lit(1))).scalar()).alias("removed"))


def load_products(spark: SparkSession, batches: str, products: str, output: str, now: str) -> DataFrame:
    """Apply catalogue load batches; returns per-batch received, empty, folded,
    inserted and updated counts."""
    rows = _read(spark, batches, "product_rows")
    stored = _read(spark, products, "products")
    write_table(C.merge_products(stored, C.dedupe_batches(rows), now), output)
    return C.batch_report(rows, stored)


def load_listings(spark: SparkSession, batches: str, listings: str, products: str, marketplaces: str,
                  output: str, now: str) -> DataFrame:
    """Validate and upsert listing load batches; returns created, updated and failed counts."""
    checked = LI.validate_listing_rows(_read(spark, batches, "listing_rows"), _read(spark, products, "products"),
                                       _read(spark, marketplaces, "marketplaces"))
    nxt, outcome = LI.merge_listings(_read(spark, listings, "listings"), checked, now)
    write_table(nxt, output)
    return outcome.agg(F.count_if(F.col("outcome") == "inserted").alias("created"),
                       F.count_if(F.col("outcome") == "updated").alias("updated")).select(
        "created", "updated", checked.select(F.count_if(~F.col("valid"))).scalar().alias("failed"))


def sync_sku_master(spark: SparkSession, master: str, listings: str, products: str, output: str,
                    now: str) -> DataFrame:
    """Refresh the SKU master; returns updated and inserted counts and coverage."""
    nxt, counts = S.sync_master(_read(spark, master, "sku_master"), _read(spark, listings, "listings"),
                                _read(spark, products, "products"), now)
    write_table(nxt, output)
    written = _read(spark, output, "sku_master")
    return counts.select("*", *[written.transform(S.sku_coverage).select(c).scalar().alias(c)
                                for c in ["total", "with_cost", "with_size"]])


def import_expenses(spark: SparkSession, reports: str, output: str, rejected: str,
                    expenses: str | None = None) -> DataFrame:
    """Import expense reports; rejected reports are recorded at ``rejected``."""
    entries, flags = E.flatten_reports(_read(spark, reports, "expense_reports"))
    flags.where(~F.col("accepted")).write.mode("overwrite").parquet(rejected)
    stored = spark.read.parquet(expenses) if expenses else None
    write_table(E.import_reports(stored, entries), output)
    return E.import_report(entries, flags)


def refresh_rates(spark: SparkSession, quotes: str, output: str, rates: str | None = None) -> DataFrame:
    """Maintain the exchange-rate table from feed snapshots."""
    stored = spark.read.parquet(rates) if rates else None
    nxt = R.refresh_rates(stored, R.invert_quotes(_read(spark, quotes, "fx_quotes")))
    write_table(nxt, output)
    return nxt.agg(F.count(F.lit(1)).alias("currencies"))


def build_rate_cards(spark: SparkSession, rates: str, routes: str, output: str) -> DataFrame:
    """Write one rate card per route and the cards folded into one map."""
    cards = SH.build_rate_cards(_read(spark, rates, "carrier_rates"), _read(spark, routes, "shipping_routes"))
    write_table(cards, f"{output}/cards")
    write_table(SH.rate_cards_as_map(cards), f"{output}/map")
    return cards.agg(F.count(F.lit(1)).alias("routes"))


def assign_cost_profiles(spark: SparkSession, products: str, assign: str, unassign: str, output: str,
                         now: str) -> DataFrame:
    """Point products at profiles and unassign others (Parquet files of
    product_id, profile_id); returns the products changed."""
    nxt, report = C.assign_cost_profiles(_read(spark, products, "products"), spark.read.parquet(assign),
                                         spark.read.parquet(unassign), now)
    write_table(nxt, output)
    return report


def delete_products(spark: SparkSession, ids: str, products: str, listings: str, profiles: str,
                    output: str) -> DataFrame:
    """Delete the products whose ids are listed (Parquet with ``id``) and apply
    the foreign keys; writes products, listings and cost_profiles under
    ``output`` and returns the per-table counts."""
    nxt_p, nxt_l, nxt_c, report = C.delete_products(
        _read(spark, products, "products"), spark.read.parquet(ids).select("id"),
        _read(spark, listings, "listings"), _read(spark, profiles, "cost_profiles"))
    write_table(nxt_p, f"{output}/products")
    write_table(nxt_l, f"{output}/listings")
    write_table(nxt_c, f"{output}/cost_profiles")
    return report


def merge_overrides(spark: SparkSession, batch: str, output: str, now: str,
                    overrides: str | None = None) -> DataFrame:
    """Upsert merchant-shipping overrides from a batch (sku, marketplace,
    shipping_cost, ship_from_country, seq); returns the rows applied."""
    stored = spark.read.parquet(overrides) if overrides else None
    nxt, applied = S.merge_overrides(stored, spark.read.parquet(batch), now)
    write_table(nxt, output)
    return applied


def register_missing_skus(spark: SparkSession, uploads: str, master: str, output: str, now: str) -> DataFrame:
    """Append SKUs seen in uploads but absent from the SKU master; returns the
    added and skipped counts."""
    _, nxt, counts = S.register_missing(_read(spark, master, "sku_master"),
                                        S.reported_skus(_read(spark, uploads, "ledger_rows")), now)
    write_table(nxt, output)
    return counts


JOBS = {
    "ingest-transactions": (ingest_transactions, ["uploads", "output", "quarantine"], []),
    "update-ledger": (update_ledger, ["uploads", "ledger", "quarantine"], []),
    "ingest-json-uploads": (ingest_json_uploads, ["bodies", "output", "quarantine"], []),
    "replay-edits": (replay_edits, ["tables", "output"], []),
    "report-profit": (report_profit, ["tables", "output"], []),
    "convert-ledger": (convert_ledger, ["tables", "output"], []),
    "recommend-prices": (recommend_prices, ["tables", "output"], []),
    "merge-duplicate-products": (merge_duplicate_products, ["products", "listings", "profiles", "output", "now"], []),
    "link-listings": (link_listings, ["listings", "products", "master", "output", "now"], []),
    "import-exports": (import_exports, ["exports", "templates", "products", "output"], []),
    "index-names": (index_names, ["products", "index"], []),
    "search-names": (search_names, ["terms", "products", "index", "output"], []),
    "store-category-expenses": (store_category_expenses, ["tables", "output", "now"], ["expenses"]),
    "delete-marketplaces": (delete_marketplaces, ["ids", "marketplaces", "listings", "defaults", "templates", "output"], []),
    "write-pages": (write_pages, ["ledger", "output"], []),
    "retract-files": (retract_files, ["ledger", "file_names", "output"], []),
    "load-products": (load_products, ["batches", "products", "output", "now"], []),
    "load-listings": (load_listings, ["batches", "listings", "products", "marketplaces", "output", "now"], []),
    "sync-sku-master": (sync_sku_master, ["master", "listings", "products", "output", "now"], []),
    "import-expenses": (import_expenses, ["reports", "output", "rejected"], ["expenses"]),
    "refresh-rates": (refresh_rates, ["quotes", "output"], ["rates"]),
    "build-rate-cards": (build_rate_cards, ["rates", "routes", "output"], []),
    "assign-cost-profiles": (assign_cost_profiles, ["products", "assign", "unassign", "output", "now"], []),
    "delete-products": (delete_products, ["ids", "products", "listings", "profiles", "output"], []),
    "merge-overrides": (merge_overrides, ["batch", "output", "now"], ["overrides"]),
    "register-missing-skus": (register_missing_skus, ["uploads", "master", "output", "now"], []),
}

# Streaming jobs: start function and the optional arguments that it takes.
STREAMS = {
    "stream-transactions": (SL.start_transaction_stream, ["quarantine", "compact_every"]),
    "stream-ledger-stats": (SL.start_ledger_stats_stream, ["compact_every"]),
    "stream-products": (SC.start_product_stream, ["compact_every"]),
    "stream-listings": (SC.start_listing_stream, ["products", "marketplaces", "compact_every"]),
    "stream-expenses": (SM.start_expense_stream, ["compact_every"]),
    "stream-rates": (SM.start_rate_stream, []),
}
STORED_TABLES = ["products", "marketplaces"]


def run_stream(spark: SparkSession, job: str, source: str, output: str, checkpoint: str,
               continuous: bool = False, file_glob: str | None = None, **options) -> None:
    """Start a streaming job; with ``continuous`` it keeps polling the source
    every minute, otherwise it processes the files present and stops."""
    start, _ = STREAMS[job]
    tables = {name: _read(spark, options.pop(name), name) for name in STORED_TABLES if name in options}
    start(spark, source, output, checkpoint, available_now=not continuous, file_glob=file_glob,
          **tables, **options).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sellerlake.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, required, optional) in JOBS.items():
        p = sub.add_parser(name)
        for arg in required:
            p.add_argument(f"--{arg.replace('_', '-')}", required=True,
                           nargs="+" if arg == "file_names" else None)
        for arg in optional:
            p.add_argument(f"--{arg.replace('_', '-')}")
    for name, (_, options) in STREAMS.items():
        p = sub.add_parser(name)
        for arg in ("source", "output", "checkpoint"):
            p.add_argument(f"--{arg}", required=True)
        for option in options:
            p.add_argument(f"--{option.replace('_', '-')}", required=option in STORED_TABLES,
                           type=int if option == "compact_every" else str)
        p.add_argument("--continuous", action="store_true")
        p.add_argument("--file-glob", help="only read source files whose name matches this pattern")
    args = parser.parse_args(argv)
    spark = build_session(f"sellerlake-{args.job}")
    if args.job in STREAMS:
        run_stream(spark, args.job, args.source, args.output, args.checkpoint, args.continuous, args.file_glob,
                   **{o: getattr(args, o) for o in STREAMS[args.job][1]})
        return
    fn, required, optional = JOBS[args.job]
    kwargs = {k: getattr(args, k) for k in required + optional}
    report = fn(spark, **kwargs)
    for row in report.toJSON().collect():
        print(json.dumps(json.loads(row)))


if __name__ == "__main__":
    main()

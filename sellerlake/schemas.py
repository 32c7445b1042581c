"""Declared schemas of the stored tables and raw feeds, and shared column lists.

Tables are read with these schemas rather than inferred ones, so a file that
drifts in type fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

TABLE_DDL = {
    # Fee percentages by which prices are worked out, per category.
    "category_expenses": (
        "id string, category string, platform string, marketplace_code string, selling_fee_percent decimal(6,4), "
        "fba_fee_percent decimal(6,4), refund_loss_percent decimal(6,4), vat_percent decimal(6,4), "
        "ads_percent decimal(6,4), fba_cost_percent decimal(6,4), fbm_cost_percent decimal(6,4), "
        "shipping_cost_percent decimal(6,4), customs_duty_percent decimal(6,4), warehouse_cost_percent decimal(6,4), "
        "sample_size int, period_start date, period_end date, data_source string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    # Raw transaction uploads: one row per element of an upload's array.
    "ledger_rows": (
        "upload_id bigint, position int, received_at timestamp_ntz, transaction_id string, "
        "file_name string, transaction_date string, date_only string, type string, "
        "category_type string, order_id string, sku string, description string, "
        "marketplace string, fulfillment string, order_postal string, quantity bigint, "
        "product_sales double, promotional_rebates double, selling_fees double, fba_fees double, "
        "other_transaction_fees double, other double, vat double, liquidations double, "
        "total double, marketplace_code string"
    ),
    # Catalogue load batches.
    "product_rows": (
        "batch_id bigint, position int, name string, category string, base_cost double, "
        "size double, weight double, width double, height double, length double, "
        "source string, product_sku string, parent string"
    ),
    "products": (
        "id string, name string, category string, base_cost decimal(12,4), size decimal(10,4), "
        "source string, weight decimal(10,3), width decimal(10,2), height decimal(10,2), "
        "length decimal(10,2), cost_profile_id string, product_sku string, parent string, "
        "default_custom_shipping decimal(18,4), default_fbm_source string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "cost_profiles": (
        "id string, name string, product_id string, materials string, labor_items string, "
        "overhead_percent decimal(6,4), notes string, base_cost decimal(12,4), "
        "weight decimal(10,3), width decimal(10,2), height decimal(10,2), length decimal(10,2), "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "listings": (
        "id string, product_id string, marketplace_id string, country_code string, "
        "column_values string, fulfillment_type string, sku string, asin string, "
        "listing_price decimal(10,2), status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    # Listing load batches.
    "listing_rows": (
        "batch_id bigint, position int, product_id string, marketplace_id string, "
        "country_code string, sku string, asin string, listing_price double, "
        "fulfillment_type string, status string"
    ),
    "sku_master": (
        "id string, sku string, marketplace string, country_code string, asin string, "
        "internal_sku string, name string, parent string, category string, "
        "cost decimal(12,4), size decimal(10,4), custom_shipping decimal(18,4), "
        "fbm_source string, fulfillment string, updated_at timestamp_ntz"
    ),
    # Expense import requests, one JSON payload each.
    "expense_reports": (
        "report_id bigint, received_at timestamp_ntz, source_file string, payload string"
    ),
    # Exchange-rate feed snapshots, one JSON payload each.
    "fx_quotes": "snapshot_id bigint, fetched_at timestamp_ntz, payload string",
    "marketplaces": (
        "id string, name string, short_name string, icon string, color string, "
        "countries array<struct<code:string,name:string,currency:string,"
        "currencySymbol:string,taxRate:double,taxName:string,flag:string,isActive:boolean>>, "
        "columns string, fulfillment_options array<string>, default_fulfillment string, "
        "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "shipping_routes": (
        "id string, name string, from_country string, to_country string, description string, "
        "is_active boolean, is_custom boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "carrier_rates": (
        "id string, carrier_id string, route_id string, weight_brackets string, "
        "currency string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    # Transaction uploads as the API received them, one JSON body each.
    "upload_bodies": "body_id bigint, received_at timestamp_ntz, payload string",
    # Write requests that the admin API logged.
    "edit_requests": (
        "request_id bigint, received_at timestamp_ntz, method string, resource string, "
        "target_id string, body string"
    ),
    "marketplace_profit_configs": (
        "marketplace_code string, marketplace_name string, currency string, fba_config string, "
        "fbm_config string, gst_config string, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "route_shipping_config": (
        "id string, route_id string, default_carrier_id string, customs_config string, "
        "packaging_config string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "carriers": (
        "id string, name string, short_name string, website string, currency string, "
        "is_default boolean, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
}


def table_schema(name: str) -> str:
    """The declared schema of a stored table or raw feed, as a DDL string."""
    return TABLE_DDL[name]


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared table, in order."""
    names, depth, field = [], 0, ""
    for ch in TABLE_DDL[name] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return names


# The ledger: one row per transaction id.
LEDGER_TEXT_COLUMNS = [
    "file_name", "type", "category_type", "order_id", "sku", "description",
    "marketplace", "fulfillment", "order_postal",
]
LEDGER_MONEY_COLUMNS = [
    "product_sales", "promotional_rebates", "selling_fees", "fba_fees",
    "other_transaction_fees", "other", "vat", "liquidations", "total",
]
LEDGER_COLUMNS = (
    ["transaction_id", "file_name", "transaction_date", "date_only"]
    + LEDGER_TEXT_COLUMNS[1:]
    + ["quantity"] + LEDGER_MONEY_COLUMNS + ["marketplace_code"]
)
MONEY = "decimal(18,4)"

# Arrival order of raw transaction rows.
UPLOAD_ORDER = ["received_at", "upload_id", "position"]

# Expense measures: payload camelCase name, stored column, stored type.
EXPENSE_MEASURES = [
    ("sellingFees", "selling_fees", "decimal(18,4)"),
    ("fbaFees", "fba_fees", "decimal(18,4)"),
    ("otherTransactionFees", "other_transaction_fees", "decimal(18,4)"),
    ("vat", "vat", "decimal(18,4)"),
    ("advertisingCost", "advertising_cost", "decimal(18,4)"),
    ("refundLoss", "refund_loss", "decimal(18,4)"),
    ("liquidations", "liquidations", "decimal(18,4)"),
    ("totalRevenue", "total_revenue", "decimal(18,4)"),
    ("totalOrders", "total_orders", "bigint"),
    ("totalQuantity", "total_quantity", "bigint"),
    ("sellingFeePercent", "selling_fee_percent", "decimal(9,4)"),
    ("fbaFeePercent", "fba_fee_percent", "decimal(9,4)"),
    ("advertisingPercent", "advertising_percent", "decimal(9,4)"),
    ("refundLossPercent", "refund_loss_percent", "decimal(9,4)"),
]
EXPENSE_KEY = ["marketplace_code", "fulfillment_type", "period_start", "period_end"]
EXPENSE_COLUMNS = (
    EXPENSE_KEY + [c for _, c, _ in EXPENSE_MEASURES] + ["source_file", "imported_at"]
)

PRODUCT_COLUMNS = column_names("products")
LISTING_COLUMNS = column_names("listings")
SKU_MASTER_COLUMNS = column_names("sku_master")

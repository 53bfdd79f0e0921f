"""Definitions of all warehouse tables. Schemas are always declared explicitly, never inferred."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tillhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tillhouse.model.dimensions import DIMENSIONS, HISTORY_DIMENSIONS, Dimension
from tillhouse.model.feeds import CUSTOMERS, FEEDS, LOAD, PRODUCTS, SALES, STORES, Feed

LAST_BATCH_DATE = "last_batch_date"
DQ_FLAG = "return_reason_dq_flag"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its path under the warehouse root, schema and file layout.

    If `sets_aside` is true, rows are stored in a subfolder of each part, so the same write can emit
    side outputs next to them. If `key` is set, the table supports upserts on that column.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    sets_aside: bool = False
    key: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _string_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


RAW = {
    feed: Table(
        f"raw/{feed.name}",
        {**_string_columns(feed.columns), LOAD: "date"},
        partition_by=(LOAD,),
    )
    for feed in FEEDS
}

# Staging keeps the source column names, except for this unreliable timestamp, which stays a string.
STAGING_COLUMN_RENAMES = {"last_updated_ts": "last_updated_ts_raw"}


def _staged_columns(feed: Feed) -> dict[str, str]:
    types = {column.name: column.data_type for column in feed.typed} | {
        "gdpr_opt_out": "boolean"
    }
    return {
        STAGING_COLUMN_RENAMES.get(name, name): types.get(name, "string")
        for name in feed.columns
    }


def _master_staging_table(name: str, feed: Feed) -> Table:
    return Table(
        f"staging/{name}",
        {**_staged_columns(feed), LAST_BATCH_DATE: "date"},
        key=feed.key,
    )


STAGING = {
    STORES: _master_staging_table("store_information", STORES),
    PRODUCTS: _master_staging_table("product_master", PRODUCTS),
    CUSTOMERS: _master_staging_table("customer", CUSTOMERS),
    SALES: Table(
        "staging/sales_transaction",
        {**_staged_columns(SALES), DQ_FLAG: "string", LOAD: "date"},
        sets_aside=True,
    ),
}

# Bitmap of the sales ids staged before the most recent run that wrote to this table.
SALES_IDS = Table(
    "staging/sales_ids", {"block": "bigint", "present": "bigint"}, sort_by=("block",)
)


def _rejects(name: str, *raw_columns: str) -> Table:
    columns = {LOAD: "date", "reject_reason": "string", **_string_columns(raw_columns)}
    return Table(f"staging/{name}_rejects", {**columns, "loaded_at": "timestamp_ntz"})


# Sales rejects use two schemas in one folder. Reading narrow files with the wide schema returns
# nulls for the missing columns.
_NARROW_SALES_REJECT_COLUMNS = ("sales_id", "tax_amount_raw", "net_amount_raw")
INITIAL_SALES_REJECTS = _rejects("sales_transaction", *_NARROW_SALES_REJECT_COLUMNS)

REJECTS = {
    STORES: _rejects("store", "store_id", "opening_date", "latitude", "longitude"),
    PRODUCTS: _rejects(
        "product",
        "product_code",
        "product_sk",
        "launch_date",
        "last_price_revision",
        "mrp",
        "tax_pct",
    ),
    CUSTOMERS: _rejects(
        "customer",
        "customer_sk",
        "customer_id",
        "customer_name",
        "kyc_number",
        "email",
        "phone",
    ),
    SALES: _rejects(
        "sales_transaction",
        *_NARROW_SALES_REJECT_COLUMNS,
        "sales_id_raw",
        "quantity_raw",
        "gross_amount_raw",
        "discount_amount_raw",
        "transaction_ts_raw",
    ),
}


def _dimension_table(
    dimension: Dimension, suffix: str, key: str | None = None
) -> Table:
    """Define a dimension table. Each row also records the batch date it was first loaded in."""
    staging_columns = STAGING[dimension.feed].columns
    columns = {dimension.key: "bigint", dimension.natural_key: "string"}
    columns |= {name: staging_columns[name] for name in dimension.attributes}
    if dimension.keeps_history:
        columns |= {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}
    return Table(
        f"dw/dim_{dimension.name}_{suffix}", {**columns, LOAD: "date"}, key=key
    )


# Closed versions are immutable. Storing them separately keeps history append-only, and each batch
# only needs to be compared with the current rows.
CURRENT_MEMBERS = {
    dim: _dimension_table(dim, "current", dim.natural_key) for dim in DIMENSIONS
}
CLOSED_VERSIONS = {dim: _dimension_table(dim, "closed") for dim in HISTORY_DIMENSIONS}

DIM_DATE = Table(
    "dw/dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "day_name": "string",
        "day_of_week": "int",
        "is_weekend": "boolean",
        "month_num": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "fiscal_year": "int",
        "year_month": "string",
    },
)

_FACT_COLUMNS = {
    "sales_id": "bigint",
    "order_id": "string",
    "date_key": "int",
    "customer_key": "bigint",
    "product_key": "bigint",
    "store_key": "bigint",
    "sales_channel": "string",
    "quantity": "int",
    "gross_amount": AMOUNT_TYPE,
    "discount_amount": AMOUNT_TYPE,
    "tax_amount": AMOUNT_TYPE,
    "net_amount": AMOUNT_TYPE,
    "payment_mode": "string",
    "order_status": "string",
    "return_reason": "string",
    DQ_FLAG: "string",
    LOAD: "date",
    "sale_year": "int",
}

# Low-cardinality columns copied from each sale to its fact row.
FACT_LABELS = (
    "sales_channel",
    "quantity",
    "payment_mode",
    "order_status",
    "return_reason",
    DQ_FLAG,
)

# Filters on the year prune partitions; filters on the date key skip pages within the sorted files.
FACT = Table(
    "dw/fact_sales", _FACT_COLUMNS, partition_by=("sale_year",), sort_by=("date_key",)
)
REBUILT_FACT = Table(
    "dw/fact_sales_rebuilt", _FACT_COLUMNS, FACT.partition_by, FACT.sort_by
)

KEY_CHANGES = Table(
    "audit/rebuilt_key_changes",
    {
        "sales_id": "bigint",
        "net_amount": AMOUNT_TYPE,
        "dimension": "string",
        "old_key": "bigint",
        "new_key": "bigint",
    },
)

# Statuses and row counters recorded for each attempt to apply a batch.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
WITHDRAWN = "WITHDRAWN"
BATCH_COUNTERS = (
    "store_rows_upserted",
    "product_rows_upserted",
    "customer_rows_upserted",
    "sales_rows_appended",
    "dim_customer_closed",
    "dim_customer_inserted",
    "dim_product_closed",
    "dim_product_inserted",
    "fact_rows_appended",
)

# `receipt` distinguishes deliveries with the same batch date. A late-arriving delivery is rejected
# if it has conflicts. Batches applied in the same pass share its start and end timestamps.
BATCH_EVENTS = Table(
    "audit/batch_events",
    {
        "batch_id": "bigint",
        LOAD: "date",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        **dict.fromkeys(BATCH_COUNTERS, "bigint"),
        "error_message": "string",
        "receipt": "string",
        "is_late": "boolean",
        "conflicts": "bigint",
        "batches_in_pass": "int",
    },
)

FILE_LEDGER = Table(
    "audit/file_ledger",
    {
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "outcome": "string",
        "reason": "string",
        "rows_loaded": "bigint",
    },
)

FILE_FAULTS = Table(
    "audit/file_faults",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "reason": "string",
        "fault": "string",
        "column_name": "string",
        "record_no": "bigint",
        "field_count": "int",
        "record_text": "string",
    },
)

ERASURES = Table(
    "audit/erasures",
    {"erased_at": "timestamp_ntz", "layer": "string", "rows_erased": "bigint"},
)

MONTHLY_TOTALS = Table(
    "marts/monthly_totals",
    {"year_month": "string", "total_lines": "bigint", "total_net": TOTAL_TYPE},
)

MONTHLY_REFRESHES = Table(
    "marts/monthly_refreshes",
    {
        LOAD: "date",
        "year_month": "string",
        "added_lines": "bigint",
        "added_net": TOTAL_TYPE,
        "total_lines": "bigint",
        "total_net": TOTAL_TYPE,
        "restated": "boolean",
    },
)

# Per-run deltas for each affected store and date. Sum them to get the totals.
STORE_REVENUE_ADDITIONS = Table(
    "marts/store_revenue_additions",
    {
        "store_id": "string",
        "sale_date": "date",
        "num_transactions": "bigint",
        "total_net_revenue": TOTAL_TYPE,
        "returned_net": TOTAL_TYPE,
    },
)

PRICE_CHANGES = Table(
    "marts/price_changes",
    {
        "product_code": "string",
        LOAD: "date",
        "old_mrp": "decimal(10,2)",
        "new_mrp": "decimal(10,2)",
        "old_tax_pct": "decimal(5,2)",
        "new_tax_pct": "decimal(5,2)",
        "mrp_change_pct": "decimal(18,2)",
    },
)

SALES_FIELD_DEFECTS = Table(
    "audit/sales_field_defects",
    {
        LOAD: "date",
        "column_name": "string",
        "total_rows": "bigint",
        "blank_rows": "bigint",
        "malformed_rows": "bigint",
        "unreadable_rows": "bigint",
    },
)

ALL_TABLES = (
    *RAW.values(),
    *STAGING.values(),
    SALES_IDS,
    *REJECTS.values(),
    *CURRENT_MEMBERS.values(),
    *CLOSED_VERSIONS.values(),
    DIM_DATE,
    FACT,
    REBUILT_FACT,
    KEY_CHANGES,
    BATCH_EVENTS,
    FILE_LEDGER,
    FILE_FAULTS,
    ERASURES,
    MONTHLY_TOTALS,
    MONTHLY_REFRESHES,
    STORE_REVENUE_ADDITIONS,
    PRICE_CHANGES,
    SALES_FIELD_DEFECTS,
)

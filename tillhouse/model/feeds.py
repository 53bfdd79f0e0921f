"""Definitions of the four source feeds: their raw string columns, keys and target data types.

A *load* is the set of rows, across all feeds, that share a `batch_date`. A null date marks the
initial extract, which precedes every daily batch.
"""

from dataclasses import dataclass
from datetime import date

from tillhouse.functions.forms import DMY, ISO, SDEC, TIMESTAMP, UDEC, UINT, TextFormat
from tillhouse.functions.money import AMOUNT_TYPE

LOAD = "batch_date"

BatchDate = date | None


@dataclass(frozen=True)
class TypedColumn:
    """A string column that is parsed as a number, date or timestamp.

    The initial extract predates source-side validation, so in that load a `lenient` column may be
    blank or, if numeric, negative.
    """

    name: str
    form: TextFormat
    data_type: str
    lenient: bool = False


@dataclass(frozen=True)
class Feed:
    """A source feed. `sequence` is the source row number column; deduplication keeps the lowest."""

    name: str
    entity: str
    key: str
    columns: tuple[str, ...]
    typed: tuple[TypedColumn, ...]
    sequence: str | None = None

    @property
    def file_name(self) -> str:
        """The name of the feed's source file."""
        return f"{self.name}.csv"

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema of the source file."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: the source columns plus the batch date."""
        return f"{self.text_schema}, {LOAD} date"

    def typed_column(self, name: str) -> TypedColumn | None:
        """Return the column's type definition, or None if it remains a string."""
        return next((column for column in self.typed if column.name == name), None)


STORES = Feed(
    name="store_information",
    entity="store",
    key="store_id",
    columns=(
        "store_id",
        "store_name",
        "region",
        "ownership_model",
        "opening_date",
        "city",
        "state",
        "country",
        "latitude",
        "longitude",
        "store_status",
    ),
    typed=(
        TypedColumn("opening_date", ISO, "date", lenient=True),
        TypedColumn("latitude", SDEC, "decimal(9,6)", lenient=True),
        TypedColumn("longitude", SDEC, "decimal(9,6)", lenient=True),
    ),
)

PRODUCTS = Feed(
    name="product_master",
    entity="product",
    key="product_code",
    sequence="product_sk",
    columns=(
        "product_sk",
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "launch_date",
        "mrp",
        "tax_pct",
        "product_status",
        "last_price_revision",
    ),
    typed=(
        TypedColumn("product_sk", UINT, "int", lenient=True),
        TypedColumn("launch_date", ISO, "date"),
        TypedColumn("mrp", UDEC, "decimal(10,2)", lenient=True),
        TypedColumn("tax_pct", UDEC, "decimal(5,2)", lenient=True),
        TypedColumn("last_price_revision", ISO, "date", lenient=True),
    ),
)

CUSTOMERS = Feed(
    name="customer_management_system",
    entity="customer",
    key="customer_id",
    sequence="customer_sk",
    columns=(
        "customer_sk",
        "customer_id",
        "customer_name",
        "dob",
        "gender",
        "kyc_type",
        "kyc_number",
        "onboard_date",
        "status",
        "loyalty_tier",
        "city",
        "state",
        "country",
        "email",
        "phone",
        "last_updated_ts",
        "gdpr_opt_out",
    ),
    typed=(
        TypedColumn("customer_sk", UINT, "int", lenient=True),
        TypedColumn("dob", DMY, "date", lenient=True),
        TypedColumn("onboard_date", DMY, "date"),
    ),
)

SALES = Feed(
    name="sales_transaction",
    entity="sales",
    key="sales_id",
    columns=(
        "sales_id",
        "order_id",
        "transaction_ts",
        "sales_channel",
        "customer_id",
        "product_code",
        "store_id",
        "quantity",
        "gross_amount",
        "discount_amount",
        "tax_amount",
        "net_amount",
        "payment_mode",
        "order_status",
        "return_reason",
    ),
    typed=(
        TypedColumn("sales_id", UINT, "bigint"),
        TypedColumn("transaction_ts", TIMESTAMP, "timestamp_ntz", lenient=True),
        TypedColumn("quantity", UINT, "int", lenient=True),
        TypedColumn("gross_amount", UDEC, AMOUNT_TYPE, lenient=True),
        TypedColumn("discount_amount", UDEC, AMOUNT_TYPE, lenient=True),
        TypedColumn("tax_amount", UDEC, AMOUNT_TYPE),
        TypedColumn("net_amount", UDEC, AMOUNT_TYPE),
    ),
)

MASTER_FEEDS = (STORES, PRODUCTS, CUSTOMERS)
FEEDS = (*MASTER_FEEDS, SALES)

# Order statuses that get special handling. Others pass through unchanged.
DELIVERED = "DELIVERED"
RETURN_STATUSES = ("RETURNED", "CANCELLED")


def load_order(load: BatchDate) -> tuple[bool, BatchDate]:
    """Return a sort key that puts the initial extract before the daily batches."""
    return load is not None, load

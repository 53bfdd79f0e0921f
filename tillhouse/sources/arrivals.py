"""Read pre-parsed deliveries, keyed by delivery id, from `extra_deliveries` and its row tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.model.feeds import CUSTOMERS, LOAD, MASTER_FEEDS, PRODUCTS, SALES, STORES
from tillhouse.operators.frames import union_all
from tillhouse.sources.feeds import RawFeeds, read_table

DELIVERY_ID = "delivery_id"
ROW_TABLES = {
    STORES: "extra_stores",
    PRODUCTS: "extra_products",
    CUSTOMERS: "extra_customers",
    SALES: "extra_sales",
}
_ARRIVALS_SCHEMA = f"{DELIVERY_ID} bigint, {LOAD} date, arrived_at timestamp_ntz"


@dataclass(frozen=True)
class Arrival:
    """A single delivery. `feeds` contains only its rows, tagged with its batch date."""

    delivery_id: int
    batch_date: date
    has_masters: bool
    feeds: RawFeeds

    @property
    def receipt(self) -> str:
        """The delivery's identifier in the audit log."""
        return f"delivery {self.delivery_id}"

    @staticmethod
    def id_in(receipt: Column) -> Column:
        """Extract the delivery id from a logged receipt, or null for any other kind of receipt."""
        return F.regexp_extract(receipt, r"^delivery (.+)", 1).try_cast("bigint")


def read_arrivals(spark: SparkSession, data_dir: str) -> list[Arrival]:
    """Read deliveries ordered by arrival time, then id. Rows of unlisted deliveries are ignored."""
    tables = {
        feed: read_table(
            spark, data_dir, name, f"{feed.text_schema}, {DELIVERY_ID} bigint"
        )
        for feed, name in ROW_TABLES.items()
    }
    master_df = union_all(tables[feed].select(DELIVERY_ID) for feed in MASTER_FEEDS)
    deliveries_df = (
        read_table(spark, data_dir, "extra_deliveries", _ARRIVALS_SCHEMA)
        .join(master_df.groupBy(DELIVERY_ID).count(), DELIVERY_ID, "left")
        .orderBy("arrived_at", DELIVERY_ID)
        .select(DELIVERY_ID, LOAD, F.col("count").isNotNull())
    )

    def build_arrival(delivery_id: int, batch_date: date, has_masters: bool) -> Arrival:
        in_delivery = F.col(DELIVERY_ID) == delivery_id
        load_col = date_literal(batch_date).alias(LOAD)
        feeds = {
            feed: tables[feed].filter(in_delivery).select(*feed.columns, load_col)
            for feed in tables
        }
        return Arrival(delivery_id, batch_date, has_masters, feeds)

    return [build_arrival(*row) for row in deliveries_df.collect()]

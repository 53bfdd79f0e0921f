"""A tiny shop whose results can be worked out by hand. All of its data is made up for the tests."""

import csv
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.rows import make_df
from tillhouse.model.feeds import (
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    SALES,
    STORES,
    Feed,
    BatchDate,
)
from tillhouse.sources.feeds import RawFeeds

Records = Mapping[Feed, Sequence[str]]

BATCH_DATE = date(2024, 4, 10)


def customer(
    row_id: int,
    customer_id: str,
    tier: str,
    opt_out: str = "N",
    dob: str = "05-03-1990",
) -> str:
    """Build a CSV record for a customer onboarded on 1 January 2023."""
    contact_fields = f"{customer_id.lower()}@example.com,-555-0100,12:34.5"
    identity_fields = f"Name {customer_id},{dob},F,ID,K{customer_id}"
    return f"{row_id},{customer_id},{identity_fields},01-01-2023,ACTIVE,{tier},X,Y,Z,{contact_fields},{opt_out}"


def make_sale(
    sales_id: int,
    timestamp: str,
    business_keys: str,
    amounts: str,
    trailing_fields: str = "CARD,DELIVERED,",
) -> str:
    """Build a sales CSV record.

    `business_keys` holds the customer, product and store keys; `amounts` starts with the quantity.
    """
    return f"{sales_id},ORD{sales_id},{timestamp},STORE,{business_keys},{amounts},{trailing_fields}"


KETTLE_AMOUNTS = "1,100.00,0.00,18.00,118.00"
LAMP_AMOUNTS = "1,50.00,0.00,2.50,52.50"

INITIAL_RECORDS: Records = {
    STORES: [
        "ST1,Harbour,West,Franchise,2020-01-15,Port,Coast,Land,19.076,72.8777,ACTIVE",
        "ST2,Lakeside,East,Owned,2024-04-01,Mere,Inland,Land,45.0,88.3639,RENOVATION",
    ],
    PRODUCTS: [
        "1,SKU1,Kettle,Home,Kitchen,Acme,2023-01-01,100.00,18,ACTIVE,2023-06-01",
        "2,SKU2,Lamp,Home,Lighting,Acme,2024-04-01,50.00,5,ACTIVE,2024-03-01",
    ],
    CUSTOMERS: [
        customer(10, "C1", "BRONZE"),
        customer(9, "C1", "SILVER"),
        customer(11, "C2", "GOLD", opt_out="Y"),
        customer(12, "C3", "", opt_out=""),
    ],
    SALES: [
        make_sale(1, "2024-03-31 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS),
        make_sale(
            2,
            "2024-03-31 23:59:59",
            "C2,SKU2,ST2",
            "2,100.00,10.00,4.50,94.50",
            "UPI,RETURNED,",
        ),
        make_sale(
            3,
            "2024-04-01T00:00:00",
            "C2,SKU2,ST2",
            LAMP_AMOUNTS,
            "UPI,DELIVERED,DAMAGED",
        ),
        make_sale(
            4,
            "2024-04-02 09:00:00",
            "C9,SKU1,ST9",
            "1,100.00,0,18,120",
            "CASH,CANCELLED,LATE",
        ),
        make_sale(
            5, "2024-04-02 09:30:00", "C1,SKU1,ST1", "1,10.00,20.00,-1.80,-11.80"
        ),
        make_sale(6, "2024-04-02 09:45:00", "C1,SKU1,ST1", "1,100.00,0.00,,118.00"),
    ],
}

BATCH_RECORDS: Records = {
    STORES: [
        "ST2,Lakeside,East,Owned,2024-04-01,Mere,Inland,Land,22.5726,88.3639,ACTIVE",
        "ST3,Hillside,North,Franchise,01/04/2024,Peak,Upland,Land,28.6,77.2,ACTIVE",
    ],
    PRODUCTS: [
        "1,SKU1,Kettle,Home,Kitchen,Acme,2023-01-01,110.00,18,ACTIVE,2024-04-10",
        "20,SKU2,Lamp,Home,Lighting,Acme,2024-04-01,50,5.00,ACTIVE,2024-03-01",
    ],
    CUSTOMERS: [
        customer(9, "C1", "GOLD"),
        customer(13, "C4", "SILVER"),
        customer(14, "C4", "GOLD"),
        customer(15, "C5", "GOLD", dob="1990-01-01"),
        customer(16, "UNKNOWN", "GOLD"),
    ],
    SALES: [
        make_sale(
            1,
            "2024-03-31 10:00:00",
            "C1,SKU1,ST1",
            KETTLE_AMOUNTS,
            "CARD,RETURNED,DAMAGED",
        ),
        make_sale(7, "2024-04-09 12:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS),
        make_sale(
            8, "2024-04-10 12:00:00", "C1,SKU1,ST1", "1,110.00,0.00,19.80,129.80"
        ),
        make_sale(
            9, "2024-04-09 13:00:00", "C4,SKU2,ST2", LAMP_AMOUNTS, "UPI,DELIVERED,"
        ),
        make_sale(
            10, "2024-04-10 14:00:00", "C2,SKU2,ST1", "two,100.00,0.00,5.00,105.00"
        ),
    ],
}


def write_csv_files(output_dir: Path, records: Records) -> None:
    """Write one CSV file with a header for each feed in `records`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed, lines in records.items():
        (output_dir / feed.file_name).write_text(
            "\n".join([",".join(feed.columns), *lines, ""])
        )


def make_raw_feeds(
    spark: SparkSession, batches: Mapping[BatchDate, Records]
) -> RawFeeds:
    """Build a DataFrame in the raw landing schema for each feed from the given batches."""

    def parse_rows(feed: Feed) -> list[tuple]:
        return [
            (*(field or None for field in fields), batch_date)
            for batch_date, records in batches.items()
            for fields in csv.reader(records.get(feed, []))
        ]

    return {feed: make_df(spark, feed.raw_schema, parse_rows(feed)) for feed in FEEDS}

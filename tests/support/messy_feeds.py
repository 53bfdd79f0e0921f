"""Generate small, very dirty tables with low-cardinality keys, duplicates and invalid values.

All names, numbers, addresses and data quality defects are synthetic.
"""

import csv
import io
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions.forms import DMY, ISO, SDEC, TIMESTAMP, UDEC, UINT
from tillhouse.model.feeds import (
    CUSTOMERS,
    FEEDS,
    LOAD,
    PRODUCTS,
    SALES,
    STORES,
    Feed,
    BatchDate,
)
from tillhouse.model.tables import BATCH_COUNTERS
from tillhouse.sources.arrivals import ROW_TABLES

BATCH_DATES = (
    date(2025, 7, 7),
    date(2025, 7, 8),
    date(2025, 10, 1),
    date(2025, 12, 31),
)
ALL_LOADS = (None, None, None, *BATCH_DATES)
FEED_SIZES = {STORES: 40, PRODUCTS: 130, CUSTOMERS: 200, SALES: 1500}

EDGE_CASE_STRINGS = (
    *(None, "", " ", "NA", "null", "#note", "007", "UNKNOWN", " padded "),
    *(
        "a,b",
        '12" pan',
        '"quoted"',
        "back\\slash\\",
        "two\nlines",
        "end\n",
        "cr\r\nlf",
        '",\n"',
    ),
    *("größe", "～", "\U0001f600"),
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    " 1",
    "1\n",
    "-1",
    "-0",
    "+1",
    "３",
    "1e3",
    "0",
    "000000000000000000007",
)
_EDGE_CASE_DECIMALS = (
    *_EDGE_CASE_NUMBERS,
    *(
        ".5",
        "5.",
        "1,5",
        "-2.345",
        "0.00",
        "0.005",
        "50.000000000000000000001",
        "38.0000001",
    ),
    *(
        "999.994",
        "999.9999995",
        "99999999.995",
        "9999999999.994",
        "9999999999.995",
        "9" * 45,
    ),
)
EDGE_CASE_VALUES = {
    UINT: (
        *_EDGE_CASE_NUMBERS,
        "1.0",
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9" * 19,
    ),
    UDEC: _EDGE_CASE_DECIMALS,
    SDEC: _EDGE_CASE_DECIMALS,
    ISO: (
        *(
            None,
            "",
            "2024",
            "2024-02-30",
            "2024-2-3",
            "01/04/2024",
            "01-04-2024",
            "2024-01-01\n",
        ),
        *("0000-01-01", "0001-01-01", "1582-10-10", "2026-06-01", "9999-12-31"),
    ),
    DMY: (
        *(None, "", "1-2-2020", "29-02-2023", "29-02-2024", "1990-01-01", "30/12/1977"),
        *(
            "01-01-0000",
            "01-01-0001",
            "30-12-1925",
            "31-12-1925",
            "01-01-2026",
            "31-12-9999",
        ),
    ),
    TIMESTAMP: (
        *(
            None,
            "",
            "2025-01-05",
            "05-01-2025 10:00",
            "2025-02-30 10:00:00",
            "0000-01-01 00:00:00",
        ),
        *("2025-01-05 24:00:00", "2025-01-05 23:59:60", "2025-01-05 10:00:00 approx"),
        *("2025-01-05 10:00:00\n", "2025-01-05 10:00:00.", "2025-03-31T23:30:00+05:30"),
        *(
            "2025-01-05 10:00:00.1234569Z",
            "2025-01-05 10:00:00-99:99",
            "2018-11-04 00:30:00",
        ),
        *("1969-12-31 23:59:59.9999999", "1970-01-01 00:00:00", "2035-12-31 23:59:59"),
        "2036-01-01 00:00:00",
    ),
}


def write_messy_tables(
    output_dir: Path,
    seed: int,
    batch_dates: Sequence[BatchDate] = ALL_LOADS,
    scale: float = 1.0,
) -> None:
    """Write the four feeds as three Parquet files each, plus delivery tables and a batch log."""
    rng = random.Random(seed)
    for feed, size in FEED_SIZES.items():
        rows = [
            {**row, LOAD: rng.choice(batch_dates)}
            for row in generate_messy_rows(rng, feed, int(size * scale))
        ]
        schema = pa.schema(
            {**dict.fromkeys(feed.columns, pa.string()), LOAD: pa.date32()}
        )
        _write(output_dir, feed.name, rows, schema, files=3)
    _write_deliveries(output_dir, rng, scale)
    _write_batch_log(output_dir, rng, scale)
    _write_arrivals(output_dir, rng, scale)


def generate_messy_rows(
    rng: random.Random, feed: Feed, num_rows: int
) -> list[dict[str, str | None]]:
    """Generate rows for a feed, including many duplicates that are exact or differ in one column."""
    valid_generators = _make_valid_value_generators(rng)

    def generate_value(name: str) -> str | None:
        typed_column = feed.typed_column(name)
        if rng.random() < 0.06:
            return rng.choice(
                EDGE_CASE_VALUES[typed_column.form]
                if typed_column
                else EDGE_CASE_STRINGS
            )
        generator = valid_generators.get(name) or valid_generators.get(
            typed_column.form if typed_column else None
        )
        return generator() if generator else f"{name} {rng.randrange(3)}"

    rows = []
    while len(rows) < num_rows:
        if rows and rng.random() < 0.3:
            changed_columns = rng.sample(feed.columns, rng.randrange(2))
            rows.append(
                {
                    **rng.choice(rows),
                    **{name: generate_value(name) for name in changed_columns},
                }
            )
        else:
            rows.append({name: generate_value(name) for name in feed.columns})
    return rows


def format_csv_line(
    values: Sequence[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Format values as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_valid_value_generators(rng: random.Random) -> dict[object, Callable[[], str]]:
    def make_key_generator(prefix: str, cardinality: int) -> Callable[[], str]:
        return (
            lambda: f"{prefix}{1 if rng.random() < 0.3 else rng.randrange(cardinality)}"
        )

    def generate_date() -> date:
        return date(2026, 1, 10) - timedelta(days=int(rng.expovariate(1 / 200)))

    def generate_sale_timestamp() -> str:
        near_batch_date = rng.choice(BATCH_DATES) - timedelta(days=rng.randrange(2))
        return f"{near_batch_date if rng.random() < 0.3 else generate_date()} {rng.randrange(24):02}:15:00"

    return {
        "store_id": make_key_generator("S", 12),
        "product_code": make_key_generator("P", 30),
        "customer_id": make_key_generator("C", 70),
        "order_id": make_key_generator("O", 150),
        "sales_id": lambda: rng.choice(["", "", "0"]) + make_key_generator("", 3000)(),
        "customer_name": lambda: "".join(rng.choices("aAbé", k=rng.randrange(2, 6))),
        "dob": lambda: rng.choice(["01-01-1970", "29-02-1988"]),
        "kyc_number": lambda: f"K{rng.randrange(900)}",
        "email": lambda: f"user{rng.randrange(900)}@example.com",
        "phone": lambda: rng.choice(["-555{:07}", "555-{:07}"]).format(
            rng.randrange(900)
        ),
        "last_updated_ts": lambda: rng.choice(
            ["12:34.5", "12:34", "2025-01-01 00:00:00"]
        ),
        "gdpr_opt_out": lambda: rng.choice("YNNy"),
        "order_status": lambda: rng.choice(
            ["DELIVERED", "RETURNED", "CANCELLED", "returned"]
        ),
        "return_reason": lambda: rng.choice([None, "", "DAMAGED"]),
        UINT: lambda: str(rng.randrange(1, 13)),
        UDEC: lambda: rng.choice(["18", "18.00", f"{rng.uniform(0, 60):.2f}"]),
        SDEC: lambda: f"{rng.uniform(0, 100):.7f}",
        ISO: lambda: generate_date().isoformat(),
        DMY: lambda: generate_date().strftime("%d-%m-%Y"),
        TIMESTAMP: generate_sale_timestamp,
    }


def _write_deliveries(output_dir: Path, rng: random.Random, scale: float) -> None:
    files, records = [], []
    folders = [
        "2026-01-05",
        "2026-01-06",
        "2026-01-09",
        "2026-01-20",
        "2026-02-30",
        "resend",
    ]
    for folder in folders if scale else []:
        for feed in FEEDS:
            header, lines = _generate_delivery_file(
                rng, feed, int(FEED_SIZES[feed] * scale) // 10
            )
            file_name = rng.choice(
                [feed.file_name] * 10 + [f"{feed.name}.CSV", f"old_{feed.file_name}"]
            )
            records += [{"file_id": len(files), "record_text": line} for line in lines]
            files.append(
                {"folder": folder, "file_name": file_name, "header_text": header}
            )
    upload_metadata = {"modified_at": datetime(2026, 2, 1)}
    string_fields = dict.fromkeys(("folder", "file_name", "header_text"), pa.string())
    _write(
        output_dir,
        "incoming_files",
        [{"file_id": i, **file, **upload_metadata} for i, file in enumerate(files)],
        pa.schema(
            {"file_id": pa.int64(), **string_fields, "modified_at": pa.timestamp("us")}
        ),
    )
    _write(
        output_dir,
        "incoming_records",
        [{"record_id": i, **record} for i, record in enumerate(records)],
        pa.schema(
            {"record_id": pa.int64(), "file_id": pa.int64(), "record_text": pa.string()}
        ),
        files=3,
    )


def _generate_delivery_file(
    rng: random.Random, feed: Feed, num_rows: int
) -> tuple[str | None, list[str]]:
    columns = rng.sample(feed.columns, len(feed.columns))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    header = rng.choice(["", "\N{BOM}"]) + format_csv_line(columns, quoting)
    lines = [
        format_csv_line([row[name] for name in columns], quoting)
        for row in generate_messy_rows(rng, feed, num_rows)
    ]
    lines += ["", "short,record", 'plain 5" quote,x"', '""']
    corruption_type = rng.randrange(8)
    if corruption_type == 0:
        header = rng.choice(
            [
                None,
                "",
                '"open',
                format_csv_line(columns[1:]),
                f"{header},{columns[0]},é,,Z",
            ]
        )
    elif corruption_type == 1:
        lines.append(rng.choice(['"closed" too early', "," * len(columns)]))
    rng.shuffle(lines)
    return header, lines


def _write_batch_log(output_dir: Path, rng: random.Random, scale: float) -> None:
    attempts = []
    for batch_id in range(int(12 * scale)):
        started_at = datetime(2018, 11, 3, 23) + timedelta(days=rng.randrange(10))
        duration = timedelta(hours=rng.randrange(30), microseconds=rng.randrange(10**6))
        attempts.append(
            {
                "batch_id": batch_id,
                LOAD: started_at.date(),
                "started_at": started_at,
                "finished_at": rng.choice(
                    [None, started_at + duration, started_at + duration]
                ),
                "status": rng.choice(["RUNNING", "SUCCESS", "FAILED"]),
                **{name: rng.choice([None, 3]) for name in BATCH_COUNTERS},
            }
        )
    columns = {"batch_id": pa.int64(), LOAD: pa.date32()}
    columns |= dict.fromkeys(("started_at", "finished_at"), pa.timestamp("us"))
    columns |= {"status": pa.string(), **dict.fromkeys(BATCH_COUNTERS, pa.int32())}
    _write(
        output_dir,
        "etl_batch_log",
        attempts,
        pa.schema({**columns, "error_message": pa.string()}),
    )


def _write_arrivals(output_dir: Path, rng: random.Random, scale: float) -> None:
    """Write deliveries that arrive in reverse ID order, plus orphan rows for an unlisted delivery."""
    deliveries = {
        9: (BATCH_DATES[-1], FEEDS),
        8: (BATCH_DATES[0], [SALES]),
        7: (date(2025, 9, 1), FEEDS),
        6: (BATCH_DATES[-1], [CUSTOMERS, SALES]),
        5: (date(2025, 11, 1), [STORES]),
    }
    delivery_rows = [
        {
            "delivery_id": delivery_id,
            LOAD: batch_date,
            "arrived_at": datetime(2026, 1, 20 - delivery_id),
        }
        for delivery_id, (batch_date, _) in deliveries.items()
    ]
    columns = {
        "delivery_id": pa.int64(),
        LOAD: pa.date32(),
        "arrived_at": pa.timestamp("us"),
    }
    _write(output_dir, "extra_deliveries", delivery_rows, pa.schema(columns))
    for feed, table_name in ROW_TABLES.items():
        delivery_ids = [
            0,
            *(
                delivery_id
                for delivery_id, (_, feeds) in deliveries.items()
                if feed in feeds
            ),
        ]
        rows = generate_messy_rows(rng, feed, int(FEED_SIZES[feed] * scale))
        schema = pa.schema(
            {**dict.fromkeys(feed.columns, pa.string()), "delivery_id": pa.int64()}
        )
        _write(
            output_dir,
            table_name,
            [{**row, "delivery_id": rng.choice(delivery_ids)} for row in rows],
            schema,
        )


def _write(
    output_dir: Path,
    table_name: str,
    rows: list[dict],
    schema: pa.Schema,
    files: int = 1,
) -> None:
    table_dir = output_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[part::files], schema),
            table_dir / f"{part}.parquet",
        )

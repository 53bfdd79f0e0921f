"""Data profiling for raw feeds: blank values, duplicates, invalid formats and orphaned keys.

Profiles are read-only and cover every landed row, whether or not it is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.forms import DMY, ISO, SINT, TIMESTAMP, UDEC, UINT
from tillhouse.functions.logic import count_true
from tillhouse.functions.text import is_blank, is_non_empty, matches
from tillhouse.model.feeds import (
    CUSTOMERS,
    LOAD,
    MASTER_FEEDS,
    PRODUCTS,
    SALES,
    STORES,
    Feed,
)
from tillhouse.operators.constraints import count_foreign_key_violations
from tillhouse.operators.frames import (
    explode_labelled_rows,
    sum_by_key,
    union_all,
    union_labelled,
)
from tillhouse.operators.profiling import (
    COLUMN_NAME,
    VALUE,
    count_blanks,
    cells,
    count_by_key,
    find_duplicate_keys,
    count_patterns,
    classify_pattern,
    value_counts,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.validation import BLANK, MALFORMED, UNREADABLE, defect
from tillhouse.sources.feeds import RawFeeds

LABEL_COLUMNS = {
    STORES: ("region", "ownership_model", "store_status", "country"),
    PRODUCTS: ("category", "subcategory", "brand", "product_status"),
    CUSTOMERS: (
        "gender",
        "kyc_type",
        "status",
        "loyalty_tier",
        "gdpr_opt_out",
        "country",
    ),
    SALES: ("sales_channel", "payment_mode", "order_status", "return_reason"),
}

_MATCH_ANY = "(?s:.*)"

# Named patterns for the date and timestamp format reports, in matching order.
DATE_PATTERNS = {
    "YYYY-MM-DD": ISO.pattern,
    "DD-MM-YYYY": DMY.pattern,
    "DD/MM/YYYY": r"\d{2}/\d{2}/\d{4}",
}
UPDATE_TIME_PATTERNS = {
    "FULL_TIMESTAMP": TIMESTAMP.pattern,
    "TIME_ONLY_TRUNCATED": r"\d{2}:\d{2}(\.\d+)?",
}
SALE_TIME_PATTERNS = {
    "FULL_TIMESTAMP": TIMESTAMP.pattern,
    "DATE_ONLY": ISO.pattern,
    "DD-MM-YYYY_VARIANT": DMY.pattern + _MATCH_ANY,
}

PHONE_LENGTH = 10


def row_counts(feeds: RawFeeds) -> DataFrame:
    """Return the `row_count` of each feed."""
    counts = {
        feed.name: df.agg(F.count("*").alias("row_count")) for feed, df in feeds.items()
    }
    return union_labelled("feed", counts)


def blank_profile(feeds: RawFeeds) -> DataFrame:
    """Count total rows and blank values for every string column."""
    blank_counts = {
        feed.name: count_blanks(df, feed.columns) for feed, df in feeds.items()
    }
    return union_labelled("feed", blank_counts)


def duplicate_keys(feeds: RawFeeds) -> DataFrame:
    """Find duplicate raw keys; `n` greater than `num_loads` indicates duplicates within a load."""
    key_columns = {feed: [feed.key] for feed in feeds} | {
        CUSTOMERS: ["customer_id", "customer_sk"]
    }
    keys = union_all(cells(df, key_columns[feed], LOAD) for feed, df in feeds.items())
    return (
        count_by_key(keys, COLUMN_NAME, VALUE, LOAD)
        .groupBy(COLUMN_NAME, F.col(VALUE).alias("key_value"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("num_loads"))
        .filter(F.col("n") > 1)
    )


def duplicate_identities(customers: DataFrame) -> DataFrame:
    """Find duplicate KYC numbers, emails and phones. Blanks are ignored except for phones."""
    identities = cells(customers, ("kyc_number", "email", "phone"), "customer_id")
    identities = identities.filter(
        is_non_empty(F.col(VALUE)) | (F.col(COLUMN_NAME) == "phone")
    )
    customer_count = F.count_distinct("customer_id").alias("num_customers")
    return find_duplicate_keys(identities, [COLUMN_NAME, VALUE], customer_count)


def duplicate_order_lines(sales: DataFrame) -> DataFrame:
    """Find products that appear more than once in the same order."""
    return find_duplicate_keys(sales, ["order_id", "product_code"])


def value_frequencies(feeds: RawFeeds) -> DataFrame:
    """Return value counts for each categorical column, most frequent first."""
    counts = {
        feed.name: value_counts(df, LABEL_COLUMNS[feed]) for feed, df in feeds.items()
    }
    return union_labelled("feed", counts).orderBy("feed", COLUMN_NAME, F.desc("n"))


def date_format_census(feeds: RawFeeds) -> DataFrame:
    """Count date formats in the master feeds. Checks the pattern only, not calendar validity."""
    date_columns = {
        feed: [column.name for column in feed.typed if column.data_type == "date"]
        for feed in MASTER_FEEDS
    }
    return union_all(
        count_patterns(feeds[feed], columns, DATE_PATTERNS, "date_pattern")
        for feed, columns in date_columns.items()
    )


def timestamp_format_census(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the formats of customer update timestamps and sale timestamps."""
    sale_time_counts = count_patterns(
        sales, ["transaction_ts"], SALE_TIME_PATTERNS, "ts_pattern"
    )
    return _count_update_time_patterns(customers).union(sale_time_counts)


def top_malformed_update_times(customers: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most frequent update timestamps that do not start with an ISO date."""
    malformed = customers.filter(
        ~matches(F.col("last_updated_ts"), ISO.pattern + _MATCH_ANY)
    )
    counts = count_by_key(malformed, "last_updated_ts")
    return counts.orderBy(F.desc("n"), "last_updated_ts").limit(limit)


def kyc_length_profile(customers: DataFrame) -> DataFrame:
    """Count KYC numbers by document type and length."""
    kyc_number = F.col("kyc_number")
    length_counts = count_by_key(
        customers.filter(is_non_empty(kyc_number)),
        "kyc_type",
        F.length(kyc_number).alias("kyc_len"),
    )
    return length_counts.orderBy(F.asc_nulls_last("kyc_type"), "kyc_len")


def phone_quality(customers: DataFrame) -> DataFrame:
    """Return one row counting negative, non-numeric and wrong-length (ignoring hyphens) phones."""
    phone = F.col("phone")
    wrong_length = F.length(F.replace(phone, F.lit("-"))) != PHONE_LENGTH
    return customers.agg(
        F.count("*").alias("total"),
        F.count_if(phone.startswith("-")).alias("negative_phones"),
        F.count_if(~SINT.holds(phone)).alias("non_numeric_phones"),
        F.count_if(wrong_length).alias("wrong_length_phones"),
    )


def negative_phone_sample(customers: DataFrame, limit: int = 20) -> DataFrame:
    """Return a sample of phones with a leading minus sign, sorted for deterministic output."""
    negative_phones = customers.filter(F.col("phone").startswith("-")).select(
        "customer_id", "phone"
    )
    return negative_phones.orderBy(F.asc_nulls_last("customer_id"), "phone").limit(
        limit
    )


def sales_numeric_validity(sales: DataFrame) -> DataFrame:
    """Return one row counting malformed amounts and quantities that are not positive integers."""
    return sales.agg(*_invalid_number_counts())


def compute_sales_metrics(sales: DataFrame) -> DataFrame:
    """Compute counts for four sales reports in one pass, by order status and timestamp format."""
    ts_pattern = classify_pattern(F.col("transaction_ts"), SALE_TIME_PATTERNS).alias(
        "ts_pattern"
    )
    blank_counts = (
        F.count_if(is_blank(F.col(name))).alias(name) for name in SALES.columns
    )
    return sales.groupBy("order_status", ts_pattern).agg(
        F.count("*").alias("n"),
        F.struct(*blank_counts).alias("blanks"),
        F.struct(*_invalid_number_counts()).alias("bad_numbers"),
    )


def build_profile_reports(feeds: RawFeeds, metrics: DataFrame) -> dict[str, DataFrame]:
    """Build four reports, keyed by name, using the sales `metrics` from `compute_sales_metrics`."""
    totals = sum_by_key([metrics.select("n", "blanks.*")])
    blank_counts = {
        name: {"total_rows": F.col("n"), "blank_rows": F.col(name)}
        for name in SALES.columns
    }
    sales_blanks = totals.select(
        F.lit(SALES.name), explode_labelled_rows(COLUMN_NAME, blank_counts)
    )
    sale_time_counts = metrics.groupBy(F.lit("transaction_ts"), "ts_pattern").sum("n")
    no_reason_count = F.col("blanks.return_reason")
    reason_counts = (F.col("n") - no_reason_count).alias(
        "has_reason"
    ), no_reason_count.alias("no_reason")
    return {
        "blank_profile": blank_profile(
            {feed: feeds[feed] for feed in MASTER_FEEDS}
        ).union(sales_blanks),
        "timestamp_format_census": _count_update_time_patterns(feeds[CUSTOMERS]).union(
            sale_time_counts
        ),
        "sales_numeric_validity": sum_by_key([metrics.select("bad_numbers.*")]),
        "reason_by_status": sum_by_key(
            [metrics.select("order_status", *reason_counts)], "order_status"
        ),
    }


def _count_update_time_patterns(customers: DataFrame) -> DataFrame:
    return count_patterns(
        customers, ["last_updated_ts"], UPDATE_TIME_PATTERNS, "ts_pattern"
    )


def _invalid_number_counts() -> list[Column]:
    quantity = F.col("quantity")
    amount_columns = {
        "bad_gross_amount": "gross_amount",
        "bad_discount": "discount_amount",
        "bad_tax": "tax_amount",
        "bad_net_amount": "net_amount",
    }
    return [
        F.count_if(~UINT.holds(quantity) | matches(quantity, "0+")).alias(
            "bad_quantity"
        ),
        *(
            F.count_if(~UDEC.holds(F.col(name))).alias(alias)
            for alias, name in amount_columns.items()
        ),
    ]


def reason_by_status(sales: DataFrame) -> DataFrame:
    """Count rows with and without a return reason for each order status."""
    reason = F.col("return_reason")
    return sales.groupBy("order_status").agg(
        F.count_if(is_non_empty(reason)).alias("has_reason"),
        F.count_if(is_blank(reason)).alias("no_reason"),
    )


def orphan_counts(feeds: RawFeeds) -> DataFrame:
    """Return one row counting sales with a null or unmatched customer, product or store key."""
    violations = count_foreign_key_violations(
        feeds[SALES], {master.key: feeds[master] for master in MASTER_FEEDS}
    )
    orphan_count = F.col("null_rows") + F.col("unmatched_rows")
    return violations.agg(
        *(
            F.sum(F.when(F.col(COLUMN_NAME) == feed.key, orphan_count)).alias(
                f"orphan_{feed.entity}s"
            )
            for feed in (CUSTOMERS, PRODUCTS, STORES)
        )
    )


def count_field_defects(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count blank, malformed and uncastable values per load and typed column. Supports streaming."""
    counts = {
        column.name: {
            "total_rows": F.count("*"),
            **{
                f"{defect_type}_rows": F.count_if(F.col(column.name) == defect_type)
                for defect_type in (BLANK, MALFORMED, UNREADABLE)
            },
        }
        for column in feed.typed
    }
    defects = raw.select(
        LOAD, *(defect(column).alias(column.name) for column in feed.typed)
    )
    return defects.groupBy(LOAD).agg(explode_labelled_rows(COLUMN_NAME, counts))


def load_quality_scorecard(feeds: RawFeeds) -> DataFrame:
    """Count invalid cells, duplicate keys and orphaned rows (sales only) per feed and load."""
    scorecards = {}
    for feed, df in feeds.items():
        metrics = [_count_invalid_cells(df, feed), _count_duplicate_keys(df, feed)]
        orphan_count = F.lit(None).cast("bigint")
        if feed is SALES:
            metrics.append(_count_fully_matched_rows(feeds))
            orphan_count = F.col("total_rows") - F.col("matched_rows")
        scorecard = sum_by_key(metrics, LOAD).withColumn("orphan_rows", orphan_count)
        scorecards[feed.name] = scorecard.drop("matched_rows")
    return union_labelled("feed", scorecards)


def _count_invalid_cells(df: DataFrame, feed: Feed) -> DataFrame:
    defects = df.select(
        LOAD,
        count_true(is_blank(F.col(name)) for name in feed.columns).alias("blanks"),
        *(defect(column).alias(column.name) for column in feed.typed),
    )
    defect_counts = [
        F.sum(
            count_true(F.col(column.name) == defect_type for column in feed.typed)
        ).alias(f"{defect_type}_cells")
        for defect_type in (MALFORMED, UNREADABLE)
    ]
    return defects.groupBy(LOAD).agg(
        F.count("*").alias("total_rows"),
        F.sum("blanks").alias("blank_cells"),
        *defect_counts,
    )


def _count_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    duplicates = find_duplicate_keys(
        df.filter(is_non_empty(F.col(feed.key))), [LOAD, feed.key]
    )
    return duplicates.groupBy(LOAD).agg(F.count("*").alias("repeated_keys"))


def _count_fully_matched_rows(feeds: RawFeeds) -> DataFrame:
    matched = sales = feeds[SALES]
    for master in MASTER_FEEDS:
        keys = feeds[master].select(master.key).distinct()
        matched = lookup_join(matched, keys, [master.key], "left_semi", skew_like=sales)
    return matched.groupBy(LOAD).agg(F.count("*").alias("matched_rows"))

"""An in-memory, row-by-row reference warehouse for verifying the results of loading deliveries."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from functools import cache

from tests.support.expected import connect
from tillhouse.queries.sql import prepend_shared_ctes
from tillhouse.sources.arrivals import ROW_TABLES

UNKNOWN = "UNKNOWN", date(1900, 1, 1)

# Each delivery gets its own synthetic far-future batch date to keep its clean rows separate.
_FAR_FUTURE_DATE = date(3000, 1, 1)
_CLEAN_ROWS_SQL = {
    "store": "SELECT batch_date, store_id FROM kept_stores",
    "product": "SELECT batch_date, product_code, launch_date, tracked FROM product_states",
    "customer": "SELECT batch_date, customer_id, onboard_date, tracked FROM customer_states",
    "sales": """
        SELECT batch_date, sales_id, sale_date, net_amount, customer_id, product_code, store_id
        FROM valid_sales QUALIFY place = min(place) OVER (PARTITION BY sales_id, batch_date)
    """,
}


@dataclass
class Version:
    """An SCD Type 2 version of a customer or product."""

    values: dict
    delivery_id: int | None
    valid_from: date
    valid_to: date = date.max
    facts: int = 0


class ReferenceWarehouse:
    """In-memory warehouse state: dimension versions, stores, facts and audit rows."""

    def __init__(self) -> None:
        self.versions = {"customer": defaultdict(list), "product": defaultdict(list)}
        self.stores = set()
        self.staged = set()
        self.facts = []
        self.attempts = []
        self.latest, self.net = date.min, Decimal(0)

    def changes(self, dimension: str, batch: dict) -> list[tuple]:
        """Return the clean customer or product rows that would create a new version."""
        history = self.versions[dimension]
        current = {
            key: versions[-1].values for key, versions in history.items() if versions
        }
        return [row for row in batch[dimension] if current.get(row[0]) != row[2]]

    def apply(
        self, batch: dict, batch_date: date | None, delivery_id: int | None
    ) -> list[int]:
        """Apply one batch and return its nine audit counters."""
        self.latest, version_counts = max(self.latest, batch_date or date.min), []
        self.stores.update(store_id for (store_id,) in batch["store"])
        for dimension, history in self.versions.items():
            changes = self.changes(dimension, batch)
            version_counts += [
                sum(bool(history[key]) for key, _, _ in changes),
                len(changes),
            ]
            for key, start_date, values in changes:
                if history[key]:
                    history[key][-1].valid_to = batch_date - timedelta(days=1)
                history[key].append(
                    Version(values, delivery_id, batch_date or start_date)
                )

        new_sales = [sale for sale in batch["sales"] if sale[0] not in self.staged]
        fact_rows = [
            sale for sale in new_sales if sale[1] and 1970 <= sale[1].year <= 2035
        ]
        self.staged.update(sale[0] for sale in new_sales)
        for (
            sales_id,
            sale_date,
            net_amount,
            customer_id,
            product_code,
            store_id,
        ) in fact_rows:
            version_keys = self._match("customer", customer_id, sale_date)
            version_keys += self._match("product", product_code, sale_date)
            store_id = store_id if store_id in self.stores else UNKNOWN[0]
            self.facts.append((sales_id, delivery_id, *version_keys, store_id))
            self.net += net_amount
        master_counts = (
            len(batch[dimension]) for dimension in ("store", "product", "customer")
        )
        return [*master_counts, len(new_sales), *version_counts, len(fact_rows)]

    def _match(self, dimension: str, key: str, sale_date: date) -> tuple[str, date]:
        for version in self.versions[dimension][key]:
            if version.valid_from <= sale_date <= version.valid_to:
                version.facts += 1
                return key, version.valid_from
        return UNKNOWN


def replay_deliveries(
    data_dir: str, predicate: Callable[[bool, bool], bool]
) -> ReferenceWarehouse:
    """Replay all loads, then deliveries matching `predicate(is_late, has_masters)` in arrival order."""
    warehouse = ReferenceWarehouse()
    batches = _fetch_clean_rows(data_dir)
    for batch_date in (
        None,
        *sorted(day for day in batches if day and day < _FAR_FUTURE_DATE),
    ):
        warehouse.apply(batches[batch_date], batch_date, None)
    arrivals = connect(data_dir).sql("""
        SELECT delivery_id, batch_date, delivery_id IN (
            SELECT delivery_id FROM extra_stores UNION SELECT delivery_id FROM extra_products
            UNION SELECT delivery_id FROM extra_customers
        )
        FROM extra_deliveries ORDER BY arrived_at, delivery_id
    """)
    for delivery_id, batch_date, has_masters in arrivals.fetchall():
        batch = batches[_FAR_FUTURE_DATE + timedelta(days=delivery_id)]
        is_late = batch_date < warehouse.latest
        if predicate(is_late, has_masters):
            changes = warehouse.changes("customer", batch) + warehouse.changes(
                "product", batch
            )
            conflicts = len(changes) if is_late else 0
            counters = (
                [None] * 9
                if conflicts
                else warehouse.apply(batch, batch_date, delivery_id)
            )
            audit_fields = (
                delivery_id,
                batch_date,
                is_late,
                conflicts,
                "FAILED" if conflicts else "SUCCESS",
            )
            warehouse.attempts.append(
                (*audit_fields, *counters, len(warehouse.facts), warehouse.net)
            )
    return warehouse


@cache
def _fetch_clean_rows(data_dir: str) -> dict[date | None, dict[str, list[tuple]]]:
    union_ctes = ", ".join(f"""all_{feed.name} AS (
            SELECT * FROM {feed.name} UNION ALL
            SELECT * EXCLUDE (delivery_id), DATE '{_FAR_FUTURE_DATE}' + delivery_id::INTEGER FROM {extra_table}
        )""" for feed, extra_table in ROW_TABLES.items())
    alias_ctes = ", ".join(
        f"{feed.name} AS (SELECT * FROM all_{feed.name})" for feed in ROW_TABLES
    )
    batches = defaultdict(lambda: defaultdict(list))
    for name, statement in _CLEAN_ROWS_SQL.items():
        subquery = f"WITH {alias_ctes} SELECT * FROM ({prepend_shared_ctes(statement)})"
        result = connect(data_dir).sql(f"WITH {union_ctes} SELECT * FROM ({subquery})")
        for batch_date, *row in result.fetchall():
            batches[batch_date][name].append(tuple(row))
    return batches

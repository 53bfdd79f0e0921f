"""Erase the email and phone of opted-out customers from every layer that stores customers.

The marts only mask those values. This job rewrites the tables without them in a single atomic run,
so an interrupted erasure changes nothing and is safe to retry. A later delivery may reintroduce
the values, so run this after the daily job.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.model.dimensions import CUSTOMER
from tillhouse.model.feeds import CUSTOMERS
from tillhouse.model.tables import (
    CLOSED_VERSIONS,
    CURRENT_MEMBERS,
    ERASURES,
    RAW,
    REJECTS,
    STAGING,
    Table,
)
from tillhouse.operators.frames import create_local_df, union_all, union_labelled
from tillhouse.plans.erasure import (
    IS_ERASED,
    summarize_redactions,
    get_opted_out_ids,
    redact_contacts,
)
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.warehouse import UPSERT, Run, Tables, Warehouse

LAYERS = {
    "raw": (RAW[CUSTOMERS],),
    "staging": (STAGING[CUSTOMERS],),
    "rejects": (REJECTS[CUSTOMERS],),
    "dimension": (CURRENT_MEMBERS[CUSTOMER], CLOSED_VERSIONS[CUSTOMER]),
}


def erase_opted_out(warehouse: Warehouse) -> list[str]:
    """Redact all rows of customers marked as opted out in staging, and log the counts.

    Row counts, keys and validity dates are preserved. A table with nothing to erase is not
    rewritten. Returns the unreferenced directories that may still contain the values. The erasure
    is complete only once their owner has deleted them; a `TemporaryWarehouse` deletes its own, so
    none are left.
    """
    with warehouse.run() as run:
        opted_out_ids = run.scratch.save(
            get_opted_out_ids(run.read(STAGING[CUSTOMERS]))
        )

        def erase_layer(layer: str) -> dict[str, object]:
            erased_count = sum(
                _erase(run, table, opted_out_ids) for table in LAYERS[layer]
            )
            return {
                "erased_at": run.started_at,
                "layer": layer,
                "rows_erased": erased_count,
            }

        audit_entries = run_concurrently(
            run.spark, *(partial(erase_layer, layer) for layer in LAYERS)
        )
        run.append(ERASURES, create_local_df(run.spark, audit_entries, ERASURES.schema))
    tables = [table for layer in LAYERS.values() for table in layer]
    return [folder for table in tables for folder in warehouse.give_up_unused(table)]


def count_contacts_by_layer(tables: Tables) -> DataFrame:
    """Count total rows, redacted rows and remaining contact values in each stored layer."""
    layer_dfs = {
        layer: union_all(map(tables.read, layer_tables))
        for layer, layer_tables in LAYERS.items()
    }
    return union_labelled(
        "layer", {layer: summarize_redactions(df) for layer, df in layer_dfs.items()}
    )


def _erase(run: Run, table: Table, ids: DataFrame) -> int:
    """Redact the given customers in a table, and return the number of rows erased.

    A table with upserts is always rewritten, since its files also contain superseded rows.
    """
    redacted_df = redact_contacts(run.before.read(table), ids)
    erased_count = redacted_df.filter(IS_ERASED).count()
    if erased_count or any(part.kind == UPSERT for part in run.parts(table)):
        run.replace(table, redacted_df)
    return erased_count

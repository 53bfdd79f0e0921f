"""Read each warehouse dimension as a single table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.model.dimensions import DIMENSIONS, Dimension
from tillhouse.model.tables import CLOSED_VERSIONS, CURRENT_MEMBERS
from tillhouse.sources.warehouse import Tables


def read_dimension(tables: Tables, dimension: Dimension) -> DataFrame:
    """Read a dimension's current members and any closed historical versions."""
    current_df = tables.read(CURRENT_MEMBERS[dimension])
    if not dimension.keeps_history:
        return current_df
    return current_df.union(tables.read(CLOSED_VERSIONS[dimension]))


def read_dimensions(tables: Tables) -> Mapping[Dimension, DataFrame]:
    """Read the customer, product and store dimensions."""
    return {dimension: read_dimension(tables, dimension) for dimension in DIMENSIONS}

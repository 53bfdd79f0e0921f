"""Dimension definitions for the sales star schema."""

from dataclasses import dataclass
from datetime import date

from tillhouse.model.feeds import CUSTOMERS, PRODUCTS, STORES, Feed

# The unknown member, which a sale references when its dimension lookup finds no match.
UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_VALID_FROM = date(1900, 1, 1)

# Sales outside this date range are staged but never loaded into the fact table.
CALENDAR_START = date(1970, 1, 1)
CALENDAR_END = date(2035, 12, 31)


@dataclass(frozen=True)
class Dimension:
    """A dimension built from a master data feed.

    If `starts_on` is set, the dimension is SCD Type 2 and that column supplies the effective date
    for versions in the initial extract. Otherwise it is SCD Type 1 and is overwritten in place.
    """

    feed: Feed
    starts_on: str | None = None
    untracked: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The entity name: `customer`, `product` or `store`."""
        return self.feed.entity

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"{self.name}_key"

    @property
    def natural_key(self) -> str:
        """The natural key column, which has the same name in the sales feed."""
        return self.feed.key

    @property
    def label(self) -> str:
        """The column that holds a member's display name."""
        return f"{self.name}_name"

    @property
    def unknown_label(self) -> str:
        """The display name of the unknown member."""
        return f"Unknown {self.name.title()}"

    @property
    def keeps_history(self) -> bool:
        """Whether a change creates a new version (SCD Type 2)."""
        return self.starts_on is not None

    @property
    def attributes(self) -> tuple[str, ...]:
        """The descriptive columns, which are also used for change detection."""
        excluded = {self.natural_key, self.feed.sequence, *self.untracked}
        return tuple(column for column in self.feed.columns if column not in excluded)


CUSTOMER = Dimension(
    CUSTOMERS, starts_on="onboard_date", untracked=("last_updated_ts",)
)
PRODUCT = Dimension(PRODUCTS, starts_on="launch_date")
STORE = Dimension(STORES)

DIMENSIONS = (CUSTOMER, PRODUCT, STORE)
HISTORY_DIMENSIONS = (CUSTOMER, PRODUCT)

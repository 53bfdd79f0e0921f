"""Row-level validation that tags each invalid row with the first matching reject reason."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import first_matching_label

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class ValidationRule:
    """A validation predicate and its reject reasons, in order of precedence.

    A null `passes` counts as a failure, so every row is either accepted or rejected.
    The reasons are evaluated only for rows that fail.
    """

    passes: Column
    reasons: Mapping[str, Column]
    last_reason: str

    def accept(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass validation."""
        return df.filter(self.passes)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a `reject_reason` column, which is null for valid rows."""
        reason = first_matching_label(self.reasons).otherwise(self.last_reason)
        return df.withColumn(REJECT_REASON, F.when(self.passes, None).otherwise(reason))

"""Let rows cross a shuffle with one short code in place of their recurring labels.

The commonest combinations of labels in a sample get a code. A row with any other combination takes
its own labels along, so the sample decides what a shuffle costs but never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_df

SAMPLE_SHARE = 0.02
# Together these keep a codebook safe to broadcast, even if the labels turn out to be free text.
MAX_CODES = 4096
MAX_LABEL_BYTES = 256

_CODE = "_code"
_LABELS = "_labels"
_DECODED = "_decoded"


@dataclass(frozen=True)
class Codebook:
    """Codes for combinations of the `labels` columns. Without entries, rows stay as they are."""

    labels: Sequence[str] = ()
    entries: DataFrame | None = None

    def encode(self, rows: DataFrame) -> DataFrame:
        """The rows without their label columns, but with all that `decode` needs."""
        if self.entries is None:
            return rows
        return (
            rows.withColumn(_LABELS, F.struct(*self.labels))
            .drop(*self.labels)
            .join(F.broadcast(self.entries), _LABELS, "left")
            .withColumn(_LABELS, F.when(F.col(_CODE).isNull(), F.col(_LABELS)))
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Encoded rows with their label columns again, which come last."""
        if self.entries is None:
            return rows
        labels = F.coalesce(_DECODED, _LABELS)
        return (
            rows.join(F.broadcast(self.entries.toDF(_CODE, _DECODED)), _CODE, "left")
            .withColumns({name: labels[name] for name in self.labels})
            .drop(_CODE, _LABELS, _DECODED)
        )


def build_codebook(rows: DataFrame, labels: Sequence[str]) -> Codebook:
    """The codebook for text or whole-number columns of stored rows. This runs a job over them."""
    sample = (
        rows.sample(SAMPLE_SHARE, seed=0)
        .filter(F.octet_length(F.concat_ws("", *labels)) <= MAX_LABEL_BYTES)
        .select(F.struct(*labels).alias(_LABELS))
    )
    common = (
        sample.groupBy(_LABELS)
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_CODES)
        .collect()
    )
    if not common:
        return Codebook()
    entries = [
        {_CODE: code, _LABELS: row[_LABELS].asDict()} for code, row in enumerate(common)
    ]
    schema = f"{_CODE} int, {_LABELS} {sample.schema[_LABELS].dataType.simpleString()}"
    return Codebook(labels, create_local_df(rows.sparkSession, entries, schema))

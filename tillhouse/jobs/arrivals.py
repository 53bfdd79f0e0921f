"""Process redelivered and out-of-order batches one at a time, in arrival order."""

from collections.abc import Iterable, Iterator

from tillhouse.jobs import daily
from tillhouse.jobs.audit import read_progress
from tillhouse.sources.arrivals import Arrival
from tillhouse.sources.warehouse import Warehouse


def process_arrivals(
    warehouse: Warehouse, arrivals: Iterable[Arrival]
) -> Iterator[Arrival]:
    """Run the daily job on each pending delivery, and yield it once it is applied or rejected.

    Each delivery is a separate batch, even if its date was already applied. A rejected delivery
    does not block the others and is not retried, so a second call is a no-op.
    """
    settled = read_progress(warehouse).settled
    for arrival in arrivals:
        batch_date = arrival.batch_date
        if (batch_date, arrival.receipt) not in settled:
            daily.process_backlog(
                warehouse,
                daily.Backlog(arrival.feeds, {batch_date: arrival.receipt}),
                [batch_date],
            )
            yield arrival

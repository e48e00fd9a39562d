"""Running streaming queries: triggers, waiting and progress."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

# The ingest's micro-batch interval in production.
DEFAULT_INTERVAL = "10 seconds"


def trigger_for(once: bool = False, interval: str = DEFAULT_INTERVAL) -> dict:
    """``DataStreamWriter.trigger`` arguments: fixed-interval or one-shot.

    One-shot (``availableNow``) processes everything available, possibly
    in several micro-batches, then stops: for backfills and tests.
    """
    return {"availableNow": True} if once else {"processingTime": interval}


def await_query(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a query to stop (or stop it after the timeout); re-raise its failure."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


# Name of the observed metric counting the records an ingest takes in.
INGEST_METRIC = "ingest"


def observed(progress, name: str) -> dict:
    """One named ``observe()`` metric of a progress report, as a dict."""
    metrics = progress.observedMetrics if hasattr(progress, "observedMetrics") else progress.get("observedMetrics")
    row = (metrics or {}).get(name)
    if row is None:
        return {}
    return row.asDict() if hasattr(row, "asDict") else dict(row)


class BatchCounter(StreamingQueryListener):
    """Adds up the records of every micro-batch; Spark itself keeps only the latest reports."""

    def __init__(self) -> None:
        self.records: dict[str, dict[int, int]] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        self.records.setdefault(str(event.runId), {})

    def onQueryProgress(self, event) -> None:
        p = event.progress
        taken = observed(p, INGEST_METRIC).get("records", p.numInputRows)
        self.records.setdefault(str(p.runId), {})[int(p.batchId)] = int(taken or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        # Events of a query arrive in order, so all its reports are in by now.
        self.ended.add(str(event.runId))


_counters: dict[str, BatchCounter] = {}


def count_batches(spark: SparkSession) -> BatchCounter:
    """The session's batch counter, added on first use; call it before a query starts."""
    # Listeners belong to a session, not to the application.
    key = str(spark._jsparkSession.sessionUUID())
    if key not in _counters:
        _counters[key] = BatchCounter()
        spark.streams.addListener(_counters[key])
    return _counters[key]


def records_read(query: StreamingQuery, wait_seconds: float = 30) -> int:
    """Records taken in over all micro-batches of this run of a query that has stopped.

    Uses the ``ingest`` metric when the query observes it (records of the
    subscribed topic only), else the source's input rows. Reports arrive a
    little later than the batches end, so the query's last event is waited for.
    """
    run = str(query.runId)
    until = time.monotonic() + wait_seconds
    while time.monotonic() < until and not any(run in c.ended for c in _counters.values()):
        time.sleep(0.05)
    return sum(sum(c.records.get(run, {}).values()) for c in _counters.values())

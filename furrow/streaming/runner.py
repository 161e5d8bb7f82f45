"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, drain: bool = True, trigger_interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``drain`` processes everything available now and stops (a resumable
    catch-up run); otherwise the query keeps running on a processing-time
    trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")

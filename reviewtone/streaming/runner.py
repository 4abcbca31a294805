"""Run a stream in micro-batches: indefinitely, until its backlog is drained, or for a single batch."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

Sink = Callable[[DataFrame, int], None]

DEFAULT_INTERVAL = "5 seconds"

_POLL_SECONDS = 0.05
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` sink and its checkpoint location.

    An error in the sink stops the job, and the next run replays that batch with the same id and rows.
    ``partitions`` sets the number of shuffle and state partitions; it cannot change after the checkpoint's first run.
    """

    stream: DataFrame
    sink: Sink
    checkpoint: str
    output_mode: str = "append"
    partitions: int | None = None

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Process new rows at every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def serve(self, interval: str = DEFAULT_INTERVAL) -> None:
        """Run in the main thread until SIGINT or SIGTERM is received, then stop cleanly."""
        with stop_signal() as stop_event, run_micro_batches(self, interval) as query:
            wait_until(query, stop_event.is_set)

    def drain(self) -> None:
        """Process all available data, in as many micro-batches as needed, then return."""
        with stopping(self._start(availableNow=True)) as query:
            query.awaitTermination()

    def step(self) -> None:
        """Process the next micro-batch, if there is one, and stop cleanly after committing it."""
        # The first trigger fires immediately, and the long interval prevents a second one.
        with run_micro_batches(self, "36500 days") as query:
            wait_until_idle(query)

    def _start(self, **trigger_options) -> StreamingQuery:
        settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        writer = (
            self.stream.writeStream.foreachBatch(self.sink)
            .outputMode(self.output_mode)
            .trigger(**trigger_options)
        )
        # A query copies the session config at startup, so the override is only needed while it starts.
        with _start_lock, _session_settings(self.stream.sparkSession, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


def run_micro_batches(
    job: StreamJob, interval: str = DEFAULT_INTERVAL
) -> AbstractContextManager[StreamingQuery]:
    """Run ``job`` with the given trigger ``interval`` for the duration of a ``with`` block."""
    return stopping(job.start(interval))


@contextmanager
def stop_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Must be used from the main thread."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in _STOP_SIGNALS
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the ``with`` block exits, even on an exception."""
    try:
        yield query
    finally:
        query.stop()


def wait_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until ``condition`` is true or the query terminates. Raise the query's exception if it fails."""
    while not query.awaitTermination(_POLL_SECONDS) and not condition():
        pass


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until the query has finished a trigger and is waiting for the next."""

    def is_idle() -> bool:
        status = query.status
        return not status["isTriggerActive"] and status["message"].startswith("Waiting")

    wait_until(query, is_idle)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

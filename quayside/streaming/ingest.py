"""Continuous ingestion of files from the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import Clock, utc_now
from quayside.loading.loader import Loader
from quayside.loading.validation import OnError
from quayside.sources.landing import LandingArea
from quayside.storage.warehouse import Warehouse
from quayside.streaming.runner import LOAD_INTERVAL, start


def start_ingest(
    warehouse: Warehouse,
    landing: LandingArea,
    every: str | None = LOAD_INTERVAL,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Start a stream that loads and logs files for all seven tables. A bad file does not block the others.

    Each file version is attempted once: a re-uploaded file is loaded again, and a failed file is not
    retried until it changes. Spark's file source would detect each path only once and ignore empty files,
    so each micro-batch compares a fresh listing with the copy history instead. The history tracks the
    stream's actual progress and makes batch replays idempotent.
    """
    loader = Loader(
        warehouse.set_up(), landing, OnError.SKIP_FILE, clock, logged=True, retry=False
    )

    def load_new_versions(_batch_df: DataFrame, _batch_id: int) -> None:
        loader.copy_into()

    trigger_df = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start(
        trigger_df.writeStream.foreachBatch(load_new_versions),
        warehouse,
        "watch",
        every,
    )

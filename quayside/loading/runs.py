"""Entry points for the initial load and the recurring incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.times import Clock, utc_now
from quayside.loading.loader import Loader, raise_if_failed
from quayside.loading.validation import OnError
from quayside.monitoring.control import get_row_counts
from quayside.sources.landing import LandingArea
from quayside.storage.warehouse import Warehouse

# The message schedulers expect from a successful run ("load completed at"), followed by a timestamp.
COMPLETED_MESSAGE = "carga concluída em"


def first_load(
    warehouse: Warehouse, landing: LandingArea, clock: Clock = utc_now
) -> DataFrame:
    """Set up the warehouse, load every landed file once, and return the row count of each staging table.

    Outcomes are recorded in the copy history but not in the load log, which is reserved for recurring runs.
    """
    Loader(warehouse.set_up(), landing, OnError.ABORT_LOAD, clock).copy_into()
    return get_row_counts(warehouse)


def load_all(warehouse: Warehouse, landing: LandingArea, clock: Clock = utc_now) -> str:
    """Load and log all pending files. Safe to call repeatedly from a scheduler.

    Within each folder, tables load in dependency order and a failure skips the remaining tables, so
    child tables are never loaded ahead of their parents. A failure is raised as ``LoadError`` after it
    has been logged and all unaffected files have been loaded.
    """
    raise_if_failed(
        Loader(warehouse, landing, OnError.ABORT_RUN, clock, logged=True).copy_into()
    )
    return f"{COMPLETED_MESSAGE} {clock().isoformat(' ', 'milliseconds')}"

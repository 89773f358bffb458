"""Quayside: ingest and validate retail CSV files, and load them into a data warehouse."""

from quayside.loading.loader import Loader, LoadError, OverlappingLoadError
from quayside.loading.runs import first_load, load_all
from quayside.loading.validation import OnError
from quayside.session import build_session
from quayside.sources.csv_format import CsvFormat
from quayside.sources.landing import LandingArea
from quayside.sources.snapshot import Snapshot
from quayside.storage.warehouse import Warehouse

__all__ = [
    "CsvFormat",
    "LandingArea",
    "LoadError",
    "Loader",
    "OnError",
    "OverlappingLoadError",
    "Snapshot",
    "Warehouse",
    "build_session",
    "first_load",
    "load_all",
]

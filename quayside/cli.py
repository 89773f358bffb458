"""Load a shop's CSV deliveries into its warehouse, look after it, and report on it."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quayside import builds
from quayside.core.customers import CustomerDimension
from quayside.functions.times import utc_now
from quayside.loading import retention, runs, upkeep
from quayside.loading.loader import Loader, LoadError, raise_if_failed
from quayside.loading.validation import OnError
from quayside.plans.catalog import PLANS
from quayside.reports import REPORTS
from quayside.sample.dataset import SampleSize, build_sample
from quayside.sample.starter import StarterLookups
from quayside.schema import CUSTOMERS, ENTITIES, ORDERS, REGIONS, Entity
from quayside.session import build_session
from quayside.sources.export import export_entities
from quayside.sources.landing import LandingArea
from quayside.sources.snapshot import Snapshot
from quayside.storage.warehouse import Warehouse
from quayside.streaming.ingest import start_ingest
from quayside.streaming.live_tables import LIVE_TABLES
from quayside.streaming.runner import LOAD_INTERVAL, STATE_PARTITIONS


@dataclass
class Commands:
    """One method for each command. Its docstring is the command's help text."""

    options: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.prefix)

    @cached_property
    def landing(self) -> LandingArea:
        return LandingArea(self.spark, self.options.landing)

    @property
    def entities(self) -> list[Entity]:
        return [entity for entity in ENTITIES if entity.name in self.options.entities]

    def sample(self) -> None:
        """Write made-up CSV files for all seven entities to the landing area."""
        size = SampleSize(self.options.customers, self.options.orders)
        tables = build_sample(
            StarterLookups(self.spark), size, self.options.seed, self.options.as_of
        )
        export_entities(tables, self.landing, self.options.gzip)

    def set_up(self) -> None:
        """Create the layers, staging tables and control view where they are absent."""
        self.warehouse.set_up(replace=self.entities)

    def first_load(self) -> None:
        """Set up, load every landed file, and count the rows in each table."""
        self._show(runs.first_load(self.warehouse, self.landing))

    def load(self) -> None:
        """Load and log whatever is pending. This is the command to schedule."""
        print(runs.load_all(self.warehouse, self.landing))

    def copy(self) -> None:
        """Load pending files by hand, without logging them, and show each file's outcome."""
        attempts = Loader(
            self.warehouse, self.landing, OnError(self.options.on_error)
        ).copy_into(self.entities)
        self._show(
            attempts.select(
                "file_name", "status", "row_parsed", "row_count", "first_error_message"
            )
        )
        raise_if_failed(attempts)

    def watch(self) -> None:
        """Keep loading and logging files as they land."""
        starters = [partial(start_ingest, landing=self.landing)]
        if self.options.live_tables:
            starters += [
                partial(live.start, state_partitions=self.options.state_partitions)
                for live in LIVE_TABLES
            ]
        if self.options.drain:
            for start in starters:
                start(self.warehouse, every=None).awaitTermination()
        else:
            for start in reversed(starters):
                start(self.warehouse, every=self.options.every)
            self.spark.streams.awaitAnyTermination()

    def build(self) -> None:
        """Bring the core and mart layers up to date with staging."""
        builds.build_all(self.warehouse, self.options.as_of)

    def report(self) -> None:
        """Run a read-only report."""
        self._show(REPORTS[self.options.name](self.warehouse, self.landing))

    def sql(self) -> None:
        """Run a Spark SQL query over the tables and views of all three layers."""
        self.warehouse.attach()
        self._show(self.spark.sql(self.options.query))

    def export(self) -> None:
        """Write staging tables as CSV files that another warehouse can load."""
        tables = {entity: self.warehouse.staged(entity) for entity in self.entities}
        export_entities(
            tables, LandingArea(self.spark, self.options.folder), self.options.gzip
        )

    def purge(self) -> None:
        """Remove the staged rows of files that were later loaded again."""
        for entity in self.entities:
            upkeep.purge_superseded(self.warehouse.staging(entity))

    def compact(self) -> None:
        """Rewrite the staging layer's many small files as few large ones."""
        upkeep.compact_staging(self.warehouse)

    def roll_back(self) -> None:
        """Undo every load after a moment, so that its files are pending again."""
        warehouse = self.warehouse
        moment = self.options.moment
        upkeep.roll_back(warehouse, moment)
        CustomerDimension(warehouse).roll_back(
            warehouse.staged(CUSTOMERS), warehouse.staged(REGIONS), moment
        )

    def erase_inactive(self) -> None:
        """Erase inactive customers' personal details from staging, and print the old folders that still hold them."""
        customers, orders = map(self.warehouse.staged, (CUSTOMERS, ORDERS))
        inactive = retention.find_inactive_customers(
            customers, orders, self.options.cut_off
        )
        sys.stdout.writelines(
            f"{folder}\n"
            for folder in retention.erase_customer_pii(self.warehouse, inactive)
        )

    def expired(self) -> None:
        """Print the folders of the table versions that were replaced long enough ago to be deleted."""
        folders = retention.find_expired_versions(
            self.warehouse, timedelta(days=self.options.days)
        )
        sys.stdout.writelines(f"{folder}\n" for folder in folders)

    def snapshot(self) -> None:
        """Copy the staging layer and the landing area to a folder, for plans to run on."""
        Snapshot.take(self.warehouse, self.landing, self.options.folder)

    def plans(self) -> None:
        """List the plans."""
        for name, plan in PLANS.items():
            print(f"{name}: {plan.__doc__}")

    def plan(self) -> None:
        """Run a plan on a snapshot, leaving the snapshot and the warehouse alone."""
        self._show(PLANS[self.options.name](self.spark, self.options.folder))

    def _show(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(self.options.rows, truncate=False)


def build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description=__doc__)
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder or URI of the warehouse"
    )
    parser.add_argument(
        "--landing",
        default="landing",
        help="folder or URI into which senders drop files",
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the layers' names in the catalog"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable[[Commands], None]) -> ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        added.set_defaults(method=method)
        return added

    names = [entity.name for entity in ENTITIES]
    some_entities = {"dest": "entities", "nargs": "+", "choices": names}
    as_of = {
        "type": date.fromisoformat,
        "default": utc_now().date(),
        "help": "the day to take as today",
    }

    sample = command(Commands.sample)
    sample.add_argument("--customers", type=int, default=SampleSize.customers)
    sample.add_argument("--orders", type=int, default=SampleSize.orders)
    sample.add_argument("--seed", type=int, default=42)
    sample.add_argument("--as-of", **as_of)
    sample.add_argument("--gzip", action="store_true")

    command(Commands.set_up).add_argument(
        "--replace", default=[], help="empty these tables", **some_entities
    )
    command(Commands.first_load)
    command(Commands.load)

    copy = command(Commands.copy)
    copy.add_argument("--only", default=names, **some_entities)
    copy.add_argument(
        "--on-error",
        choices=[mode.value for mode in OnError],
        default=OnError.ABORT_LOAD.value,
    )

    watch = command(Commands.watch)
    watch.add_argument(
        "--every", default=LOAD_INTERVAL, help="how often to look for files"
    )
    watch.add_argument(
        "--drain", action="store_true", help="load what is there, then stop"
    )
    watch.add_argument(
        "--live-tables",
        action="store_true",
        help="also keep the live tables up to date",
    )
    watch.add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help="fixed by their first start",
    )

    command(Commands.build).add_argument("--as-of", **as_of)
    command(Commands.report).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command(Commands.sql).add_argument("query")

    export = command(Commands.export)
    export.add_argument("folder")
    export.add_argument("--only", default=names, **some_entities)
    export.add_argument("--gzip", action="store_true")

    command(Commands.purge).add_argument("entities", nargs="+", choices=names)
    command(Commands.compact)
    command(Commands.roll_back).add_argument(
        "moment", type=datetime.fromisoformat, help="in UTC, unless it has a zone"
    )
    command(Commands.erase_inactive).add_argument(
        "cut_off", type=datetime.fromisoformat, help="no order since then"
    )
    command(Commands.expired).add_argument(
        "--days", type=float, default=retention.RETENTION.days
    )
    command(Commands.snapshot).add_argument("folder")
    command(Commands.plans)

    plan = command(Commands.plan)
    plan.add_argument("name", choices=PLANS, metavar="name")
    plan.add_argument("folder", help="the snapshot")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load was rejected."""
    options = build_argument_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        options.method(Commands(options))
    except LoadError as error:
        print(error, file=sys.stderr)
        return 1
    return 0

"""Registry of read-only reports on a live warehouse and its landing area."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from quayside.core.customers import change_feed
from quayside.core.orders import order_totals, status_milestones
from quayside.functions.times import utc_now
from quayside.loading.pending import get_file_states
from quayside.loading.preview import preview_pending_changes
from quayside.loading.retention import check_file_removal_eligibility
from quayside.loading.validation import find_validation_errors
from quayside.models.load_volume import estimate_expected_volumes
from quayside.models.recommendations import recommendations
from quayside.models.repeat_purchase import HORIZON_DAYS, predict_repeat_probabilities
from quayside.models.segments import cluster_customers_by_rfm
from quayside.monitoring import control, health, reconciliation
from quayside.quality import deliveries, identity, integrity, profile, sketches
from quayside.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity
from quayside.sources.archive import archive_files
from quayside.sources.landing import LandingArea
from quayside.storage.warehouse import Warehouse

Report = Callable[[Warehouse, LandingArea], DataFrame]


def _make_staging_report(
    transform: Callable[..., DataFrame], *entities: Entity
) -> Report:
    return lambda warehouse, _: transform(*map(warehouse.staged, entities))


def _distinct_buyers_report(orders: DataFrame) -> DataFrame:
    return sketches.estimate_distinct_buyers(
        sketches.build_monthly_buyer_sketches(orders)
    )


def _repeat_purchases_report(orders: DataFrame) -> DataFrame:
    today = utc_now().date()
    return predict_repeat_probabilities(orders, today - timedelta(HORIZON_DAYS), today)


REPORTS: dict[str, Report] = {
    "files": lambda _, landing: landing.files().drop("uri"),
    "checksums": lambda _, landing: landing.files(checksum=True).drop("uri"),
    "faults": lambda _, landing: find_validation_errors(landing),
    "completeness": lambda _, landing: deliveries.check_completeness(landing.files()),
    "header-drift": lambda _, landing: deliveries.header_drift(archive_files(landing)),
    "duplicate-files": lambda _, landing: deliveries.find_duplicate_files(
        archive_files(landing)
    ),
    "pending": lambda warehouse, landing: get_file_states(
        landing.files(), warehouse.history.read()
    ),
    "removable-files": lambda warehouse, landing: check_file_removal_eligibility(
        landing.files(), warehouse.history.read(), warehouse
    ),
    "preview": lambda warehouse, landing: preview_pending_changes(
        landing, warehouse, warehouse.history.read()
    ),
    "replica-check": lambda warehouse, landing: reconciliation.reconcile_files_with_staging(
        archive_files(landing), warehouse, landing.csv_format
    ),
    "counts": lambda warehouse, _: control.get_row_counts(warehouse),
    "history": lambda warehouse, _: warehouse.history.read(),
    "log": lambda warehouse, _: warehouse.log.read(),
    "quarantine": lambda warehouse, _: warehouse.quarantine.read(),
    "last-load": lambda warehouse, _: control.last_load(warehouse.log.read()),
    "last-run": lambda warehouse, _: control.summarize_last_run(warehouse.log.read()),
    "daily-health": lambda warehouse, _: health.daily_health(warehouse.log.read()),
    "expected-volumes": lambda warehouse, _: estimate_expected_volumes(
        warehouse.log.read()
    ),
    "failure-streaks": lambda warehouse, _: health.find_failure_streaks(
        warehouse.history.read()
    ),
    "unlogged": lambda warehouse, _: reconciliation.find_unlogged_attempts(
        warehouse.history.read(), warehouse.log.read()
    ),
    "reconciliation": lambda warehouse, _: reconciliation.reconcile_history_with_staging(
        warehouse.history.read(), warehouse
    ),
    "profile": lambda warehouse, _: profile.profile_columns(warehouse),
    "duplicate-keys": lambda warehouse, _: profile.find_duplicate_keys(warehouse),
    "missing-ids": lambda warehouse, _: profile.find_missing_id_ranges(warehouse),
    "hot-keys": lambda warehouse, _: sketches.find_hot_keys(warehouse),
    "orphans": lambda warehouse, _: integrity.find_orphan_references(warehouse),
    "rule-violations": lambda warehouse, _: integrity.find_rule_violations(warehouse),
    "total-problems": _make_staging_report(
        integrity.order_total_problems, ORDERS, ORDER_ITEMS
    ),
    "order-totals": _make_staging_report(order_totals, ORDERS, ORDER_ITEMS),
    "order-milestones": _make_staging_report(status_milestones, ORDERS),
    "order-quantiles": _make_staging_report(sketches.order_value_quantiles, ORDERS),
    "arrival-lags": _make_staging_report(health.arrival_lags, ORDERS),
    "customer-changes": _make_staging_report(change_feed, CUSTOMERS),
    "identity-groups": _make_staging_report(identity.identity_groups, CUSTOMERS),
    "probable-persons": _make_staging_report(identity.probable_persons, CUSTOMERS),
    "distinct-buyers": _make_staging_report(_distinct_buyers_report, ORDERS),
    "value-clusters": _make_staging_report(
        lambda orders: cluster_customers_by_rfm(orders, utc_now().date()), ORDERS
    ),
    "repeat-purchases": _make_staging_report(_repeat_purchases_report, ORDERS),
    "recommendations": _make_staging_report(recommendations, ORDERS, ORDER_ITEMS),
}

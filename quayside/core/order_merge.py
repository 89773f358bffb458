"""The current-orders fact table, upserted directly from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.loading.pending import filter_entity_files
from quayside.loading.validation import OnError, validate_files
from quayside.operators.joins import prefilter_by_batch_keys
from quayside.operators.versions import get_latest_records
from quayside.schema import ORDERS
from quayside.sources.landing import LandingArea
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.warehouse import CORE, Warehouse


class OrderFact:
    """One row per order. ``merge_action`` records whether a merge ``inserted`` or last ``updated`` the row."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.keyed_table(CORE, "fact_orders", ["order_id"])

    def read(self) -> DataFrame:
        return self._table.read().select(*ORDERS.columns, "merge_action")

    def rebuild(self, orders: DataFrame) -> None:
        """Overwrite the table with the latest record for each order in the staged ``orders``."""
        latest_df = get_latest_records(
            orders, "order_id", [*ORDERS.columns, "stg_load_ts"]
        )
        self._table.replace(
            latest_df.selectExpr(
                *ORDERS.columns,
                "stg_load_ts AS modified_at",
                "'unchanged' AS merge_action",
            )
        )

    def merge(self, landing: LandingArea) -> None:
        """Atomically upsert each order's latest landed record, unless the stored row is at least as recent.

        Directories containing an invalid order record are skipped. Merging the same files again is a no-op.
        """
        with pin_scope(landing.spark):
            validation = validate_files(
                landing,
                filter_entity_files(landing.files(), [ORDERS]),
                OnError.ABORT_LOAD,
            )
            if validation is None:
                return
            sort_columns = ["modified_at", "file_name", "record_number"]
            valid_df = pin(
                validation.accepted_records(ORDERS).select(
                    *ORDERS.columns, *sort_columns
                )
            )
            latest_df = get_latest_records(
                valid_df, "order_id", [*ORDERS.columns, "modified_at"], sort_columns
            )
            self._table.upsert(
                _filter_newer_records(
                    latest_df,
                    prefilter_by_batch_keys(self._table.read(), valid_df, "order_id"),
                )
            )


def _filter_newer_records(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    values_sql = f"struct({', '.join(ORDERS.columns[1:])})"
    existing_df = target_df.selectExpr(
        "order_id",
        f"struct({values_sql} AS values, modified_at, merge_action) AS stored",
    )
    action_sql = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored.values != {values_sql} THEN 'updated'
        ELSE stored.merge_action
    END"""
    return (
        source_df.join(existing_df, "order_id", "left")
        .where("stored IS NULL OR modified_at > stored.modified_at")
        .select(
            *ORDERS.columns, "modified_at", F.expr(action_sql).alias("merge_action")
        )
    )

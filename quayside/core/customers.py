"""The customer dimension: current state (SCD Type 1), history (SCD Type 2) and change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.operators.joins import lookup_join, prefilter_by_batch_keys
from quayside.operators.sequences import SkewSafeWindow, assign_ids, next_id
from quayside.operators.versions import get_latest_records
from quayside.schema import AUDIT_COLUMNS, CUSTOMERS, LOAD_ORDER
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.warehouse import CORE, Warehouse

# A change in any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_COLUMNS = ("city", "state", "region_id", "customer_segment")


class CustomerDimension:
    """One row per customer, identified by a stable surrogate key, ``customer_key``."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.keyed_table(CORE, "dim_customer", ["customer_id"])
        self._applied_names = warehouse.table(CORE, "dim_customer_regions")

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *CUSTOMERS.columns,
            "region_name",
            "first_load",
            "stg_load_ts AS last_load",
            "customer_key",
        )

    def refresh(self, customers: DataFrame, regions: DataFrame) -> None:
        """Upsert the staged ``customers`` loaded at or after the dimension's high watermark."""
        watermark = (
            self._table.read().agg(F.max("stg_load_ts")).first()[0]
            if self._table.exists()
            else None
        )
        self.upsert(
            (
                customers.where(F.col("stg_load_ts") >= timestamp_literal(watermark))
                if watermark
                else customers
            ),
            regions,
        )

    def roll_back(
        self, customers: DataFrame, regions: DataFrame, cutoff: datetime
    ) -> None:
        """Restore customers updated after ``cutoff`` to their staged values as of that time.

        Customers first loaded after the cutoff are left unchanged so their surrogate keys are never reused.
        """
        if not self._table.exists():
            return
        affected_df = (
            self._table.read()
            .where(F.col("stg_load_ts") > timestamp_literal(cutoff))
            .select("customer_id", "customer_key")
        )
        restored_df = _get_latest_customers(
            customers.where(F.col("stg_load_ts") <= timestamp_literal(cutoff))
        ).join(affected_df, "customer_id")
        region_names = get_latest_records(regions, "region_id", ["region_name"])
        self._table.upsert(
            lookup_join(restored_df, region_names, "region_id", keys_like=customers)
        )

    def upsert(self, customers: DataFrame, regions: DataFrame) -> None:
        """Upsert newly staged ``customers`` and apply the latest names from the staged ``regions``.

        Only changed customers are written. The dimension stores each row's load order, so replayed
        and out-of-order rows are handled safely. The last applied region names are also stored, so
        the dimension is only scanned for stale region names when they have changed.
        """
        with pin_scope(customers.sparkSession):
            region_names = pin(
                get_latest_records(regions, "region_id", ["region_name"])
            )
            regions_changed = not self._applied_names.exists() or _has_different_rows(
                region_names, self._applied_names.read()
            )
            if not self._table.exists():
                keyed_df = assign_ids(
                    _get_latest_customers(customers), "customer_key", ["customer_id"]
                )
                self._table.replace(lookup_join(keyed_df, region_names, "region_id"))
            elif regions_changed:
                stale_df = pin(
                    _in_renamed_regions(self._table.read(), region_names).select(
                        customers.columns
                    )
                )
                self._apply(customers.unionByName(stale_df), region_names)
            else:
                self._apply(customers, region_names)
            if regions_changed:
                self._applied_names.replace(region_names)

    def _apply(self, batch_df: DataFrame, region_names: DataFrame) -> None:
        target_df = self._table.read()
        changed_df = pin(
            _get_changed_customers(
                prefilter_by_batch_keys(target_df, batch_df, "customer_id"),
                batch_df,
                region_names,
            )
        )
        if changed_df.isEmpty():
            return
        new_df = changed_df.where("customer_key IS NULL").drop("customer_key")
        keyed_df = assign_ids(
            new_df, "customer_key", ["customer_id"], next_id(target_df, "customer_key")
        )
        self._table.upsert(
            changed_df.where("customer_key IS NOT NULL").unionByName(keyed_df)
        )


def _has_different_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether either DataFrame has a row missing from the other. Both must be free of duplicates."""
    return (
        not left_df.unionByName(right_df)
        .groupBy(left_df.columns)
        .count()
        .where("count = 1")
        .isEmpty()
    )


def _get_latest_customers(customers: DataFrame) -> DataFrame:
    return get_latest_records(customers, "customer_id", first_load=F.min("stg_load_ts"))


def _in_renamed_regions(target_df: DataFrame, region_names: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        target_df.withColumnRenamed("region_name", "stored_name"),
        region_names,
        "region_id",
    )
    return joined_df.where("stored_name IS DISTINCT FROM region_name")


def _get_changed_customers(
    target_df: DataFrame, batch_df: DataFrame, region_names: DataFrame
) -> DataFrame:
    # The load order columns come first, so the greater of two structs is the more recent row.
    row_sql = f"struct({', '.join([*LOAD_ORDER, *CUSTOMERS.columns[1:]])})"
    existing_df = target_df.selectExpr(
        "customer_id",
        "customer_key",
        f"struct({row_sql} AS row, first_load, region_name) AS before",
    )
    merged_df = (
        _get_latest_customers(batch_df)
        .selectExpr("customer_id", f"{row_sql} AS row", "first_load")
        .join(existing_df, "customer_id", "left")
        .withColumn("row", F.greatest("row", "before.row"))
        .withColumn("first_load", F.least("first_load", "before.first_load"))
        .select("*", "row.*")
    )
    enriched_df = lookup_join(merged_df, region_names, "region_id", keys_like=batch_df)
    return enriched_df.where(
        "before IS DISTINCT FROM struct(row, first_load, region_name)"
    ).select(target_df.columns)


def customer_history(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's location and segment.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    latest_per_load_df = (
        customers.where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.col("stg_load_ts").alias("valid_from"))
        .agg(
            F.max_by(F.struct(*TRACKED_COLUMNS), F.struct(*LOAD_ORDER)).alias("tracked")
        )
    )
    history_window = (
        SkewSafeWindow.of(latest_per_load_df, ["customer_id"], ["valid_from"])
        .with_previous("before", F.col("tracked"))
        .where(F.expr("tracked IS DISTINCT FROM before"))
        .with_running_total("version", F.lit(1))
        .with_next("valid_to", F.col("valid_from"))
    )
    return history_window.rows.selectExpr(
        "customer_id",
        "int(version) AS version",
        "tracked.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def change_feed(customers: DataFrame) -> DataFrame:
    """Return one row per column changed since the customer's previous record, with old and new values as strings."""
    value_columns = CUSTOMERS.columns[1:]
    versions_df = customers.where("customer_id IS NOT NULL").select(
        "customer_id", *AUDIT_COLUMNS, F.struct(*value_columns).alias("after")
    )
    window = SkewSafeWindow.of(versions_df, ["customer_id"], LOAD_ORDER).with_previous(
        "before", F.col("after")
    )
    changes_sql = ", ".join(
        f"struct('{name}' AS column_name, string(before.{name}) AS old_value, string(after.{name}) AS new_value)"
        for name in value_columns
    )
    return (
        window.rows.where("before != after")
        .selectExpr("customer_id", *AUDIT_COLUMNS, f"inline(array({changes_sql}))")
        .where("old_value IS DISTINCT FROM new_value")
    )

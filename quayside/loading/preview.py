"""Preview the changes that loading the pending files would make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.loading.pending import filter_entity_files, get_pending_files
from quayside.loading.validation import OnError, validate_files
from quayside.operators.joins import lookup_join
from quayside.operators.unions import union_all
from quayside.operators.versions import get_latest_records
from quayside.schema import Entity, Staging
from quayside.sources.landing import LandingArea

_COLUMNS = ("table_name", "file_name", "effect")


def preview_pending_changes(
    landing: LandingArea, staging: Staging, history_df: DataFrame
) -> DataFrame:
    """Count the ``records`` of each pending file by their ``effect`` on the current staged rows.

    The effect is ``new``, ``changed``, ``unchanged``, ``no_id`` or ``bad``. A file that is mostly
    unchanged was probably sent twice, and one that changes everything probably has shifted columns.
    """
    validated_files = validate_files(
        landing,
        get_pending_files(filter_entity_files(landing.files()), history_df),
        OnError.QUARANTINE,
    )
    if validated_files is None:
        return _counted(
            landing.spark.createDataFrame(
                [], ", ".join(f"{name} string" for name in _COLUMNS)
            )
        )

    def classify_changes(entity: Entity) -> DataFrame:
        values_struct = F.struct(*entity.columns[1:])
        current_df = get_latest_records(
            staging.staged(entity), entity.key, entity.columns
        )
        # ``record_number`` distinguishes duplicate records, so they can be distributed across tasks.
        lineage_columns = ("table_name", "file_name", "record_number")
        incoming_df = validated_files.accepted_records(entity).select(
            *lineage_columns, entity.key, values_struct.alias("sent")
        )
        effect_sql = f"""CASE
            WHEN {entity.key} IS NULL THEN 'no_id'
            WHEN staged IS NULL THEN 'new'
            WHEN staged = sent THEN 'unchanged'
            ELSE 'changed'
        END"""
        joined_df = lookup_join(
            incoming_df,
            current_df.select(entity.key, values_struct.alias("staged")),
            entity.key,
        )
        return joined_df.withColumn("effect", F.expr(effect_sql))

    invalid_df = validated_files.bad_records().withColumn("effect", F.lit("bad"))
    return _counted(
        union_all(
            df.select(*_COLUMNS)
            for df in [invalid_df, *map(classify_changes, validated_files.entities)]
        )
    )


def _counted(effects_df: DataFrame) -> DataFrame:
    return effects_df.groupBy(*_COLUMNS).agg(F.count("*").alias("records"))

"""Export tables as CSV files that the loader accepts, and read those files back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.conversion import try_cast_sql
from quayside.functions.sql_text import quoted
from quayside.operators.sequences import SkewSafeWindow
from quayside.schema import ENTITIES, Entity, Field, to_struct_type, text
from quayside.session import run_concurrently
from quayside.sources import task_files
from quayside.sources.landing import LandingArea
from quayside.storage.locations import without_wildcards
from quayside.storage.scratch import pin, pin_scope, scratch_folder

# Cap the file size: compressed and multiline CSV files are not splittable, so each is read by a single task.
RECORDS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame, landing: LandingArea, prefix: str, gzip: bool = False
) -> None:
    """Write ``df`` in parallel to CSV files whose names start with ``prefix``, each with a header.

    Fields are quoted only where needed. Each file becomes visible only once it is complete, and its
    name is unique to this export so that loaders treat it as new.
    """
    _export_by_prefix({prefix: df}, landing, gzip)


def export_entities(
    tables: Mapping[Entity, DataFrame], landing: LandingArea, gzip: bool = False
) -> None:
    """Export the source columns of each entity, in file order and under the entity's file prefix."""
    _export_by_prefix(
        {
            entity.file_prefix: df.select(entity.columns)
            for entity, df in tables.items()
        },
        landing,
        gzip,
    )


def _export_by_prefix(
    dfs_by_prefix: Mapping[str, DataFrame], landing: LandingArea, gzip: bool
) -> None:
    """Write all tables to a scratch folder, then number the part files and move them to the landing area in tasks."""
    spark, export_id = landing.spark, uuid4().hex[:12]
    with scratch_folder(landing.root) as scratch, pin_scope(spark):
        folders = {
            prefix: (scratch / str(index)).uri
            for index, prefix in enumerate(dfs_by_prefix)
        }

        def write_table(prefix: str) -> None:
            # Rebalance gzip output: compression costs far more than the shuffle, and the files are not splittable.
            df = (
                dfs_by_prefix[prefix].hint("rebalance")
                if gzip
                else dfs_by_prefix[prefix]
            )
            writer = df.write.options(
                **landing.csv_format.spark_options, maxRecordsPerFile=RECORDS_PER_FILE
            )
            writer.csv(folders[prefix], compression="gzip" if gzip else "none")

        run_concurrently(spark, write_table, dfs_by_prefix)
        name_affixes = {
            folder: (f"{prefix}.{export_id}-", ".gz" if gzip else "")
            for prefix, folder in folders.items()
        }
        number_parts = partial(task_files.number_parts, names=name_affixes)
        parts_df = pin(
            spark.range(len(name_affixes), numPartitions=1).mapInArrow(
                number_parts, "part string, name string"
            )
        )
        repartitioned_df = parts_df.repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
        moved_df = repartitioned_df.mapInArrow(
            partial(task_files.move_parts, target=landing.root.uri), parts_df.schema
        )
        moved_df.write.format("noop").mode("append").save()


def read_multiline(
    landing: LandingArea, prefix: str, fields: Sequence[Field]
) -> DataFrame:
    """Read the files whose names start with ``prefix``, allowing line breaks inside quoted fields.

    Strings are read as is, with no length check. A number or date that cannot be cast fails the read.
    """
    csv_format = landing.csv_format
    raw_df = (
        landing.spark.read.schema(to_struct_type(text(field.name) for field in fields))
        .options(**csv_format.spark_options, multiLine=True, recursiveFileLookup=True)
        # The default is U+0000, which would cause that character to be dropped before a quote.
        .option("charToEscapeQuoteEscaping", csv_format.quote)
        .csv(
            without_wildcards(landing.root.uri),
            pathGlobFilter=f"{without_wildcards(prefix)}*",
        )
    )
    raw_df = raw_df.selectExpr(
        *(f"{csv_format.null_if_token_sql(name)} AS {name}" for name in raw_df.columns)
    )
    return raw_df.selectExpr(
        *(f"{_value_or_error_sql(field)} AS {field.name}" for field in fields)
    )


def _value_or_error_sql(field: Field) -> str:
    if field.is_text:
        return field.name
    error_sql = (
        f"raise_error('{field.name} is not a valid {field.sql_type}: ' || {field.name})"
    )
    return f"if({field.name} IS NULL, NULL, coalesce({try_cast_sql(field.name, field.sql_type)}, {error_sql}))"


def read_exported_records(landing: LandingArea) -> DataFrame:
    """Return the ``table_name`` and verbatim ``record_text`` of each exported entity record.

    A record continues onto the next line while its running quote count is odd. Lines are numbered
    and reassembled only if there is at least one multiline record.
    """
    quote_count_sql = f"octet_length(line_text) - octet_length(replace(line_text, {quoted(landing.csv_format.quote)}))"
    lines_df = landing.lines(verbatim=True).withColumn(
        "toggle", F.expr(f"({quote_count_sql}) & 1")
    )
    if lines_df.where("toggle = 1").isEmpty():
        headers = [
            landing.csv_format.delimiter.join(entity.columns) for entity in ENTITIES
        ]
        return lines_df.where(~F.col("line_text").isin(headers)).selectExpr(
            "table_name", "line_text AS record_text"
        )

    window = SkewSafeWindow.of(
        landing.scan(lines_df).records(), ["file_name"], ["record_number"]
    )
    lines_df = window.with_running_total("toggles", F.col("toggle")).rows
    is_multiline = F.expr("toggle = 1 OR (toggles & 1) = 1")
    concat_lines_sql = r"array_join(sort_array(collect_list(struct(record_number, line_text))).line_text, '\n')"
    multiline_df = (
        lines_df.where(is_multiline)
        .groupBy("table_name", "file_name", F.expr("(toggles + 1) DIV 2"))
        .agg(F.expr(concat_lines_sql).alias("record_text"))
    )
    single_line_df = lines_df.where(~is_multiline).selectExpr(
        "table_name", "line_text AS record_text"
    )
    return single_line_df.unionByName(multiline_df.select("table_name", "record_text"))

"""Archive a landing area as a table of lines, and restore files from it.

An archive has one row per line, with the columns ``file_name``, ``line_no`` (orders the lines within
a file and may have gaps), ``line_text`` (without the trailing line feed) and ``modified_at``.
"""

from __future__ import annotations

from copy import copy
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import to_epoch_micros
from quayside.operators.sequences import SkewSafeWindow
from quayside.sources import task_files
from quayside.sources.csv_format import is_non_blank, strip_carriage_return
from quayside.sources.landing import LandingArea, FileScan
from quayside.storage.locations import Location
from quayside.storage.scratch import pin, scratch_folder


def archived_files(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``modified_at`` of each archived file."""
    return lines_df.groupBy("file_name").agg(F.max("modified_at").alias("modified_at"))


def archived_records(lines_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines, strip line endings and add ``record_number``."""
    is_record = F.col("_line_before").isNotNull() & is_non_blank("line_text")
    trimmed_df = lines_df.withColumn("line_text", strip_carriage_return("line_text"))
    window = (
        SkewSafeWindow.of(trimmed_df, ["file_name"], ["line_no"])
        .with_previous("_line_before", F.col("line_no"))
        .with_running_total("record_number", is_record.cast("bigint"))
    )
    return window.rows.where(is_record).drop("_line_before")


def archive_files(landing: LandingArea) -> DataFrame:
    """Read a landing area's files as an archive, preserving everything except byte-order marks."""
    headerless_landing = copy(landing)
    headerless_landing.csv_format = replace(landing.csv_format, header=False)
    scan = headerless_landing.scan(headerless_landing.lines(verbatim=True))
    lines_df = FileScan(
        scan.lines, pin(scan.splits.join(landing.files(), "file_name"))
    ).records("modified_at")
    return lines_df.selectExpr(
        "file_name", "record_number AS line_no", "line_text", "modified_at"
    )


def restore_files(
    lines_df: DataFrame,
    landing: LandingArea,
    compress: bool = True,
    overwrite: bool = False,
) -> None:
    """Restore archived files to a landing area with their modification times.

    Existing files are skipped unless ``overwrite`` is set. Files named ``.gz`` are compressed unless
    ``compress`` is false. Lines are range-partitioned, so many tasks sort, encode and compress a large
    file in chunks. Only concatenating the chunks, which is also valid for gzip, runs in a single task.
    """
    landing.root.make_folder()
    files_df = archived_files(lines_df)
    if not overwrite and landing.root.entries():
        files_df = files_df.join(landing.files(), "file_name", "left_anti")
    with scratch_folder(landing.root) as folder:
        _publish_files(
            _attach_chunks(files_df, _write_chunks(lines_df, folder, compress)),
            folder,
            landing,
        )


def replay_uploads(uploads_df: DataFrame, landing: LandingArea) -> None:
    """Write each file's latest uploaded ``content`` unchanged, with ``modified_at`` as its modification time."""
    latest_df = uploads_df.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at")
    )
    landing.root.make_folder()
    with scratch_folder(landing.root) as folder:
        _publish_files(
            uploads_df.join(latest_df, ["file_name", "modified_at"], "left_semi"),
            folder,
            landing,
        )


def _publish_files(files_df: DataFrame, folder: Location, landing: LandingArea) -> None:
    named_df = files_df.withColumns(
        {
            "name": landing.stored_name("file_name"),
            "modified": to_epoch_micros("modified_at"),
        }
    )
    put_files = partial(
        task_files.put_files, folder=folder.uri, target=landing.root.uri
    )
    written_df = named_df.drop("file_name", "modified_at").mapInArrow(
        put_files, "name string, modified bigint"
    )
    if task_files.is_local_filesystem(landing.root.uri):
        written_df.write.format("noop").mode("append").save()
        return
    # On remote file systems, only Hadoop can set modification times, and precision is limited to milliseconds.
    for name, modified_micros in pin(written_df).toLocalIterator():
        (landing.root / name).set_modified(modified_micros // 1000)


def _file_key() -> Column:
    """Hash the file name into a sort and shuffle key that is much smaller than the name itself."""
    return F.xxhash64("file_name").alias("file_key")


def _write_chunks(lines_df: DataFrame, folder: Location, compress: bool) -> DataFrame:
    is_gzip = (F.col("file_name").endswith(".gz") & F.lit(compress)).alias("zipped")
    return (
        lines_df.select(_file_key(), is_gzip, "line_no", "line_text")
        .repartitionByRange("file_key", "line_no")
        .sortWithinPartitions("file_key", "line_no")
        .drop("line_no")
        .mapInArrow(
            partial(task_files.write_pieces, folder=folder.uri),
            "file_key bigint, piece string",
        )
    )


def _attach_chunks(files_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Return each file's ``file_name``, ``modified_at`` and sorted ``pieces``, repartitioned across all cores."""
    collision_error_sql = "raise_error('two files share a key: ' || max(file_name))"
    return (
        files_df.select("*", _file_key())
        .unionByName(chunks_df, allowMissingColumns=True)
        .repartition(files_df.sparkSession.sparkContext.defaultParallelism, "file_key")
        .groupBy("file_key")
        .agg(
            F.expr(
                f"if(count(file_name) > 1, {collision_error_sql}, max(file_name)) AS file_name"
            ),
            F.max("modified_at").alias("modified_at"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
        .where("file_name IS NOT NULL")
    )

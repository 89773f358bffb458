"""The landing area: a directory tree where upstream systems upload CSV files, one folder per delivery."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.file_names import (
    extract_folder,
    decode_stored_name,
    stored_name,
    resolve_table_name,
)
from quayside.functions.times import from_epoch_micros
from quayside.session import overriding
from quayside.sources import task_files
from quayside.sources.csv_format import (
    STANDARD_CSV,
    CsvFormat,
    is_non_blank,
    strip_carriage_return,
)
from quayside.storage.locations import Location, without_wildcards
from quayside.storage.scratch import pin

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark plans a scan from a list of files, so longer listings are read in batches of this size.
FILES_PER_ROUND = 20_000

# Files up to this uncompressed size are never worth repartitioning across tasks.
SMALL_FILE_BYTES = 16 << 20

# Estimated gzip compression ratio for CSV, and the lines per block when a file is repartitioned.
_GZIP_RATIO = 4
BLOCK_LINES = 100_000

# Each listing task lists the root folder, then recursively walks its own shard of the entries.
_MAX_LISTING_TASKS = 32

# A line's position: file path and fingerprint, split, and per-task counters of all lines and non-blank lines.
_LINE_POSITION_COLUMNS = ("_file", "_mark", "_split", "_line", "_filled")


@dataclass(frozen=True)
class FileScan:
    """The result of reading files once: materialized ``lines``, and ``splits`` with one row per input split."""

    lines: DataFrame
    splits: DataFrame

    def where(self, lines: str = "true", files: str = "true") -> FileScan:
        """Filter lines and files by SQL predicates, preserving the original record numbers."""
        return FileScan(self.lines.where(lines), self.splits.where(files))

    def records(self, *file_columns: str) -> DataFrame:
        """Return the records in these splits, with ``file_name``, ``record_number`` and the splits' ``file_columns``.

        There is about one split per 128 MB. Spark broadcasts the splits when they are small enough, which
        avoids shuffling the records. Otherwise each join key covers only one split, which limits skew.
        """
        splits_df = self.splits.select(
            "_file", "_split", "_shift", "file_name", *file_columns
        )
        return (
            self.lines.join(splits_df, ["_file", "_split"])
            .withColumn("record_number", F.expr("_filled + _shift"))
            .where("record_number > 0")
            .drop(*_LINE_POSITION_COLUMNS, "_shift")
        )


def file_fingerprint(modified_micros: Column, size: Column) -> Column:
    """Hash a file's modification time and size, to detect changes between listing and reading it.

    The time is truncated to seconds because some stores report it less precisely for a single file than in a listing.
    """
    return F.xxhash64(F.floor(modified_micros / 1_000_000), size).alias("_mark")


def with_record_offsets(splits_df: DataFrame) -> DataFrame:
    """Add ``records`` (the file's record count) and ``_shift`` (the offset from line counter to record number).

    Each split's offset is derived from the counts of the preceding splits. The header becomes record 0
    and, unless it is blank, its counter value is stored in its split's ``header_counter``.
    """
    file_window = Window.partitionBy("folder", "file_name")
    header_counter = F.when(
        F.col("_split") == F.min("_split").over(file_window), F.col("if_header")
    )
    record_count = F.sum(
        F.expr("coalesce(filled_lines, 0) - int(header_counter IS NOT NULL)")
    )
    offset = record_count.over(file_window.orderBy("_split")) - F.col("last_counter")
    return splits_df.withColumn("header_counter", header_counter).withColumns(
        {"_shift": offset, "records": record_count.over(file_window)}
    )


def find_corrupt_gzip_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to the ``.gz`` files that are truncated, corrupt or not in gzip format."""
    gzip_files_df = files.where("endswith(file_name, '.gz') AND size > 0")
    repartitioned_df = gzip_files_df.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "uri"
    )
    return repartitioned_df.mapInArrow(task_files.only_broken_gzip, files.schema)


class LandingArea:
    """The plain or compressed files under ``root``, at any depth.

    Following Spark's convention, names that start with ``_`` or ``.`` are hidden, so a producer can
    upload under a hidden name and rename when done. Producers never write to an area with
    ``encoded_names``. It holds copies of files under their ``stored_name``, so that no name is hidden.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        csv_format: CsvFormat = STANDARD_CSV,
        encoded_names: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.csv_format = csv_format
        self.encoded_names = encoded_names

    def files(self, checksum: bool = False) -> DataFrame:
        """List each file's ``file_name``, ``size``, ``modified_at`` and ``uri``, plus ``md5`` if ``checksum`` is set.

        Files are opened only to compute checksums. The listing runs in tasks each time the result is evaluated.
        Spark's built-in listing is not used because it omits empty files and truncates times to milliseconds.
        """
        num_shards = min(self.spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
        list_files = partial(
            task_files.list_files, root=self.root.uri, shares=num_shards
        )
        shards_df = self.spark.range(num_shards, numPartitions=num_shards)
        files_df = shards_df.mapInArrow(
            list_files, "name string, size bigint, modified bigint"
        ).select(
            self._shown_name(F.col("name")).alias("file_name"),
            "size",
            from_epoch_micros("modified").alias("modified_at"),
            F.concat(F.lit((self.root / "").uri), "name").alias("uri"),
        )
        if not checksum:
            return files_df
        repartitioned_df = files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "uri"
        )
        return repartitioned_df.mapInArrow(
            task_files.add_md5, f"{files_df.schema.toDDL()}, md5 string"
        )

    def stored_name(self, file_name: str) -> Column:
        """Return the physical name to write a file under so that it is listed as ``file_name``."""
        return stored_name(file_name) if self.encoded_names else F.col(file_name)

    def lines(
        self,
        uris: Sequence[str] | None = None,
        prefixes: Sequence[str] = (),
        verbatim: bool = False,
    ) -> DataFrame:
        """Read each line's ``line_text`` and ``table_name``, plus the position columns ``scan`` uses to number it.

        Pass ``uris`` from the listing, or base name ``prefixes``, to open only the matching files. A large
        file is read by many tasks, each of which counts only its own lines. With ``verbatim``, carriage
        returns are preserved and blank lines count as records.
        """
        glob_filter = (
            "{" + ",".join(map(without_wildcards, prefixes)) + "}*"
            if prefixes
            else None
        )
        paths = [
            without_wildcards(uri)
            for uri in ([self.root.uri] if uris is None else uris)
        ]
        # By default, Spark would launch one task per file just for file discovery.
        with overriding(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            text_df = self.spark.read.text(
                paths,
                lineSep="\n",
                recursiveFileLookup=True,
                pathGlobFilter=glob_filter,
            )
        lines_df = text_df.select(
            F.col("_metadata.file_path").alias("_file"),
            file_fingerprint(
                F.unix_micros("_metadata.file_modification_time"),
                F.col("_metadata.file_size"),
            ),
            F.col("_metadata.file_block_start").alias("_split"),
            resolve_table_name("_metadata.file_name").alias("table_name"),
            F.make_valid_utf8("value").alias("line_text"),
        )
        if not verbatim:
            lines_df = lines_df.withColumn(
                "line_text", strip_carriage_return("line_text")
            )
        # monotonically_increasing_id() advances only when its branch is evaluated, so _filled skips blank lines.
        is_counted = F.lit(True) if verbatim else is_non_blank("line_text")
        return lines_df.withColumns(
            {
                "_line": F.monotonically_increasing_id(),
                "_filled": F.when(is_counted, F.monotonically_increasing_id()),
            }
        )

    def lines_in_rounds(self, files: DataFrame) -> Iterator[DataFrame]:
        """Yield ``balanced_lines`` for each batch of files in a materialized listing. Always yields at least once."""
        non_empty_df = remaining_df = files.where("size > 0").select("uri", "size")
        while True:
            batch = remaining_df.orderBy("uri").limit(FILES_PER_ROUND).collect()
            yield self.balanced_lines(dict(batch))
            if len(batch) < FILES_PER_ROUND:
                return
            remaining_df = non_empty_df.where(F.col("uri") > batch[-1].uri)

    def balanced_lines(self, sizes_by_uri: Mapping[str, int]) -> DataFrame:
        """Read the ``lines`` of the given files, repartitioning large gzip files to avoid skew.

        Use this when processing costs more than reading. Gzip is not splittable, so if a file far exceeds
        one core's share of the data, its task only decompresses it. The lines are then shuffled in
        blocks, which are treated as splits.
        """
        estimated_bytes = {
            uri: size * (_GZIP_RATIO if uri.endswith(".gz") else 1)
            for uri, size in sizes_by_uri.items()
        }
        skew_threshold = max(
            SMALL_FILE_BYTES,
            2
            * sum(estimated_bytes.values())
            / self.spark.sparkContext.defaultParallelism,
        )
        large_gzip_uris = [
            uri
            for uri in sizes_by_uri
            if uri.endswith(".gz") and estimated_bytes[uri] > skew_threshold
        ]
        lines_df = self.lines(sorted(sizes_by_uri.keys() - large_gzip_uris))
        if not large_gzip_uris:
            return lines_df
        blocks_df = self.lines(large_gzip_uris).withColumn(
            "_split", F.expr(f"_line DIV {BLOCK_LINES}")
        )
        return lines_df.union(blocks_df.repartition("_file", "_split"))

    def marked_lines(self, prefixes: Sequence[str] = ()) -> DataFrame:
        """Return each line's ``file_name``, ``table_name`` and ``line_text``, with an ``is_record`` flag.

        Intended for summaries that don't need record numbers. The lines are neither materialized nor shuffled.
        """
        lines_df = self.lines(prefixes=prefixes)
        lines_df = lines_df.selectExpr(
            "_file", "table_name", "line_text", "if(_split = 0, _file, '') AS opening"
        )
        flagged_df = lines_df.mapInArrow(
            task_files.mark_first_lines, f"{lines_df.schema.toDDL()}, is_first boolean"
        )
        is_record = is_non_blank("line_text") & ~(
            F.col("is_first") & F.lit(self.csv_format.header)
        )
        return flagged_df.select(
            self._file_name(), "table_name", "line_text", is_record.alias("is_record")
        )

    def scan(self, lines: DataFrame) -> FileScan:
        """Materialize ``lines`` and compute the split offsets needed to number their records.

        The input must contain every row from a call to ``lines()``. It may add columns or drop ``line_text``.
        """
        lines = pin(lines)
        return FileScan(lines, pin(with_record_offsets(self.splits(lines))))

    def text_fields(
        self, names: Sequence[str], prefixes: Sequence[str] = ()
    ) -> DataFrame:
        """Query files in place, returning each record's lineage, ``well_formed`` flag and fields as strings."""
        parsed_df = self.csv_format.split(
            self.scan(self.lines(prefixes=prefixes)).records(), names
        )
        return parsed_df.select("file_name", "record_number", "well_formed", *names)

    def splits(self, lines: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate materialized ``lines`` by split, with ``file_name``, ``folder``, counters and extra ``aggregates``."""
        splits_df = lines.groupBy("_file", "_mark", "_split").agg(
            F.when(F.lit(self.csv_format.header), F.min_by("_filled", "_line")).alias(
                "if_header"
            ),
            F.count("_filled").alias("filled_lines"),
            F.max("_filled").alias("last_counter"),
            *aggregates,
        )
        return splits_df.select("*", self._file_name()).withColumn(
            "folder", extract_folder("file_name")
        )

    def _file_name(self) -> Column:
        root_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", self.root.uri).rstrip("/")
        file_path = F.regexp_replace(
            F.expr("url_decode(replace(_file, '+', '%2B'))"),
            _SCHEME_AND_HOST_PATTERN,
            "",
        )
        return self._shown_name(F.substr(file_path, F.lit(len(root_path) + 2))).alias(
            "file_name"
        )

    def _shown_name(self, name: Column) -> Column:
        return decode_stored_name(name) if self.encoded_names else name

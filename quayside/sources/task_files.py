"""Byte-level file I/O that runs on executors, streaming in blocks regardless of file size.

In this module, a ``uri`` is a scheme followed by a plain path with no percent-encoding.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import posixpath
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import nullcontext
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import compute, fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 4 << 20
_BATCH_ROWS = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Tells zlib to expect a gzip header and trailer.
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def is_local_filesystem(uri: str) -> bool:
    """Return whether ``uri`` is on a local file system, where tasks can set modification times."""
    return isinstance(_resolve(uri)[0], fs.LocalFileSystem)


def list_files(batches: Batches, root: str, shares: int) -> Batches:
    """Recursively list the non-hidden files under ``root``.

    Top-level entries are hashed by name into ``shares`` shards, and each input ``id`` selects one shard.
    """
    filesystem, root_path = _resolve(root)
    assigned_shards = {shard for batch in batches for shard in batch["id"].to_pylist()}

    def list_visible(folder: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        ):
            name = entry.path[len(root_path) :].lstrip("/")
            if not any(
                part.startswith(("_", ".")) or part.endswith("._COPYING_")
                for part in name.split("/")
            ):
                yield name, entry

    entries = chain.from_iterable(
        [(name, entry)] if entry.is_file else list_visible(entry.path, recursive=True)
        for name, entry in list_visible(root_path, recursive=False)
        if zlib.crc32(name.encode()) % shares in assigned_shards
    )
    return _to_record_batches(
        {"name": name, "size": entry.size, "modified": entry.mtime_ns // 1000}
        for name, entry in entries
        if entry.is_file
    )


def add_md5(batches: Batches) -> Batches:
    """Add the ``md5`` checksum of the file at each row's ``uri``."""
    for batch in batches:
        yield batch.append_column(
            "md5", pa.array(map(_md5, batch["uri"].to_pylist()), pa.string())
        )


def only_broken_gzip(batches: Batches) -> Batches:
    """Keep the rows whose ``uri`` points to a file with a truncated or invalid gzip member."""
    for batch in batches:
        yield batch.filter([_is_corrupt_gzip(uri) for uri in batch["uri"].to_pylist()])


def mark_first_lines(batches: Batches) -> Batches:
    """Flag the first line of each file with ``is_first``. Lines must be in read order.

    ``opening`` holds the file path for lines in a file's first split, and is empty otherwise.
    """
    previous_path = pa.array([""])
    for batch in batches:
        paths = batch["opening"].cast(previous_path.type)
        path_changed = compute.not_equal(
            paths, pa.concat_arrays([previous_path, paths])[:-1]
        )
        yield batch.append_column(
            "is_first", compute.and_(path_changed, compute.not_equal(paths, ""))
        )
        previous_path = pa.concat_arrays([previous_path, paths])[-1:]


def write_pieces(batches: Batches, folder: str) -> Batches:
    """Write one chunk per ``file_key`` in this sorted partition, and yield its name as ``piece``.

    Chunk names sort in partition order and are unique across task attempts.
    """
    filesystem, scratch_path = _resolve(folder)
    filesystem.create_dir(scratch_path)
    for (file_key, is_gzip), runs in groupby(
        _split_batches_by_file(batches), key=itemgetter(0)
    ):
        chunk_name = f"{TaskContext.get().partitionId():010d}-{uuid4().hex}"
        with filesystem.open_output_stream(
            f"{scratch_path}/{chunk_name}", compression=None
        ) as stream:
            with (
                gzip.GzipFile("", "wb", 1, stream, mtime=0)
                if is_gzip
                else nullcontext(stream)
            ) as sink:
                for _, lines in runs:
                    sink.write(_join_lines(lines))
                    sink.write(b"\n")
        yield pa.record_batch({"file_key": [file_key], "piece": [chunk_name]})


def put_files(batches: Batches, folder: str, target: str) -> Batches:
    """Atomically write each row's ``content``, or its ``pieces`` from ``folder``, to the file ``name`` in ``target``.

    Yields each ``name`` and its ``modified`` time in epoch microseconds. That time is also set on the
    file if the file system is local.
    """
    (filesystem, scratch_path), target_root, can_set_mtime = (
        _resolve(folder),
        _resolve(target)[1],
        is_local_filesystem(target),
    )
    filesystem.create_dir(scratch_path)
    for batch in batches:
        for row in batch.to_pylist():
            temp_path = f"{scratch_path}/{uuid4().hex}"
            final_path = f"{target_root}/{row['name']}"
            with filesystem.open_output_stream(temp_path, compression=None) as sink:
                sink.write(row.get("content", b""))
                for chunk_name in row.get("pieces", ()):
                    sink.writelines(
                        _read_blocks(filesystem, f"{scratch_path}/{chunk_name}")
                    )
            if can_set_mtime:
                os.utime(temp_path, ns=(row["modified"] * 1000,) * 2)
            filesystem.create_dir(posixpath.dirname(final_path))
            filesystem.move(temp_path, final_path)
        yield batch.select(["name", "modified"])


def number_parts(batches: Batches, names: Mapping[str, tuple[str, str]]) -> Batches:
    """Assign a sequential ``name`` to each ``part`` file that Spark wrote.

    ``names`` maps each output folder to a prefix and suffix, and each input ``id`` is an index into it.
    The new name is the prefix, the 1-based part number and the suffix.
    """
    for index in (index for batch in batches for index in batch["id"].to_pylist()):
        folder, (prefix, suffix) = list(names.items())[index]
        filesystem, folder_path = _resolve(folder)
        file_names = (
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(folder_path))
        )
        parts = enumerate(
            sorted(name for name in file_names if name.startswith("part-")), start=1
        )
        yield from _to_record_batches(
            {"part": f"{folder_path}/{part}", "name": f"{prefix}{number:05d}{suffix}"}
            for number, part in parts
        )


def move_parts(batches: Batches, target: str) -> Batches:
    """Move each row's ``part`` to its ``name`` in ``target``, skipping existing files so task retries are idempotent."""
    filesystem, target_root = _resolve(target)
    for batch in batches:
        for part_path, name in zip(
            batch["part"].to_pylist(), batch["name"].to_pylist()
        ):
            if not filesystem.get_file_info(f"{target_root}/{name}").is_file:
                filesystem.create_dir(posixpath.dirname(f"{target_root}/{name}"))
                filesystem.move(part_path, f"{target_root}/{name}")
        yield batch


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    rows = iter(rows)
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _read_blocks(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path, compression=None) as source:
        while block := source.read(_BLOCK_BYTES):
            yield block


def _md5(uri: str) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for block in _read_blocks(*_resolve(uri)):
        digest.update(block)
    return digest.hexdigest()


def _is_corrupt_gzip(uri: str) -> bool:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for block in _read_blocks(*_resolve(uri)):
            while block:
                decompressor = (
                    zlib.decompressobj(_GZIP_WBITS)
                    if decompressor.eof
                    else decompressor
                )
                decompressor.decompress(block, _BLOCK_BYTES)
                block = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
    except zlib.error:
        return True
    return not decompressor.eof


def _split_batches_by_file(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], pa.Array]]:
    """Yield ``((file_key, zipped), lines)`` for each contiguous run of one file's lines within a batch."""
    for batch in batches:
        run_ends = compute.run_end_encode(batch["file_key"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            yield (
                batch["file_key"][start].as_py(),
                batch["zipped"][start].as_py(),
            ), batch["line_text"][start:end]


def _join_lines(lines: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return compute.binary_join(list_array, pa.scalar("\n", lines.type))[0].as_buffer()

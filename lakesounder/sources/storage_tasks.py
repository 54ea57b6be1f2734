"""Executor-side storage I/O: list folders and read log files, one Arrow batch of paths at a time.

Spark's file sources are unsuitable because they skip hidden and empty files and collect every path on the driver
before reading. This module is serialized with each task, so it must not import from the rest of the package.
"""

from __future__ import annotations

import io
import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOUND = "found"
PENDING = "pending"
UNREADABLE = "unreadable"
# Error message prefix for a folder that is unreadable because it does not exist.
NOT_FOUND = FileNotFoundError.__name__

LISTING_SCHEMA = pa.schema(
    {
        "table_path": pa.string(),
        "relative_path": pa.string(),
        "outcome": pa.string(),
        "size_bytes": pa.int64(),
        "modification_time": pa.int64(),
        "error": pa.string(),
    }
)
COMMIT_LINES_SCHEMA = pa.schema(
    {
        "table_root": pa.string(),
        "version": pa.int64(),
        "modification_time": pa.int64(),
        "line": pa.string(),
        "error": pa.string(),
    }
)
# The Delta checkpoint columns that the profiler reads.
_CHECKPOINT_COLUMNS = {
    "add.path": pa.string(),
    "add.size": pa.int64(),
    "add.modificationTime": pa.int64(),
    "metaData.id": pa.string(),
    "metaData.description": pa.string(),
    "metaData.partitionColumns": pa.list_(pa.string()),
    "metaData.configuration": pa.map_(pa.string(), pa.string()),
    "metaData.createdTime": pa.int64(),
    "protocol.minReaderVersion": pa.int32(),
    "protocol.minWriterVersion": pa.int32(),
}
CHECKPOINT_ROWS_SCHEMA = pa.schema(
    {
        "table_root": pa.string(),
        "version": pa.int64(),
        "shard": pa.int32(),
        "shard_count": pa.int32(),
        **_CHECKPOINT_COLUMNS,
        "error": pa.string(),
    }
)
ROW_COUNTS_SCHEMA = pa.schema({"path": pa.string(), "row_count": pa.int64()})
COPIES_SCHEMA = pa.schema(
    {"path": pa.string(), "copy": pa.string(), "size_bytes": pa.int64()}
)

_BATCH_ROWS = 10_000
_READ_BYTES = 2**20
_URI = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHECKSUM_HEADER = b"crc\0"

# (name, size, modification time). Folder names end in a slash. Size and time are None if not yet fetched.
_Entry = tuple[str, int | None, int | None]
# A ``LISTING_SCHEMA`` row. One is created per storage entry, and a named tuple is many times slower to construct.
_Outcome = tuple[str, str, str, int | None, int | None, str | None]


class FileSystems:
    """Resolves URIs to file systems, caching one connection per host or bucket. Paths are not URL-decoded."""

    connect = staticmethod(fs.FileSystem.from_uri)

    def __init__(self) -> None:
        self._local = fs.LocalFileSystem()
        self._open: dict[tuple[str, str | None], tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(uri).groups()
        if scheme in (None, "file"):
            return self._local, path
        if (scheme, authority) not in self._open:
            base = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
            self._open[scheme, authority] = self.connect(base)
        file_system, base = self._open[scheme, authority]
        return file_system, base.rstrip("/") + path


def explore(
    batches: Iterable[pa.RecordBatch], folder_budget: int, entry_budget: int
) -> Iterator[pa.RecordBatch]:
    """Recursively list each (table_path, relative_path) row, deferring paths that exceed the budgets as ``PENDING``.

    Per input row, a task lists at most ``folder_budget`` folders and opens no new ones after ``entry_budget`` entries.
    """
    resolver = FileSystems()
    walks = (
        _walk_from(resolver, start, folder_budget, entry_budget)
        for start in _iter_records(batches)
    )
    return _to_record_batches(chain.from_iterable(walks), LISTING_SCHEMA)


def _walk_from(
    resolver: FileSystems, start: dict, folder_budget: int, entry_budget: int
) -> Iterator[_Outcome]:
    table_path = start["table_path"]
    root = table_path.rstrip("/")
    pending_paths = [start["relative_path"]]
    folders_left = folder_budget - 1
    entries_left = entry_budget
    while pending_paths and entries_left > 0:
        parent, slash, file_name = pending_paths.pop().rpartition("/")
        folder = parent + slash
        try:
            for name, size, mtime_ms in _list_entries(
                *resolver.locate(f"{root}/{folder}"), file_name, entry_budget
            ):
                path = folder + name
                yield table_path, path, (
                    PENDING if size is None else FOUND
                ), size, mtime_ms, None
                entries_left -= 1
                if not name.endswith("/"):
                    continue
                if folders_left:
                    pending_paths.append(path)
                    folders_left -= 1
                else:
                    yield table_path, path, PENDING, None, None, None
        except (OSError, ValueError) as error:
            yield table_path, folder, UNREADABLE, None, None, _format_error(error)
    yield from (
        (table_path, folder, PENDING, None, None, None) for folder in pending_paths
    )


def _list_entries(
    file_system: fs.FileSystem, folder: str, file_name: str, entry_budget: int
) -> Iterator[_Entry]:
    """List the folder's entries, or only ``file_name`` if an earlier pass deferred that file."""
    if file_name:
        return _list_mounted_file(folder, file_name)
    if isinstance(file_system, fs.LocalFileSystem):
        return _list_mounted_folder(folder, entry_budget)
    return _list_remote_folder(file_system, folder)


def _list_remote_folder(file_system: fs.FileSystem, folder: str) -> Iterator[_Entry]:
    """List a remote folder. Arrow loads the full listing into memory, so each entry is released once yielded."""
    file_infos = file_system.get_file_info(fs.FileSelector(folder.rstrip("/")))
    while file_infos:
        info = file_infos.pop()
        mtime_ms = None if info.mtime_ns is None else info.mtime_ns // 10**6
        if info.type == fs.FileType.Directory:
            yield info.base_name + "/", 0, mtime_ms
        else:
            yield info.base_name, info.size or 0, mtime_ms


def _list_mounted_folder(folder: str, entry_budget: int) -> Iterator[_Entry]:
    """List a mounted folder lazily. Each size needs a stat call, so files beyond ``entry_budget`` are deferred."""
    try:
        children = os.scandir(os.fsencode(folder))
    except (FileNotFoundError, NotADirectoryError) as error:
        # A file or broken symlink at the folder's path indicates corruption. A path under a file is simply not found.
        error_type = (
            NotADirectoryError
            if os.path.lexists(folder.rstrip("/"))
            else FileNotFoundError
        )
        raise error_type(folder) from error
    with children:
        for index, child in enumerate(children):
            name = child.name.decode()
            if child.is_dir(follow_symlinks=False):
                if stat_result := _stat_or_none(child.path):
                    yield name + "/", 0, stat_result.st_mtime_ns // 10**6
            elif index >= entry_budget:
                yield name, None, None
            elif not _is_checksum_sidecar(folder, name) and (
                stat_result := _stat_or_none(child.path)
            ):
                yield name, stat_result.st_size, stat_result.st_mtime_ns // 10**6


def _list_mounted_file(folder: str, name: str) -> Iterator[_Entry]:
    if not _is_checksum_sidecar(folder, name) and (
        stat_result := _stat_or_none(folder + name)
    ):
        yield name, stat_result.st_size, stat_result.st_mtime_ns // 10**6


def _stat_or_none(path: str | bytes) -> os.stat_result | None:
    """Stat the path, or return None if it was deleted concurrently. Symlinks are not followed, to avoid cycles."""
    try:
        return os.lstat(path)
    except FileNotFoundError:
        return None


def _is_checksum_sidecar(folder: str, name: str) -> bool:
    """Return whether this is a Hadoop LocalFileSystem checksum file. Both the name and the header must match."""
    if not (name.startswith(".") and name.endswith(".crc")):
        return False
    try:
        with open(folder + name, "rb") as file:
            return file.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER
    except OSError:
        return False


def read_commits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read (table_root, version, modification_time, path, start, end) splits as lines, or emit an ``error`` row.

    Each split reads the lines that start within its byte range.
    """
    resolver = FileSystems()
    rows = (
        (split["table_root"], split["version"], split["modification_time"], line, error)
        for split in _iter_records(batches)
        for line, error in _read_lines(
            resolver, split["path"], split["start"], split["end"]
        )
    )
    return _to_record_batches(rows, COMMIT_LINES_SCHEMA)


def _read_lines(
    resolver: FileSystems, uri: str, start: int, end: int | None
) -> Iterator[tuple[str, str | None]]:
    may_be_empty = (start, end) == (0, None)
    try:
        file_system, path = resolver.locate(uri)
        with io.BufferedReader(file_system.open_input_file(path), _READ_BYTES) as file:
            offset = file.seek(start - 1) + len(file.readline()) if start else 0
            while (end is None or offset < end) and (line := file.readline()):
                offset += len(line)
                if not line.isspace():
                    may_be_empty = False
                    yield line.decode().rstrip("\r\n"), None
    except (OSError, ValueError) as error:
        yield "", _format_error(error)
        return
    if may_be_empty:
        yield "", "empty commit file"


def read_checkpoints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read (table_root, version, shard, shard_count, path, start, end) splits as rows, or emit an ``error`` row.

    Row groups are assigned to splits in proportion to each split's byte range.
    """
    resolver = FileSystems()
    for split in _iter_records(batches):
        try:
            file_system, path = resolver.locate(split["path"])
            with file_system.open_input_file(path) as file:
                reader = parquet.ParquetFile(file)
                num_groups, end = reader.num_row_groups, split["end"] or file.size()
                row_groups = [
                    i
                    for i in range(num_groups)
                    if split["start"] <= i * file.size() // num_groups < end
                ]
                for batch in reader.iter_batches(
                    _BATCH_ROWS, row_groups, list(_CHECKPOINT_COLUMNS)
                ):
                    flattened = pa.Table.from_batches([batch]).flatten()
                    file_columns = {
                        name: flattened[name].combine_chunks()
                        for name in flattened.column_names
                    }
                    yield _build_checkpoint_batch(file_columns, split, batch.num_rows)
        except (OSError, pa.ArrowException) as error:
            yield _build_checkpoint_batch(
                {}, {**split, "error": _format_error(error)}, 1
            )


def _build_checkpoint_batch(
    file_columns: dict[str, pa.Array], constants: dict, rows: int
) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        if field.name in file_columns:
            return file_columns[field.name].cast(field.type)
        return pa.repeat(pa.scalar(constants.get(field.name), field.type), rows)

    return pa.record_batch(
        [build_column(field) for field in CHECKPOINT_ROWS_SCHEMA],
        schema=CHECKPOINT_ROWS_SCHEMA,
    )


def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return each ``path`` with the row count from its Parquet footer, or null if the footer cannot be read."""
    resolver = FileSystems()

    def read_row_count(uri: str) -> int | None:
        try:
            file_system, path = resolver.locate(uri)
            with file_system.open_input_file(path) as file:
                return parquet.read_metadata(file).num_rows
        except (OSError, ValueError):
            return None

    return _to_record_batches(
        (
            (file["path"], read_row_count(file["path"]))
            for file in _iter_records(batches)
        ),
        ROW_COUNTS_SCHEMA,
    )


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``path`` to the destination in ``copy`` and return the destination's size as reported by storage."""
    resolver = FileSystems()

    def copy_file(file: dict) -> tuple[str, str, int]:
        (source_fs, source), (target_fs, target) = map(
            resolver.locate, (file["path"], file["copy"])
        )
        with source_fs.open_input_file(source) as reader, target_fs.open_output_stream(
            target, None
        ) as writer:
            while chunk := reader.read(_READ_BYTES):
                writer.write(chunk)
        return file["path"], file["copy"], target_fs.get_file_info(target).size

    return _to_record_batches(map(copy_file, _iter_records(batches)), COPIES_SCHEMA)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)

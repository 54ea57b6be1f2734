"""Column expressions for parsing storage paths.

The *root* of a table is its location without trailing slashes. A *relative path* is what follows the root and one
slash. Its *segments* are the slash-separated components; a trailing slash does not start a new segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike, as_column

# Names defined by the table formats: the log folder, the data file suffix and the null partition value placeholder.
LOG_FOLDER = "_delta_log"
DATA_FILE_SUFFIX = "parquet"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


def _byte_slice(
    text: ColumnLike, start: Column, length: Column | None = None
) -> Column:
    # Slicing by byte offset avoids iterating over every character, which would cost as much as the scan itself.
    return F.substr(as_column(text).cast("binary"), start, length).cast("string")


def without_trailing_slashes(path: ColumnLike) -> Column:
    """Strip trailing slashes. For a table location, this gives the table root."""
    path = as_column(path)
    return F.when(path.endswith("/"), F.rtrim(path, F.lit("/"))).otherwise(path)


def relative_to(path: ColumnLike, location: ColumnLike) -> Column:
    """Return ``path`` relative to ``location``. The path must be under that location."""
    return _byte_slice(path, F.octet_length(without_trailing_slashes(location)) + 2)


def below(location: ColumnLike, relative_path: ColumnLike) -> Column:
    """Join a location and a relative path into a full path."""
    return F.concat(without_trailing_slashes(location), F.lit("/"), relative_path)


def is_under_root(path: ColumnLike, root: ColumnLike) -> Column:
    """Check whether the path is under the root, at any depth. ``t_2`` is not under ``t``."""
    return as_column(path).startswith(F.concat(root, F.lit("/")))


def first_segment(relative_path: ColumnLike) -> Column:
    """Return the top-level folder, or the file name for a file directly in the root."""
    return F.substring_index(relative_path, "/", 1)


def through_last_slash(path: ColumnLike) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    basename = F.substring_index(path, "/", -1)
    return _byte_slice(path, F.lit(1), F.octet_length(path) - F.octet_length(basename))


def parent_folder(relative_path: ColumnLike) -> Column:
    """Return the parent folder with a trailing slash, or an empty string for an entry in the root."""
    return through_last_slash(without_trailing_slashes(relative_path))


def infer_table_root(path: ColumnLike) -> Column:
    """Heuristically infer a file's table root from its path: the parent of its first partition or hidden folder."""
    return through_last_slash(
        F.substring_index(F.replace(path, F.lit("/_"), F.lit("/=")), "=", 1)
    )


def entry_name(path: ColumnLike) -> Column:
    """Return the last segment, preserving any trailing slash."""
    path = as_column(path)
    return F.when(path.endswith("/"), F.substring_index(path, "/", -2)).otherwise(
        F.substring_index(path, "/", -1)
    )


def folder_segments(path: ColumnLike) -> Column:
    """Return the segments that are followed by a slash: ``a/b/c`` gives ``[a, b]``."""
    segments = F.split(path, "/")
    return F.slice(segments, 1, F.size(segments) - 1)


def folder_prefixes(path: ColumnLike) -> Column:
    """Return every prefix of the path that ends in a slash: ``a/b/c`` gives ``[a/, a/b/]``."""
    path = as_column(path)
    return F.transform(
        folder_segments(path),
        lambda _, index: F.concat(
            F.call_function("substring_index", path, F.lit("/"), index + 1), F.lit("/")
        ),
    )


def roots_above(root: ColumnLike) -> Column:
    """Return all possible ancestor roots: ``s3://a/b`` gives ``[s3:, s3://a]``."""
    return F.array_distinct(
        F.transform(folder_prefixes(root), without_trailing_slashes)
    )


def is_file(path: ColumnLike, size_bytes: ColumnLike) -> Column:
    """Check whether a listing entry is a file. Object stores allow file names that end in a slash."""
    return (as_column(size_bytes) > 0) | ~as_column(path).endswith("/")


def is_hidden(relative_path: ColumnLike) -> Column:
    """Check whether any segment starts with ``_`` or ``.``, which makes readers skip the file."""
    path = as_column(relative_path)
    return (
        path.startswith("_")
        | path.startswith(".")
        | path.contains("/_")
        | path.contains("/.")
    )


def is_log_folder(sub_path: ColumnLike) -> Column:
    """Whether a first segment is the transaction log."""
    return as_column(sub_path) == LOG_FOLDER


def counts_as_partition(sub_path: ColumnLike) -> Column:
    """Apply the lenient partition check: accept any top-level segment except the log folder or a data file name."""
    return ~(is_log_folder(sub_path) | as_column(sub_path).endswith(DATA_FILE_SUFFIX))


def is_key_value(segment: ColumnLike) -> Column:
    """Check whether a segment has a non-empty key before its first ``=``."""
    segment = as_column(segment)
    return segment.contains("=") & ~segment.startswith("=")


def in_partition_folder(relative_path: ColumnLike) -> Column:
    """Apply the strict partition check: the path must start with a Hive-style ``key=value`` folder."""
    return as_column(relative_path).contains("/") & is_key_value(
        first_segment(relative_path)
    )


def partition_key(segment: ColumnLike) -> Column:
    """Extract the key from a ``key=value`` segment."""
    return F.substring_index(segment, "=", 1)


def partition_value(segment: ColumnLike) -> Column:
    """Extract the unescaped value from a ``key=value`` segment, or null for the null partition.

    Writers escape single characters as ``%XX``. This is not URL encoding: ``+`` and a bare ``%`` are left unchanged.
    """

    def unescape(token: Column) -> Column:
        character = F.char(F.conv(F.substring(token, 2, 2), 16, 10).cast("int"))
        return F.when(
            token.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"),
            F.concat(character, F.substr(token, F.lit(4))),
        ).otherwise(token)

    raw_value = _byte_slice(segment, F.octet_length(partition_key(segment)) + 2)
    unescaped = F.array_join(
        F.transform(F.split(raw_value, f"(?={_PERCENT_ESCAPE_PATTERN})"), unescape), ""
    )
    return F.when(raw_value.contains("%"), unescaped).when(
        raw_value != NULL_PARTITION, raw_value
    )


def is_absolute(log_path: ColumnLike) -> Column:
    """Whether a path in a transaction log is a full URI, as when a clone points at its source's files."""
    return as_column(log_path).contains(":/")


def resolve_log_path(table_root: ColumnLike, log_path: ColumnLike) -> Column:
    """A percent-encoded path from a transaction log, spelled as a listing of storage would spell it."""
    path = as_column(log_path)
    plus_escaped = F.replace(path, F.lit("+"), F.lit("%2B"))
    decoded = F.coalesce(
        F.when(path.contains("%"), F.try_url_decode(plus_escaped)), path
    )
    return F.concat(
        F.when(is_absolute(path), "").otherwise(F.concat(table_root, F.lit("/"))),
        decoded,
    )

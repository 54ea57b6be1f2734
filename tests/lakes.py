"""Builders for small test lakes. All names, paths and log lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesounder.functions.units import GB, MB
from lakesounder.queries.tables import COUNTED_TABLES
from lakesounder.scaling.frames import create_local_df
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import RAW_TABLES

START = datetime(2025, 3, 3, 2, 0, tzinfo=UTC)

_NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
_USER_ROWS = pa.table(
    {
        "a.b": [1, 1, 1, 2, 2, None, 3, 3],
        "text": ["x", "X", "", None, "x ", "x", "x", "x"],
        "at": [
            _NEW_YEAR + timedelta(hours=hours)
            for hours in (-1, 0, 1, 24, 744, 8760, 8761)
        ]
        + [None],
        "price": [0.5] * 8,
    }
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def write_lake(spark: SparkSession, lake_dir: Path, **tables: list[dict]) -> Lake:
    """Write all raw tables (empty unless provided), plus the extra tables used by row count queries."""
    lake_dir.mkdir(exist_ok=True)
    for name, schema in RAW_TABLES.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            lake_dir / f"{name}.parquet",
        )
    for name in set(COUNTED_TABLES) - set(RAW_TABLES):
        pq.write_table(
            _USER_ROWS.slice(0, min(len(tables), len(name))),
            lake_dir / f"{name}.parquet",
        )
    return Lake(spark, str(lake_dir))


def to_epoch_millis(timestamp: datetime) -> int:
    return round(timestamp.timestamp() * 1000)


def make_weekly_runs(count: int) -> list[dict]:
    return [
        {"run_id": week + 1, "started_at": START + timedelta(weeks=week)}
        for week in range(count)
    ]


def make_storage_entry(
    location: str,
    relative_path: str,
    size: int = 0,
    run: int = 1,
    modified: int | None = None,
) -> dict:
    name = relative_path.rstrip("/").rpartition("/")[2] + (
        "/" if relative_path.endswith("/") else ""
    )
    return {
        "table_path": location,
        "run_id": run,
        "path": f"{location.rstrip('/')}/{relative_path}",
        "name": name,
        "size_bytes": size,
        "modification_time": modified,
    }


def make_table_detail(
    table: str,
    run: int = 1,
    database: str = "db",
    catalog: str = "main",
    **columns: object,
) -> dict:
    return {
        "run_id": run,
        "catalog_name": catalog,
        "database_name": database,
        "table_name": table,
        **columns,
    }


def commit(
    root: str, version: int, *actions: dict | str, at: datetime = START
) -> list[dict]:
    lines = (
        action if isinstance(action, str) else json.dumps(action) for action in actions
    )
    return [
        {"table_root": root, "version": version, "committed_at": at, "line": line}
        for line in lines
    ]


def add(path: str, size: int, **fields: object) -> dict:
    return {
        "add": {
            "path": path,
            "size": size,
            "partitionValues": {},
            "dataChange": True,
            **fields,
        }
    }


def remove(path: str, **fields: object) -> dict:
    return {"remove": {"path": path, "dataChange": True, **fields}}


def operation(name: str, **parameters: str) -> dict:
    return {"commitInfo": {"operation": name, "operationParameters": parameters}}


# Run IDs are non-contiguous, and two runs share a start time.
_RUNS = {
    run: START + timedelta(hours=hours)
    for run, hours in {3: 0, 5: 168, 6: 168, 9: 485, 12: 984}.items()
}
_DATABASES = [
    ("hive_metastore", "sales"),
    ("hive_metastore", "Sales"),
    ("prod.é", "sales"),
    ("prod.é", "it's 😀"),
]
_ROOTS = [
    *(
        f"s3://bucket/lake/t{suffix}"
        for suffix in ("", "_2", "/inner", "/inner/k=1/deep", "+ %41", "😀", "￮")
    ),
    *(f"store:/warehouse/größe {index}" for index in range(17)),
]
_FOLDERS = [
    *(
        "",
        "",
        "k=1/",
        "k=2/",
        "k=1/d=a b/",
        "k=2/d=a+b/",
        "k=%31/",
        "k=50%/",
        "k=%2541%e9%2F/",
        "k=/",
        "k=a=b/",
    ),
    *(
        "k=__HIVE_DEFAULT_PARTITION__/",
        "=v/",
        "fmt=parquet/",
        "old.parquet/",
        "_tmp/",
        "k=1/.staging/",
        "é=😀/",
    ),
    *("inner/", "inner/k=1/deep/", "_delta_log/", "_DELTA_LOG/"),
]
_NAMES = [
    *("a.parquet", "b.parquet", "c 1+1.parquet", "d.parquet", "e.PARQUET"),
    *("_SUCCESS", ".keep", "k=1", "odd/", "k=3/"),
]
_SIZES = [
    0,
    1,
    7,
    7,
    4096,
    MB - 1,
    MB,
    31 * MB,
    32 * MB - 1,
    32 * MB,
    64 * MB,
    128 * MB,
    5 * GB + 1,
]
_LAYOUTS = [None, [], ["k"], ["k", "d"], ["d", "k"], ["é"]]
_PROPERTIES = [
    *(None, "{}", '{"a.b": "Gold", "e": "", "owner.team": "red"}', '{"a.b":"gold"}'),
    *('{"a.b": "gold"', '{"e": ""} x', "[]", "7", ""),
]
_OPERATIONS = ["WRITE", "WRITE", "WRITE", "MERGE"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random raw tables that exercise the edge cases their format allows."""
    rng = random.Random(seed)
    tables = defaultdict(list)
    paths_by_root = {
        root: sorted({rng.choice(_FOLDERS) + rng.choice(_NAMES) for _ in range(30)})
        for root in _ROOTS
    }
    paths_by_root[_ROOTS[0]] = sorted(
        {
            *paths_by_root[_ROOTS[0]],
            *(f"inner/{path}" for path in paths_by_root[_ROOTS[2]]),
        }
    )
    locations = [*_ROOTS, f"{_ROOTS[0]}/", f"{_ROOTS[1]}//", f"{_ROOTS[7]}/"]
    _add_catalog(rng, tables, locations)
    for location in locations:
        _add_walks(rng, tables, location, paths_by_root[location.rstrip("/")])
    for root, sample_fraction in ((_ROOTS[4], 1.0), (_ROOTS[5], 0.8), (_ROOTS[6], 0.6)):
        _add_backup(rng, tables, root, sample_fraction)
    for root in _ROOTS[:-1]:
        _add_log(rng, tables, root, paths_by_root)
    for rows in tables.values():
        rows.extend(rng.choices(rows, k=len(rows) // 5))
        rng.shuffle(rows)
    return {
        **tables,
        "profile_runs": [
            {"run_id": run, "started_at": started_at}
            for run, started_at in _RUNS.items()
        ],
    }


def _add_catalog(rng: random.Random, tables: dict, locations: list[str]) -> None:
    for run in _RUNS:
        for catalog, database in [*_DATABASES, ("prod.é", f"empty {run % 2}")]:
            tables["database_listings"].append(
                make_table_detail("", run, database, catalog)
            )
        tables["table_listings"].append(
            make_table_detail("scratch", run, "", "prod.é", is_temporary=True)
        )

    for table_index, location in enumerate([*locations, *locations[:4], None, None]):
        catalog, database = _DATABASES[0] if table_index % 2 else rng.choice(_DATABASES)
        metadata: dict = {}
        for run, started_at in _RUNS.items():
            if not metadata or rng.random() < 0.5:
                metadata = {
                    "format": rng.choice(
                        ["delta", "delta", "delta", "parquet", "csv", None]
                    ),
                    "id": rng.choice(
                        [
                            None,
                            "shared",
                            "other",
                            f"id {table_index}",
                            f"id {table_index}",
                        ]
                    ),
                    "location": location,
                    "created_at": rng.choice([None, START - timedelta(days=300)]),
                    "last_modified": rng.choice(
                        [None, START, started_at - timedelta(hours=1), started_at]
                    ),
                    "partition_columns": rng.choice(_LAYOUTS),
                    "num_files": rng.choice([None, 0, 1, 3, 200]),
                    "size_bytes": rng.choice([None, 29 * MB, *_SIZES]),
                    "properties": rng.choice(_PROPERTIES),
                }
            table_key = make_table_detail(f"t.{table_index}", run, database, catalog)
            if rng.random() < 0.75:
                tables["table_listings"].append({**table_key, "is_temporary": False})
                if rng.random() < 0.9:
                    tables["table_details"].append(
                        {
                            **table_key,
                            **metadata,
                            "error": rng.choice([*[None] * 8, "", "denied"]),
                        }
                    )


def _add_walks(
    rng: random.Random, tables: dict, location: str, paths: list[str]
) -> None:
    def generate_file_stats(started_at: datetime) -> tuple[int, int | None]:
        ages = [
            timedelta(days=days) - timedelta(milliseconds=offset_ms)
            for days in (0, 7, 30, 180)
            for offset_ms in (0, 1)
        ]
        return rng.choice(_SIZES), rng.choice(
            [None, 0, *(to_epoch_millis(started_at - age) for age in ages)]
        )

    file_stats = {path: generate_file_stats(START) for path in paths}
    for run, started_at in _RUNS.items():
        if rng.random() < 0.4:
            for folder in rng.choices(
                ["", "k=1/", "k=1/", "k=2/", "k=1/d=a b/", "odd/"], k=2
            ):
                failure = make_storage_entry(location, folder, run=run)
                tables["listing_failures"].append(
                    {**failure, "error": rng.choice([None, "denied", "timed out"])}
                )
        if rng.random() < 0.25:
            continue
        file_stats.update(
            {path: generate_file_stats(started_at) for path in rng.sample(paths, 8)}
        )
        listing = {folder: (0, None) for folder in rng.sample(_FOLDERS[2:], 3)}
        listing.update(
            {
                path: file_stats[path]
                for path in rng.sample(
                    paths, rng.choice([0, 1, 18, 18, 18, len(paths)])
                )
            }
        )
        tables["storage_entries"].extend(
            make_storage_entry(location, path, size, run, mtime)
            for path, (size, mtime) in listing.items()
        )


def _add_backup(
    rng: random.Random, tables: dict, root: str, sample_fraction: float
) -> None:
    sampled_rows = [
        row
        for row in tables["storage_entries"]
        if row["table_path"] == root and rng.random() < sample_fraction
    ]
    tables["storage_entries"] += [
        {**row, "table_path": f"cold+{root}", "path": f"cold+{row['path']}"}
        for row in sampled_rows
    ]


def _add_log(
    rng: random.Random, tables: dict, root: str, paths_by_root: dict[str, list[str]]
) -> None:
    root_index = _ROOTS.index(root)
    # Clone lineage: roots 7-12 form a chain, 13 and 14 form a cycle, 15 clones 14, and 16 clones a table with no log.
    clone_lineage = {clone: clone - 1 for clone in range(7, 13)} | {
        13: 14,
        14: 13,
        15: 14,
        16: -1,
    }
    source_roots = {
        clone: _ROOTS[source_index] for clone, source_index in clone_lineage.items()
    }
    encoded_paths = [quote(path, safe="/=+") for path in paths_by_root[root]]
    if root_index in source_roots:
        encoded_paths += [
            quote(f"{source_roots[root_index]}/{path}", safe="/=+:")
            for path in paths_by_root[source_roots[root_index]][:12]
        ]

    committed_at = START - timedelta(days=rng.choice([0, 9, 95]), hours=2)
    active_files = {}
    num_versions = rng.choice([1, 6, 14, 14])
    for version in range(num_versions):
        committed_at += timedelta(
            minutes=rng.choice([-3000, 0, 30, 30, 30.001, 360, 24 * 60, 7 * 24 * 60])
        )
        actions = _generate_file_actions(rng, encoded_paths, active_files) + [
            {"txn": {"appId": "add", "version": version}}
        ]
        if root_index in source_roots and version in (0, 3):
            actions.append(
                operation(
                    "CLONE",
                    source=source_roots[root_index] if version == 0 else _ROOTS[0],
                )
            )
        elif rng.random() < 0.8:
            actions.append(operation(rng.choice(_OPERATIONS)))
        if rng.random() < (0.2 if version else 0.8):
            partition_columns = rng.choice(_LAYOUTS[1:])
            created_ms = to_epoch_millis(committed_at)
            actions.append(
                {
                    "metaData": {
                        "id": f"v{version}",
                        "partitionColumns": partition_columns,
                        "createdTime": created_ms,
                    }
                }
            )
            actions.append(
                {
                    "protocol": {
                        "minReaderVersion": rng.choice([1, 1, 1, 1, 3]),
                        "minWriterVersion": 2,
                    }
                }
            )

        lines = [_serialize_action(rng, action) for action in actions]
        if root_index in (2, 17, 18) and rng.random() < 0.3:
            lines += [
                rng.choice(
                    [lines[0][:-3], lines[0] + " x", f"[{lines[0]}]", "", "null"]
                )
                for _ in range(2)
            ]
        skip_commit = (
            (root_index == 19 and version == 0)
            or (root_index == 20 and version == num_versions // 2)
            or root_index == 21
        )
        if not skip_commit:
            tables["log_lines"].extend(commit(root, version, *lines, at=committed_at))
        if rng.random() < (0.6 if root_index > 18 else 0.15):
            tables["log_checkpoints"].extend(
                _generate_checkpoint(rng, root, version, active_files)
            )


def _generate_file_actions(
    rng: random.Random, encoded_paths: list[str], active_files: dict[str, int]
) -> list[dict]:
    actions = []
    for path in rng.sample(encoded_paths, rng.choice([0, 2, 6])):
        actions.append(remove(path, **rng.choice([{}, {"size": rng.choice(_SIZES)}])))
        active_files.pop(path, None)
    for path in rng.sample(encoded_paths, rng.choice([0, 1, 3, 14])):
        active_files[path] = rng.choice(_SIZES)
        partition_values = rng.choice(
            [
                {},
                {"k": "1", "k-2": None},
                {"k-2": None, "k": "1"},
                {"k": "a/b"},
                {"k": ""},
            ]
        )
        full_stats = {
            "stats": json.dumps(
                {
                    "minValues": {"numRecords": -1},
                    "numRecords": rng.choice([0, 5000, 145000]),
                }
            )
        }
        stats = rng.choice(
            [*[full_stats, {"stats": '{"numRecords":70}'}] * 7, {}, {"stats": "{}"}]
        )
        actions.append(
            add(
                path,
                active_files[path],
                partitionValues=partition_values,
                dataChange=rng.random() < 0.8,
                **stats,
            )
        )
    return actions


def _serialize_action(rng: random.Random, action: dict) -> str:
    separators = rng.choice([(",", ":"), (" , ", " : ")])
    text = json.dumps(
        action,
        separators=separators,
        sort_keys=rng.random() < 0.5,
        ensure_ascii=rng.random() < 0.5,
    )
    if rng.random() < 0.3:
        text = (
            text.replace("/", "\\/")
            .replace('"add"', '"\\u0061dd"')
            .replace("CLONE", "CL\\u004fNE")
        )
    return rng.choice(["", " "]) + text + rng.choice(["", " "])


def _generate_checkpoint(
    rng: random.Random, root: str, version: int, active_files: dict[str, int]
) -> list[dict]:
    actions = [
        {
            "meta_data": {
                "id": "from checkpoint",
                "description": "é",
                "partition_columns": ["k"],
                "created_time": 5,
            }
        },
        {"protocol": {"min_reader_version": 1, "min_writer_version": 7}},
        *(
            {"add_file": {"path": path, "size": size}}
            for path, size in active_files.items()
        ),
    ]
    shards_present = rng.choice([1, 2, 2])
    return [
        {
            "table_root": root,
            "version": version,
            "shard": index % shards_present + 1,
            "shard_count": 2,
            **action,
        }
        for index, action in enumerate(actions)
    ]

"""Writing made-up transaction logs as real files."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

CHECKPOINT_SCHEMA = pa.schema(
    {
        "add": pa.struct(
            {"path": pa.string(), "size": pa.int64(), "stats": pa.string()}
        ),
        "remove": pa.struct({"path": pa.string()}),
        "metaData": pa.struct(
            {
                "id": pa.string(),
                "description": pa.string(),
                "partitionColumns": pa.list_(pa.string()),
                "configuration": pa.map_(pa.string(), pa.string()),
                "createdTime": pa.int64(),
            }
        ),
        "protocol": pa.struct(
            {"minReaderVersion": pa.int32(), "minWriterVersion": pa.int32()}
        ),
    }
)


def log_file_path(table_root, filename):
    (table_root / "_delta_log").mkdir(parents=True, exist_ok=True)
    return table_root / "_delta_log" / filename


def write_commit(table_root, version, *actions):
    lines = (
        action if isinstance(action, str) else json.dumps(action) for action in actions
    )
    path = log_file_path(table_root, f"{version:020d}.json")
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_checkpoint(table_root, version, actions, shard=1, shard_count=1):
    shard_suffix = f".{shard:010d}.{shard_count:010d}" if shard_count > 1 else ""
    path = log_file_path(table_root, f"{version:020d}.checkpoint{shard_suffix}.parquet")
    pq.write_table(pa.Table.from_pylist(actions, CHECKPOINT_SCHEMA), path)
    return path

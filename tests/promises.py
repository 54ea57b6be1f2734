"""Brute-force checks for reports with no exact expected output. Each takes the report rows and the lake directory."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lakesounder.functions.units import MB
from lakesounder.operators.layouts import FEATURES
from lakesounder.queries.cleanup import vacuum_dry_run
from lakesounder.queries.definitions import sql_definition
from lakesounder.queries.logs import borrowed_files
from lakesounder.queries.partitions import PROFILED_TABLES
from lakesounder.sources.schemas import RUN_TABLE_KEY, TABLE_KEY
from tests.comparing import run_sql, sql_rows


def index_by_key(rows: list[dict], *key_cols: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def check_size_quantiles(rows: list[dict], lake_dir: str) -> None:
    sql = """SELECT table_path, run_id, list(size_bytes ORDER BY size_bytes) AS sizes
             FROM files WHERE NOT is_hidden GROUP BY ALL"""
    expected = index_by_key(sql_rows(lake_dir, sql), "table_path", "run_id")
    actual = index_by_key(rows, "table_path", "run_id")
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        sizes = expected[key]["sizes"]
        assert (row["file_count"], row["min_bytes"], row["max_bytes"]) == (
            len(sizes),
            sizes[0],
            sizes[-1],
        )
        assert (
            row["p10_bytes"] <= row["p50_bytes"] <= row["p90_bytes"] <= row["p99_bytes"]
        )
        for percentile in (10, 50, 90, 99):
            min_rank = max((percentile - 1) * len(sizes) // 100, 1)
            max_rank = math.ceil((percentile + 1) * len(sizes) / 100)
            assert row[f"p{percentile}_bytes"] in sizes[min_rank - 1 : max_rank]


def check_files_ever_seen(rows: list[dict], lake_dir: str) -> None:
    sql = """SELECT table_path, count(DISTINCT run_id) AS walks, count(DISTINCT path) AS files_seen,
                    count(DISTINCT sub_path) FILTER (in_partition) AS partitions_seen
             FROM files GROUP BY ALL"""
    expected = index_by_key(sql_rows(lake_dir, sql), "table_path")
    actual = index_by_key(rows, "table_path")
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["walks"] == expected[key]["walks"]
        for name in ("files_seen", "partitions_seen"):
            assert abs(row[name] - expected[key][name]) <= math.ceil(
                0.05 * expected[key][name]
            )


def check_copied_tables(rows: list[dict], lake_dir: str) -> None:
    files_by_table = defaultdict(set)
    tables_by_file = defaultdict(set)
    for file in sql_rows(
        lake_dir,
        "SELECT table_path, name, size_bytes FROM newest_data_files WHERE size_bytes > 0",
    ):
        files_by_table[file["table_path"]].add((file["name"], file["size_bytes"]))
        tables_by_file[file["name"], file["size_bytes"]].add(file["table_path"])
    overlaps = Counter(
        pair
        for tables in tables_by_file.values()
        for pair in combinations(sorted(tables), 2)
    )
    exact_jaccard = {
        (left, right): overlap
        / (len(files_by_table[left]) + len(files_by_table[right]) - overlap)
        for (left, right), overlap in overlaps.items()
        if left.rstrip("/") != right.rstrip("/")
    }
    actual = index_by_key(rows, "left_path", "right_path")
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.5
    } <= actual.keys()
    for (left, right), row in actual.items():
        assert exact_jaccard[left, right] >= 0.3
        assert row["similarity_estimate"] == pytest.approx(
            exact_jaccard[left, right], abs=0.07
        )
        assert (row["left_files"], row["right_files"]) == (
            len(files_by_table[left]),
            len(files_by_table[right]),
        )


def check_layout_clusters(rows: list[dict], lake_dir: str) -> None:
    sql = """SELECT table_path, log10(count(*)) AS log_files, log10(1 + avg(size_bytes)) AS log_file_bytes,
                    log10(count(DISTINCT regexp_replace(path, '[^/]*$', ''))) AS log_folders
             FROM newest_data_files GROUP BY ALL"""
    expected = index_by_key(sql_rows(lake_dir, sql), "table_path")
    assert index_by_key(rows, "table_path").keys() == expected.keys()
    if not rows:
        return
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    assert np.allclose(
        points,
        [[expected[row["table_path"],][name] for name in FEATURES] for row in rows],
    )

    labels = np.array([row["cluster_no"] for row in rows]) - 1
    assert set(labels) == set(range(min(5, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert (np.diff(centroids[:, 1]) >= -1e-12).all()
    sq_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2 + 1e-12
    )


_LABELS_SQL = """
    WITH runs AS (
        SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run,
               row_number() OVER (ORDER BY run_id DESC) AS from_end
        FROM profile_runs
    )
    SELECT d.run_id, d.catalog_name, d.database_name, d.table_name,
           CASE from_end WHEN 1 THEN 'score' WHEN 2 THEN 'test' ELSE 'train' END AS split,
           (d.last_modified <> n.last_modified)::INT AS changed
    FROM described d JOIN runs USING (run_id)
    LEFT JOIN described n ON n.run_id = next_run
        AND (n.catalog_name, n.database_name, n.table_name) = (d.catalog_name, d.database_name, d.table_name)
    WHERE d.last_modified IS NOT NULL
"""


def filter_labelled_rows(rows: list[dict], split: str) -> list[dict]:
    return [row for row in rows if row["split"] == split and row["changed"] is not None]


def baseline_error(rows: list[dict]) -> float:
    train_mean = np.mean(
        [row["changed"] for row in filter_labelled_rows(rows, "train")]
    )
    return np.mean(
        [
            (row["changed"] - train_mean) ** 2
            for row in filter_labelled_rows(rows, "test")
        ]
    )


def check_change_predictions(rows: list[dict], lake_dir: str) -> None:
    without_score = [
        {name: value for name, value in row.items() if name != "probability"}
        for row in rows
    ]
    assert index_by_key(without_score, *RUN_TABLE_KEY) == index_by_key(
        sql_rows(lake_dir, _LABELS_SQL), *RUN_TABLE_KEY
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(test_rows := filter_labelled_rows(rows, "test")) >= 200:
        assert np.mean(
            [(row["changed"] - row["probability"]) ** 2 for row in test_rows]
        ) <= 0.85 * baseline_error(rows)


def check_model_error(rows: list[dict], lake_dir: str) -> None:
    (row,), labels = rows, sql_rows(lake_dir, _LABELS_SQL)
    assert row["test_rows"] == len(filter_labelled_rows(labels, "test"))
    if row["test_rows"]:
        assert row["baseline_error"] == pytest.approx(baseline_error(labels))
        assert row["error_ratio"] == pytest.approx(
            row["model_error"] / row["baseline_error"]
        )


def check_compaction_plan(rows: list[dict], lake_dir: str) -> None:
    sql = """SELECT table_root, path, regexp_replace(path, '[^/]*$', '') AS folder, size_bytes
             FROM live_files JOIN whole_logs USING (table_root)
             WHERE NOT contains(path, ':/') AND size_bytes < 33554432
             QUALIFY count(*) OVER (PARTITION BY table_root, folder) > 1"""
    columns = ("table_root", "path", "folder", "size_bytes")
    assert (
        index_by_key(rows, *columns).keys()
        == index_by_key(sql_rows(lake_dir, sql), *columns).keys()
    )
    group_sizes_by_folder = defaultdict(Counter)
    for row in rows:
        group_sizes_by_folder[row["table_root"], row["folder"]][row["group_no"]] += row[
            "size_bytes"
        ]
    for group_sizes in group_sizes_by_folder.values():
        assert sorted(group_sizes) == list(range(1, len(group_sizes) + 1))
        assert max(group_sizes.values()) <= 128 * MB
        assert len(group_sizes) <= 1 + sum(group_sizes.values()) // (96 * MB)


def check_layout_advice(rows: list[dict], lake_dir: str) -> None:
    sql = """FROM saved_stats
             SEMI JOIN (
                 FROM table_details d WHERE NOT EXISTS (
                     SELECT 1 FROM table_details l WHERE l.catalog_name = d.catalog_name AND l.run_id > d.run_id
                     GROUP BY l.run_id
                     HAVING count(DISTINCT l.database_name) > 1 OR min(l.database_name) = d.database_name)
             ) USING (catalog_name, database_name, table_name)
             WHERE location IS NOT NULL"""
    assert (
        index_by_key(rows, *TABLE_KEY).keys()
        == index_by_key(sql_rows(lake_dir, sql), *TABLE_KEY).keys()
    )
    for row in rows:
        unchanged = row["recommended_partition_columns"] == row["partition_columns"]
        assert unchanged == (row["partition_advice"] in ("keep", "unknown"))
        assert row["target_file_mb"] in (64, 128, 256, 512, 1024)
        assert {row["vacuum_every_days"], row["compact_every_days"]} <= {
            None,
            1,
            7,
            30,
            90,
        }
        assert not (
            row["endangered_files"] and (row["vacuum_now"] or row["vacuum_every_days"])
        )

    cross_table_refs = run_sql(lake_dir, sql_definition(borrowed_files)).to_pylist()
    unsafe_to_vacuum = {
        row["owner_root"] for row in cross_table_refs if row["unprotected_files"]
    }
    vacuum_candidates = {
        path.rstrip("/")
        for path in run_sql(lake_dir, sql_definition(vacuum_dry_run))[
            "table_path"
        ].to_pylist()
    }
    assert {
        row["location"].rstrip("/") for row in rows if row["vacuum_now"]
    } <= vacuum_candidates - unsafe_to_vacuum


def check_partition_candidates(rows: list[dict], lake_dir: str) -> None:
    expected = []
    for table_name in PROFILED_TABLES:
        table = pq.read_table(f"{lake_dir}/{table_name}.parquet")
        for name, column in zip(table.column_names, table.columns):
            values_by_grain = {}
            if pa.types.is_integer(column.type) or pa.types.is_string(column.type):
                values_by_grain = {"value": column.cast(pa.string())}
            elif pa.types.is_temporal(column.type):
                formats = {"year": "%Y", "month": "%Y-%m", "day": "%Y-%m-%d"}
                values_by_grain = {
                    grain: pc.strftime(column, date_format)
                    for grain, date_format in formats.items()
                }
            for grain, values in values_by_grain.items():
                sizes = Counter(values.fill_null("").to_pylist())
                largest, median = (
                    (max(sizes.values()), np.median(list(sizes.values())))
                    if sizes
                    else (None, None)
                )
                skew = largest and largest / median
                expected.append(
                    (
                        table_name,
                        name,
                        grain,
                        len(sizes),
                        sizes[""],
                        largest,
                        median,
                        skew,
                    )
                )
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


GUARANTEE_CHECKS = {
    "approx_file_size_quantiles": check_size_quantiles,
    "approx_files_ever_seen": check_files_ever_seen,
    "approx_copied_tables": check_copied_tables,
    "cluster_table_layouts": check_layout_clusters,
    "predict_table_change": check_change_predictions,
    "table_change_model_error": check_model_error,
    "compaction_plan": check_compaction_plan,
    "recommend_table_layout": check_layout_advice,
    "partition_candidates": check_partition_candidates,
}

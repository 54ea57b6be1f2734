"""Query a live catalog for its databases and tables.

Only the driver's session can access the catalog, so these calls cannot run on executors. They run in a thread pool
instead, and the results are written to shared storage one page at a time. In addition to that page, the driver holds
one response per thread: at most the table names of one database, which the catalog returns unpaginated. Names are
passed as quoted parameters, and the session's current database is never changed.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from itertools import islice
from urllib.parse import unquote

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakesounder.functions.paths import NULL_PARTITION
from lakesounder.scaling.frames import create_local_df
from lakesounder.scaling.scratch import scratch_folder
from lakesounder.sources.schemas import DATABASE_KEY, TABLE_KEY

TABLE_NAMES_SCHEMA = "catalog_name string, database_name string, table_name string"
CATALOG_ENTRIES_SCHEMA = f"""
    {TABLE_NAMES_SCHEMA}, format string, description string, location string, created_at timestamp_ltz,
    partition_columns array<string>, properties string, error string
"""
PARTITION_FOLDERS_SCHEMA = "sub_path string, location string"
VIEW_ERROR = "not a table: view"

PAGE_SIZE = 10_000
_THREADS = 16


def quoted(*name_parts: str) -> str:
    """Build a multipart SQL identifier, backtick-quoting each part so it may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def _run_sql(spark: SparkSession, statement: str, *name_parts: str) -> DataFrame:
    return spark.sql(statement, args={"name": quoted(*name_parts)})


def list_databases(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """List the databases in a catalog, defaulting to the session's current catalog."""
    catalog = catalog or spark.catalog.currentCatalog()
    namespaces_df = _run_sql(
        spark, "SHOW NAMESPACES IN IDENTIFIER(:name)", catalog
    ).toDF("shown")
    # SHOW NAMESPACES wraps names that need quoting in backticks.
    unquoted = F.replace(
        F.regexp_extract("shown", "(?s)^`(.*)`$", 1), F.lit("``"), F.lit("`")
    )
    name = F.when(F.col("shown").startswith("`"), unquoted).otherwise(F.col("shown"))
    return namespaces_df.select(
        F.lit(catalog).alias("catalog_name"), name.alias("database_name")
    )


def list_tables(
    spark: SparkSession, database: str, catalog: str | None = None
) -> DataFrame:
    """List the tables and permanent views in one database."""
    catalog = catalog or spark.catalog.currentCatalog()
    tables_df = _run_sql(
        spark, "SHOW TABLES IN IDENTIFIER(:name)", catalog, database
    ).filter(~F.col("isTemporary"))
    return tables_df.select(F.lit(catalog), F.lit(database), "tableName").toDF(
        *TABLE_KEY
    )


def list_tables_in_databases(databases_df: DataFrame) -> DataFrame:
    """List the tables and permanent views in the given databases, skipping databases that have since been dropped."""
    spark = databases_df.sparkSession

    def fetch_tables(database: Row) -> list[dict]:
        try:
            return [
                row.asDict()
                for row in list_tables(
                    spark, database.database_name, database.catalog_name
                ).collect()
            ]
        except AnalysisException as error:
            if error.getCondition() != "SCHEMA_NOT_FOUND":
                raise
            return []

    return _fetch_to_df(
        databases_df.select(*DATABASE_KEY), fetch_tables, TABLE_NAMES_SCHEMA
    )


def catalog_tables(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """List the tables and permanent views in all databases of a catalog."""
    return list_tables_in_databases(list_databases(spark, catalog))


def catalog_contents(databases_df: DataFrame) -> DataFrame:
    """List the given databases and their tables, distinguished by ``kind``, so empty databases are included."""
    database_rows_df = databases_df.select(
        *DATABASE_KEY, F.lit("").alias("table_name"), F.lit("database").alias("kind")
    )
    return database_rows_df.unionByName(
        list_tables_in_databases(databases_df).withColumn("kind", F.lit("table"))
    )


def catalog_entries(tables: DataFrame) -> DataFrame:
    """Fetch each table's catalog metadata. A view or failed lookup yields only the table key and an ``error``."""
    spark = tables.sparkSession

    def fetch_entry(table: Row) -> list[dict]:
        try:
            entry = _describe_table(spark, table)
        except PySparkException as error:
            entry = {"error": str(error).strip().partition("\n")[0]}
        return [{**table.asDict(), **entry}]

    return _fetch_to_df(tables.select(*TABLE_KEY), fetch_entry, CATALOG_ENTRIES_SCHEMA)


def partition_folders(spark: SparkSession, name_parts: Sequence[str]) -> DataFrame:
    """Return the location of each partition. An unpartitioned table yields one row with an empty ``sub_path``."""
    metadata = _facts_from_json(spark, name_parts)
    if not metadata.get("partition_columns"):
        return create_local_df(
            spark,
            [{"sub_path": "", "location": metadata["location"]}],
            PARTITION_FOLDERS_SCHEMA,
        )

    def fetch_location(partition: Row) -> list[dict]:
        statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) {_partition_clause(partition.sub_path)} AS JSON"
        partition_metadata = json.loads(
            _run_sql(spark, statement, *name_parts).collect()[0][0]
        )
        return [
            {"sub_path": partition.sub_path, "location": partition_metadata["location"]}
        ]

    partitions_df = _run_sql(
        spark, "SHOW PARTITIONS IDENTIFIER(:name)", *name_parts
    ).toDF("sub_path")
    return _fetch_to_df(partitions_df, fetch_location, PARTITION_FOLDERS_SCHEMA)


def relocate_partitions(name_parts: Sequence[str], folders: DataFrame) -> None:
    """Set the catalog ``location`` of each partition (``sub_path``), one at a time. No files are moved or modified."""
    for partition in folders.toLocalIterator():
        alter_clause = f"{_partition_clause(partition.sub_path)} SET LOCATION {_sql_string_literal(partition.location)}"
        _run_sql(
            folders.sparkSession,
            f"ALTER TABLE IDENTIFIER(:name) {alter_clause}",
            *name_parts,
        )


def _partition_clause(sub_path: str) -> str:
    pairs = (
        map(unquote, segment.split("=", 1))
        for segment in sub_path.split("/")
        if segment
    )
    values = [
        f"{quoted(key)} = {'NULL' if value == NULL_PARTITION else _sql_string_literal(value)}"
        for key, value in pairs
    ]
    return f"PARTITION ({', '.join(values)})" if values else ""


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, name_parts: Sequence[str]) -> dict:
    try:
        metadata = _facts_from_json(spark, name_parts)
    except AnalysisException:
        metadata = _describe_table_from_text(spark, name_parts)
    if metadata.get("type") == "VIEW":
        return {"error": VIEW_ERROR}
    created_time = metadata.get("created_time")
    return {
        "format": metadata.get("provider", "").lower() or None,
        "description": metadata.get("comment"),
        "location": metadata.get("location"),
        "created_at": datetime.fromisoformat(created_time) if created_time else None,
        "partition_columns": metadata.get("partition_columns", []),
        "properties": json.dumps(metadata.get("table_properties", {})),
    }


def _facts_from_json(spark: SparkSession, name_parts: Sequence[str]) -> dict:
    return json.loads(
        _run_sql(
            spark, "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", *name_parts
        ).collect()[0][0]
    )


def _describe_table_from_text(spark: SparkSession, name_parts: Sequence[str]) -> dict:
    """Parse table metadata from the text output of ``DESCRIBE``, the only format that catalog plugins support."""
    properties = _run_sql(
        spark, "SHOW TBLPROPERTIES IDENTIFIER(:name)", *name_parts
    ).collect()
    metadata = {
        "partition_columns": [],
        "table_properties": {key: value for key, value in properties},
    }
    section = None
    for label, value, _ in _run_sql(
        spark, "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", *name_parts
    ).collect():
        if label.startswith("# ") and not value:
            section = label
        elif section == "# Partition Information" and label not in ("", "# col_name"):
            metadata["partition_columns"].append(label)
        elif section == "# Detailed Table Information" and label in (
            "Type",
            "Provider",
            "Location",
            "Comment",
        ):
            metadata[label.lower()] = value
    return metadata


def _fetch_to_df(
    keys_df: DataFrame, fetch: Callable[[Row], list[dict]], schema: str
) -> DataFrame:
    spark, staging_dir = keys_df.sparkSession, None
    records = _fetch_concurrently(keys_df.toLocalIterator(), fetch)
    while True:
        page = list(islice(records, PAGE_SIZE))
        is_last_page = len(page) < PAGE_SIZE
        if is_last_page and staging_dir is None:
            return create_local_df(spark, page, schema)
        staging_dir = staging_dir or scratch_folder(spark, "catalog").uri
        create_local_df(spark, page, schema).write.mode("append").parquet(staging_dir)
        if is_last_page:
            return spark.read.schema(schema).parquet(staging_dir)


def _fetch_concurrently(
    keys: Iterable[Row], fetch: Callable[[Row], list[dict]]
) -> Iterator[dict]:
    """Yield the records fetched for each key, with at most one request in flight per thread."""
    with ThreadPoolExecutor(_THREADS) as pool:
        futures: deque[Future] = deque()
        for key in keys:
            futures.append(pool.submit(fetch, key))
            if len(futures) == _THREADS:
                yield from futures.popleft().result()
        while futures:
            yield from futures.popleft().result()

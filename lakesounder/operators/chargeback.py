"""Storage chargeback: attribute each file exactly once to the team that owns its folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import total
from lakesounder.functions.json_text import with_parsed_json
from lakesounder.operators import walks
from lakesounder.operators.sharing import nested_roots
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import TABLE_KEY, WALK_KEY

TEAM_PROPERTY = "owner.team"


def storage_chargeback(
    entries: DataFrame,
    details: DataFrame,
    runs: DataFrame,
    team_property: str = TEAM_PROPERTY,
) -> DataFrame:
    """Return folder, file and byte totals per run and team, using only data from that run and earlier ones.

    A folder that a run did not list is forward-filled from its latest listing and counted in ``carried_bytes``. A file
    under nested table roots is attributed to the innermost root. The team comes from the ``team_property`` of the table
    most recently described at that root, and defaults to an empty string.
    """
    run_ids = [row.run_id for row in runs.select("run_id").distinct().collect()]
    by_root_and_run = entries.groupBy(
        paths.without_trailing_slashes("table_path").alias("root"), "run_id"
    )
    effective_walks = materialize(
        _forward_fill_runs(
            by_root_and_run.agg(F.min("table_path").alias("table_path")), run_ids
        )
    )
    charges = materialize(
        _aggregate_folder_totals(entries, effective_walks)
        .join(
            _forward_fill_runs(_extract_teams(details, team_property), run_ids).drop(
                "run_id"
            ),
            ["root", "as_of"],
            "left",
        )
        .groupBy("as_of", F.coalesce("team", F.lit("")).alias("team"))
        .agg(
            F.count("*").alias("root_count"),
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            total("bytes", F.col("run_id") < F.col("as_of")).alias("carried_bytes"),
        )
        .withColumnRenamed("as_of", "run_id")
    )
    run_totals = charges.groupBy("run_id").agg(F.sum("total_bytes").alias("run_bytes"))
    charges_with_totals = charges.join(F.broadcast(run_totals), "run_id")
    return charges_with_totals.withColumn(
        "byte_share", F.try_divide("total_bytes", "run_bytes")
    ).drop("run_bytes")


def _forward_fill_runs(observations: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Forward-fill each row to every ``as_of`` run for which it is the latest record of its ``root``."""
    next_run = F.lead("run_id").over(Window.partitionBy("root").orderBy("run_id"))
    effective_run_ids = F.filter(
        F.lit(run_ids).cast("array<bigint>"),
        lambda run: (run >= F.col("run_id"))
        & (F.col("until").isNull() | (run < F.col("until"))),
    )
    return (
        observations.withColumn("until", next_run)
        .withColumn("as_of", F.explode(effective_run_ids))
        .drop("until")
    )


def _extract_teams(details: DataFrame, team_property: str) -> DataFrame:
    valid_details = details.filter(
        F.col("error").isNull() & F.col("location").isNotNull()
    )
    first_table = F.min(
        F.struct(*TABLE_KEY, F.col("pairs")[team_property].alias("team"))
    )
    return (
        with_parsed_json(valid_details, "properties", "map<string, string>", "pairs")
        .groupBy(paths.without_trailing_slashes("location").alias("root"), "run_id")
        .agg(first_table["team"].alias("team"))
    )


def _aggregate_folder_totals(
    entries: DataFrame, effective_walks: DataFrame
) -> DataFrame:
    """Return file and byte totals per effective walk. Only files under nested roots are re-evaluated for each run."""
    aggregates = F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    nested = materialize(nested_roots(effective_walks.select("root").distinct()))
    non_nested_totals = effective_walks.join(nested, "root", "left_anti").join(
        walks.distinct_files(entries).groupBy(*WALK_KEY).agg(*aggregates),
        list(WALK_KEY),
    )
    nested_files = join_lookup(
        walks.listed_files(entries),
        effective_walks.join(nested, "root"),
        WALK_KEY,
        "relative_path",
    )
    attributed_files = (
        nested_files.groupBy("as_of", walks.full_path())
        .agg(F.max(F.struct("root", "run_id", "size_bytes")).alias("claim"))
        .select("as_of", "claim.*")
    )
    return (
        attributed_files.groupBy("as_of", "root", "run_id")
        .agg(*aggregates)
        .unionByName(non_nested_totals.drop("table_path"))
    )

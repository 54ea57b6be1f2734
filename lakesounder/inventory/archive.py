"""Compact archives of the largest raw tables: typed log actions, and sketches retained after file listings expire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.inventory.store import Inventory, SavedTable
from lakesounder.operators import sketches
from lakesounder.operators.logs import is_action
from lakesounder.operators.merging import combine_matches
from lakesounder.scaling.frames import run_concurrently
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.log_actions import MALFORMED, parse_actions
from lakesounder.sources.schemas import COMMIT_KEY, WALK_KEY

LOG_ACTIONS = "log_actions"
LOG_QUARANTINE = "log_quarantine"
SCAN_SKETCHES = "walk_sketches"


def load_log_actions(inventory: Inventory, lines_df: DataFrame) -> None:
    """Deduplicate log lines, save valid actions as typed rows and quarantine malformed lines with their raw text.

    Log lines are immutable, so both tables are append-only. A hash of the text identifies which lines of a commit are
    already loaded, so a rerun or an overlapping load appends only the missing lines.
    """
    actions_table = inventory.table(LOG_ACTIONS)
    quarantine_table = inventory.table(LOG_QUARANTINE)
    lines_df = lines_df.withColumn("line_digest", F.xxhash64("line"))
    valid_df = (
        parse_actions(_filter_new_lines(actions_table, lines_df))
        .filter(~is_action(MALFORMED))
        .withColumn("full_path", paths.resolve_log_path("table_root", "path"))
        .drop("line")
    )
    # Reparsing all lines without extracting any fields is cheaper than staging the parsed rows.
    malformed_df = _filter_new_lines(
        quarantine_table,
        parse_actions(lines_df, []).filter(is_action(MALFORMED)).drop("action"),
    )
    run_concurrently(
        inventory.spark,
        lambda: actions_table.append(valid_df),
        lambda: quarantine_table.append(malformed_df),
    )


def _filter_new_lines(table: SavedTable, lines_df: DataFrame) -> DataFrame:
    distinct_df = lines_df.distinct()
    return (
        distinct_df.join(table.read(), [*COMMIT_KEY, "line_digest"], "left_anti")
        if table.exists()
        else distinct_df
    )


def read_saved_actions(inventory: Inventory) -> DataFrame:
    """Return the union of loaded actions and quarantined lines. Log reports can use this instead of reparsing."""
    quarantined_df = (
        inventory.table(LOG_QUARANTINE).read().withColumn("action", F.lit(MALFORMED))
    )
    return (
        inventory.table(LOG_ACTIONS)
        .read()
        .unionByName(quarantined_df, allowMissingColumns=True)
    )


def save_scan_sketches(inventory: Inventory, files_df: DataFrame) -> None:
    """Save one sketch per storage scan. Late or duplicate entries are merged into the scan's existing sketch."""
    inventory.table(SCAN_SKETCHES).merge(
        sketches.walk_sketches(files_df),
        lambda existing_df, incoming_df: combine_matches(
            existing_df,
            materialize(incoming_df),
            WALK_KEY,
            sketches.merge_walk_sketches,
        ),
    )

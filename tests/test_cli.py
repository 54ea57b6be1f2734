import pytest

from lakesounder.cli import main
from lakesounder.inventory import saves
from lakesounder.queries import all_queries
from lakesounder.sources.lake import Lake


@pytest.fixture
def in_inventory(inventory):
    return ["--inventory", inventory.folder, "--inventory-database", inventory.database]


def test_lists_all_reports_with_descriptions(capsys):
    main(["reports"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_report_writes_all_rows(spark, small_lake, tmp_path):
    main(
        ["report", small_lake.folder, "table_stats", "--output", str(tmp_path / "out")]
    )
    expected_df = all_queries()["table_stats"](spark, small_lake.folder)
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected_df.count() > 20


def test_profile_is_saved_printed_in_order_and_dropped(
    small_lake, inventory, in_inventory, capsys
):
    main(["profile-database", small_lake.folder, *in_inventory, "--rows", "3"])
    positions = [
        line.split("|")[-2].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert positions == ["sort_position", "1", "2", "3"]
    assert inventory.table(saves.TABLE_STATS).exists()

    main(["drop", saves.TABLE_STATS, *in_inventory])
    assert not inventory.table(saves.TABLE_STATS).exists()


def test_follow_streams_directly_from_raw_table(
    spark, small_lake, tmp_path, inventory, in_inventory
):
    lake = Lake(spark, str(tmp_path / "raw"))
    small_lake.details.repartition(2).write.parquet(lake.path_of("table_details"))
    main(
        ["follow", lake.folder, "table_stats", "--files-per-batch", "1", *in_inventory]
    )
    assert inventory.table(saves.TABLE_STATS).last_step("table_stats") == 1

import json
import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.units import GB, MB
from lakesounder.sources.log_actions import parse_actions
from tests.lakes import add, make_df, operation


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            paths.without_trailing_slashes,
            {"s3://a/b//": "s3://a/b", "s3://a": "s3://a", "/": "", None: None},
        ),
        (paths.first_segment, {"a=1/b/c": "a=1", "file": "file", "odd/": "odd"}),
        (paths.through_last_slash, {"é/😀/c": "é/😀/", "file": "", "odd/": "odd/"}),
        (paths.parent_folder, {"a/b/c": "a/b/", "file": "", "a/odd/": "a/"}),
        (
            paths.entry_name,
            {"a/b/c": "c", "file": "file", "a/odd/": "odd/", "odd/": "odd/"},
        ),
        (paths.folder_prefixes, {"a/b/c": ["a/", "a/b/"], "a/": ["a/"], "file": []}),
        (paths.roots_above, {"s3://a/b": ["s3:", "s3://a"]}),
        (
            paths.is_hidden,
            {"_log/a": True, "a/.b": True, "a_b/c.d": False, "k=_x/f": False},
        ),
        (
            paths.counts_as_partition,
            {
                "_SUCCESS": True,
                "a.PARQUET": True,
                "fmt=parquet": False,
                "_delta_log": False,
            },
        ),
        (paths.in_partition_folder, {"fmt=parquet/a": True, "k=/a": True}),
        (paths.in_partition_folder, {"k=1": False, "=v/a": False, "a/k=1/b": False}),
        (
            paths.partition_value,
            {
                "k=a%2Fb+c": "a/b+c",
                "k=%2541": "%41",
                "k=50%": "50%",
                "k=%zz%e9": "%zzé",
                "é=a=b": "a=b",
                "k=": "",
                "k=__HIVE_DEFAULT_PARTITION__": None,
            },
        ),
        (
            lambda path: paths.resolve_log_path(F.lit("s3://t%20"), path),
            {
                "a+b%20%C3%A9%2520": "s3://t%20/a+b é%20",
                "s3://other/f%2B": "s3://other/f+",
                "50%": "s3://t%20/50%",
            },
        ),
        (lambda path: paths.relative_to(path, F.lit("/é//")), {"/é/x/é/y": "x/é/y"}),
    ],
)
def test_paths(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            units.gigabytes,
            {
                64 * MB: 0.063,
                64 * MB - 1: 0.062,
                3 * GB // 2: 1.5,
                2**63 - 1: 2.0**33,
                None: None,
            },
        ),
        (units.millions, {4_999: 0.0, 5_000: 0.01, 145_000: 0.15}),
        (
            lambda file_count: units.average_file_mb(F.lit(29 * MB), file_count),
            {200: 0.15, 0: None, None: None},
        ),
        (units.power_of_two_floor, {0: 0, 1: 1, 7: 4, 8: 8, 2**62 - 1: 2**61}),
    ],
)
def test_units(spark, expression, cases):
    assert evaluate(spark, expression, cases, "bigint") == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**62), st.integers(1, 2**62)), min_size=1, max_size=50
    )
)
def test_rounding_matches_exact_arithmetic(spark, pairs):
    rounded_df = make_df(spark, pairs, "size bigint, files bigint").select(
        units.average_file_mb("size", "files", places=3)
    )
    expected = [
        math.floor(Fraction(size * 1000, file_count * MB) + Fraction(1, 2)) / 1000
        for size, file_count in pairs
    ]
    assert [row[0] for row in rounded_df.collect()] == expected


def test_utc_date_ignores_session_time_zone(strained_spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    assert evaluate(strained_spark, units.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]


def test_line_is_malformed_iff_not_a_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Fuzz the parser by truncating and corrupting synthetic log lines.
    actions = (add("a", 12, stats='{"n":[1]}'), operation("WRITE"), {"txn": {"v": [1]}})
    valid_lines = [json.dumps(action) for action in actions]
    suffixes = (" ", "x", "}", ",", "]", ",null", ",null]", ",{}]", "]}", ',"k":1')
    lines = [line[:end] for line in valid_lines for end in range(len(line) + 1)]
    lines += [line + suffix for line in valid_lines for suffix in (*suffixes, line)]
    rng = random.Random(0)
    for line in valid_lines * 1000:
        index = rng.randrange(len(line))
        lines.append(
            line[:index]
            + rng.choice(["", *"{}[]\",:'\\ 0x"])
            + line[index + rng.randrange(3) :]
        )

    for columns in (None, []):
        raw_df = make_df(spark, [(line,) for line in lines], "line string")
        parsed_df = (
            parse_actions(raw_df) if columns is None else parse_actions(raw_df, columns)
        )
        assert [
            row.line
            for row in parsed_df.collect()
            if (row.action == "malformed") == is_json_object(row.line)
        ] == []


def test_action_type_is_derived_from_json_key(spark):
    cases = {
        '{"commitInfo": null}': "commitInfo",
        '{"add": {"size": "x"}}': "add",
        '{"Add": {}}': "other",
        "{}": "other",
    }
    parsed_df = parse_actions(
        make_df(spark, [(line,) for line in cases], "line string")
    )
    assert {row.line: row.action for row in parsed_df.collect()} == cases

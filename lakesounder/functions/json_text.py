"""Strict parsing of JSON objects in string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Add ``json_col`` parsed as a struct or map of the given schema; null unless it is one complete JSON object.

    ``from_json`` alone is too permissive. It ignores content after the first value, so the input is wrapped in an
    envelope whose trailing sentinel field confirms that it was fully parsed. It also treats syntax errors like type
    mismatches, so the few records that it flags as corrupt are rechecked with a schemaless parser.
    """
    envelope = F.concat(F.lit('{"values":['), json_col, F.lit('],"finished":true}'))
    parsed = F.from_json(
        envelope,
        f"values array<{schema} >, finished boolean, flawed string",
        _JSON_OPTIONS,
    )
    values, finished, corrupt_record = (
        F.col(output_col)[field] for field in ("values", "finished", "flawed")
    )
    is_complete = (
        finished
        & (F.array_size(values) == 1)
        & (corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull())
    )
    value = F.when(is_complete, F.get(values, 0))
    # explode blocks predicate pushdown, so the JSON is parsed only once regardless of how the result is used.
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.explode(F.array(value))
    )

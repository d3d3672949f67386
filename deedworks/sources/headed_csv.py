"""Read CSV files with a header row, matching columns to an explicit schema by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from deedworks.errors import InputError

# Maps schema column names to the alternative headers used in source files.
HEADER_ALIASES = {"month_text": "date"}


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the columns in ``schema`` by name, ignoring column order and extra columns.

    Header matching is case-insensitive and treats spaces as underscores. Missing columns, type
    mismatches and inconsistent headers across files raise errors. Empty fields become null.
    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    headers = spark.read.csv(str(path), **options).columns
    header_lookup = {
        header.strip().lower().replace(" ", "_"): header for header in headers
    }
    column_mapping = {
        field.name: header_lookup.get(field.name)
        or header_lookup.get(HEADER_ALIASES.get(field.name))
        for field in schema
    }
    missing_columns = [
        name for name, header in column_mapping.items() if header is None
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")

    # Spark applies a CSV schema by position, so the schema must list every column in file order.
    types = {column_mapping[field.name]: field.dataType for field in schema}
    read_schema = StructType(
        [StructField(h, types.get(h, StringType())) for h in headers]
    )
    df = spark.read.csv(
        str(path), read_schema, enforceSchema=False, mode="FAILFAST", **options
    )
    return df.select(
        *(df[f"`{header}`"].alias(name) for name, header in column_mapping.items())
    )

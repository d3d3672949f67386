"""Ingest headerless sales CSV files with strict validation, quarantining invalid lines.

Spark's CSV reader tolerates unescaped quotes and pads short lines, which would silently load
malformed records. Files are therefore read as text and validated before being parsed with an
explicit schema. Batch and streaming reads share the same expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    from_csv,
    from_json,
    lit,
    map_filter,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from deedworks.sources.schemas import SALES_COLUMNS
from deedworks.sources.tables import FULL, StoredTable

log = logging.getLogger(__name__)

LOADED_LINES = "loaded_lines"
_LOADED_DDL = ", ".join(
    [
        "transaction_id string, price bigint, date_of_transfer date",
        *(f"{name} string" for name in SALES_COLUMNS[3:]),
        "broken struct<file_name: string, line_text: string, reason: string>, is_valid boolean",
    ]
)

# Matches a quoted field (inner quotes doubled) or an unquoted field. Possessive quantifiers
# prevent backtracking, so a line of any length is validated in a single pass.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_PRICE_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"

_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALES_COLUMNS) - 1}}}\z"
)
_EMPTY_ID_PATTERN = r'\A(?:"")?,'
_VALID_PRICE_PATTERN = rf'\A{_FIELD_PATTERN},("?){_PRICE_PATTERN}\1,'
_VALID_TIMESTAMP_PATTERN = (
    rf'\A{_FIELD_PATTERN},{_FIELD_PATTERN},("?)({_DATE_PATTERN}) {_TIME_PATTERN}\1,'
)

_RAW_SALES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SALES_COLUMNS]
)


def to_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    return text_df.select("_metadata.file_name", col("value").alias("line_text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines at ``path``, each with its source file name."""
    return to_lines(spark.read.text(str(path)))


def rejection_reason(line: Column) -> Column:
    """Return the first validation rule that a line fails, or null if the line is valid."""
    transfer_date = regexp_extract(line, _VALID_TIMESTAMP_PATTERN, 2).try_cast("date")
    return (
        when(line.isNull() | ~line.rlike(_RECORD_PATTERN), "field_count")
        .when(line.rlike(_EMPTY_ID_PATTERN), "missing_id")
        .when(~line.rlike(_VALID_PRICE_PATTERN), "bad_price")
        .when(transfer_date.isNull(), "bad_date")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, each with its rejection ``reason``."""
    lines_with_reason = lines.withColumn("reason", rejection_reason(col("line_text")))
    return lines_with_reason.filter(col("reason").isNotNull())


def _parse_fields(line: Column) -> Column:
    """Parse a valid line into a struct, using a regex fallback for characters ``from_csv`` mishandles.

    This must not fail on invalid lines: predicate pushdown may evaluate it before validation.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    values = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )
    entries = arrays_zip(
        lit(list(SALES_COLUMNS)), F.slice(values, 1, len(SALES_COLUMNS))
    )
    field_map = map_filter(map_from_entries(entries), lambda _, value: value != "")
    regex_parsed = from_json(to_json(field_map), _RAW_SALES_SCHEMA)
    csv_parsed = from_csv(line, _RAW_SALES_SCHEMA.simpleString(), {"escape": '"'})
    return when(line.contains("\0") | line.contains("\uffff"), regex_parsed).otherwise(
        csv_parsed
    )


def _cast_sales_columns(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "price": col("price").try_cast("bigint"),
            "date_of_transfer": substring("date_of_transfer", 1, 10).try_cast("date"),
        }
    )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed sales. Empty fields become null; other strings are unchanged."""
    valid_lines = lines.filter(rejection_reason(col("line_text")).isNull())
    return _cast_sales_columns(
        valid_lines.select(_parse_fields(col("line_text")).alias("sale")).select(
            "sale.*"
        )
    )


def load_deliveries(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Validate each line once, write valid sales and rejected lines, and return the valid sales.

    Both are written to one table, partitioned by ``is_valid``, so they are replaced together.
    """
    line = col("line_text")
    is_valid = col("reason").isNull()
    lines_with_reason = read_lines(spark, path).withColumn(
        "reason", rejection_reason(line)
    )
    parsed_df = lines_with_reason.select(
        when(is_valid, _parse_fields(line)).alias("sale"),
        when(~is_valid, struct(*lines_with_reason.columns)).alias("broken"),
        is_valid.alias("is_valid"),
    )
    typed_df = _cast_sales_columns(parsed_df.select("sale.*", "broken", "is_valid"))
    stored_df = StoredTable(spark, f"{output_dir}/{LOADED_LINES}").write(
        typed_df, FULL, ["is_valid"]
    )
    if rejected_count := stored_df.filter(~col("is_valid")).count():
        log.warning("%d broken lines of %s were set aside", rejected_count, path)
    return stored_df.filter("is_valid").select(*SALES_COLUMNS)


def read_loaded_sales(spark: SparkSession, version_path: str) -> DataFrame:
    """Read the valid sales from a table version written by ``load_deliveries``."""
    lines = spark.read.schema(_LOADED_DDL).parquet(version_path)
    return lines.filter("is_valid").select(*SALES_COLUMNS)


def quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined by ``load_deliveries``, with file names and rejection reasons."""
    lines = StoredTable(spark, f"{output_dir}/{LOADED_LINES}").read(_LOADED_DDL)
    return lines.filter(~col("is_valid")).select("broken.*")

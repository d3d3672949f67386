"""Builders for small test DataFrames. All sales and certificates are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.sources import schemas
from deedworks.sources.scratch import literal_table

SALE_DEFAULTS = {
    "price": 100,
    "date_of_transfer": date(2021, 3, 9),
    "postcode": "AB1 2CD",
    "property_type": "T",
    "old_new": "N",
    "duration": "F",
    "paon": "1",
    "street": "HIGH STREET",
    "town_city": "TOWN",
    "ppd_category_type": "A",
    "record_status_monthly_file_only": "A",
}
CERTIFICATE_DEFAULTS = {
    "postcode": "AB1 2CD",
    "address1": "1 High Street",
    "inspection_date": date(2020, 1, 1),
}


def _table(spark: SparkSession, schema, records) -> DataFrame:
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    values = ([record.get(name) for name in schema.names] for record in records)
    return literal_table(spark, values, ddl.replace("timestamp_ntz", "date"))


def sales(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one sale per dict of overrides to the defaults, with IDs T0, T1 and so on."""
    records = (
        {"transaction_id": f"T{i}", **SALE_DEFAULTS, **r}
        for i, r in enumerate(overrides)
    )
    return _table(spark, schemas.SALES, records)


def make_change(transaction_id: str, status: str, month: int, **overrides) -> dict:
    return {
        **SALE_DEFAULTS,
        "transaction_id": transaction_id,
        "record_status_monthly_file_only": status,
        "release_date": date(2025, month, 28),
        **overrides,
    }


def changes(spark: SparkSession, *records: dict) -> DataFrame:
    return _table(spark, schemas.CHANGES, records)


def certificates(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one certificate per dict of overrides to the defaults, with IDs 0, 1 and so on."""
    records = (
        {"certificate_id": i, **CERTIFICATE_DEFAULTS, **r}
        for i, r in enumerate(overrides)
    )
    return _table(spark, schemas.CERTIFICATES, records)


def single_column_df(spark: SparkSession, values, ddl: str) -> DataFrame:
    """Build a single-column DataFrame from the given values."""
    return literal_table(spark, zip(values), ddl)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )

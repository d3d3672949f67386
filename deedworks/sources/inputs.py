"""Locate and read inputs stored as ``NAME.parquet``, a versioned table ``NAME`` or ``NAME.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from deedworks.errors import InputError
from deedworks.sources import deliveries, files, lookups
from deedworks.sources.headed_csv import read_csv_by_header
from deedworks.sources.schemas import DISTRICT_CODES, INPUTS
from deedworks.sources.scratch import create_scratch_dir
from deedworks.sources.tables import StoredTable

# A single input directory, or several that are searched in order.
Folders = str | tuple[str, ...]


def truncate_transfer_date(sales: DataFrame) -> DataFrame:
    """Cast ``date_of_transfer`` to a date, as all downstream analyses expect."""
    return sales.withColumn("date_of_transfer", col("date_of_transfer").cast("date"))


def _is_loaded_lines_path(path: str) -> bool:
    return path.split("/")[-2] == deliveries.LOADED_LINES


class Inputs:
    """Lazy readers for the input tables, with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: Folders):
        self.spark = spark
        folders = data_dir if isinstance(data_dir, tuple) else (data_dir,)
        self.folders = tuple(str(folder).rstrip("/") for folder in folders)

    def path(self, name: str) -> str:
        """Resolve an input's path, trying Parquet, a versioned table, then CSV in each directory."""
        table_names = (
            (name, deliveries.LOADED_LINES) if name == "price_paid" else (name,)
        )
        for folder in self.folders:
            base_path = f"{folder}/{name}"
            if files.exists(self.spark, f"{base_path}.parquet"):
                return f"{base_path}.parquet"
            for table_name in table_names:
                if version := StoredTable(
                    self.spark, f"{folder}/{table_name}"
                ).latest():
                    return version.path
            if files.exists(self.spark, f"{base_path}.csv"):
                return f"{base_path}.csv"
        raise InputError(
            f"Neither {name}.parquet nor {name}.csv is in {', '.join(self.folders)}"
        )

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read an input table with its source column names.

        Only the sales CSV is headerless. It is loaded eagerly, and its rejected lines are counted.
        """
        path = self.path(name)
        schema = schema or INPUTS[name]
        if _is_loaded_lines_path(path):
            return deliveries.read_loaded_sales(self.spark, path)
        if not path.endswith(".csv"):
            return self.spark.read.schema(schema).parquet(path)
        if name == "price_paid":
            return deliveries.load_deliveries(
                self.spark, path, create_scratch_dir(self.spark)
            )
        return read_csv_by_header(self.spark, path, schema)

    def require(self, *names: str) -> None:
        """Raise ``InputError`` unless each input exists and has all required columns.

        Parquet reads would otherwise silently fill missing columns with nulls.
        """
        for name in names:
            path = self.path(name)
            if path.endswith("/price_paid.csv") or _is_loaded_lines_path(path):
                continue
            df = (
                self.table(name)
                if path.endswith(".csv")
                else self.spark.read.parquet(path)
            )
            missing_columns = set(INPUTS[name].names) - {
                column.lower() for column in df.columns
            }
            if missing_columns:
                raise InputError(
                    f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
                )

    def sales(self) -> DataFrame:
        return truncate_transfer_date(self.table("price_paid"))

    def changes(self) -> DataFrame:
        return truncate_transfer_date(self.table("price_paid_changes"))

    def certificates(self) -> DataFrame:
        return self.table("energy_certificates")

    def postcodes(self) -> DataFrame:
        return lookups.postcodes(self.table("postcode_directory"))

    def district_codes(self) -> DataFrame:
        return self.table("postcode_directory", DISTRICT_CODES).toDF(
            "postcode", "district_code"
        )

    def regions(self) -> DataFrame:
        return lookups.regions(self.table("region_names"))

    def rate_changes(self) -> DataFrame:
        return lookups.rate_changes(self.table("policy_rates"))

    def inflation(self) -> DataFrame:
        return lookups.monthly_inflation(self.table("inflation_rates"))

    def tiles(self, national_grid: bool = False) -> DataFrame:
        """Return tiles from ``grid_squares``, or generate them if ``national_grid`` is true."""
        squares = (
            lookups.national_grid(self.spark)
            if national_grid
            else self.table("grid_squares")
        )
        return lookups.tiles(squares)

    def events(self) -> DataFrame:
        return self.table("calendar_events")

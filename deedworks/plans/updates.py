"""Reports on monthly incremental updates to the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedworks.analysis import register
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import create_scratch_dir


def apply_monthly_changes(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply pending monthly releases to the stored register and return the updated sales."""
    inputs = Inputs(spark, data_dir)
    store = register.RegisterStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/register"
    )
    store.start(inputs.sales())
    store.catch_up(inputs.changes())
    return store.sales()


def weekly_revisions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return revisions to weekly totals caused by late registrations, corrections and deletions."""
    inputs = Inputs(spark, data_dir)
    return register.weekly_revisions(inputs.sales(), inputs.changes())

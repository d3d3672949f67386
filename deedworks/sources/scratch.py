"""Scratch tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has
accurate size statistics, so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedworks.sources import files

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).absolute().as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is removed when the application exits."""
    return files.create_session_folder(spark, get_checkpoint_dir(spark))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    scratch_dir, remove_dir = files.create_session_folder(
        spark, get_checkpoint_dir(spark)
    )
    if cleanup := _cleanup.get():
        cleanup.callback(remove_dir)
    df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def releasing_working_tables() -> Iterator[None]:
    """Delete the tables materialized in a block when it ends, instead of at application exit.

    Use for jobs whose results are written or collected inside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def is_large(df: DataFrame) -> bool:
    """Return whether the DataFrame's largest input exceeds the broadcast threshold."""
    return files.largest_input_bytes(df) > files.broadcast_limit_bytes(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read repeatedly, unless recomputing it is cheaper."""
    return materialize(df) if is_large(df) else df


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it triggers no Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

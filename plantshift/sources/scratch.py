"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so they outlive executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from plantshift.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = str(
            Location(spark, tempfile.gettempdir()).new_temporary_folder("plantshift")
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return get_checkpoint_folder(spark).new_temporary_folder("plantshift")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Useful for aggregates reused by several downstream steps."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning and accurate size estimates for joins."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``stage`` function whose tables are deleted on exit. Nothing evaluated afterwards may depend on them."""
    with get_checkpoint_folder(spark).temporary_folder("plantshift") as temp_dir:
        yield lambda rows: _materialize(rows, temp_dir)


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Like ``interim_tables``, but for iterative state: each table is deleted once the next one is written."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(interim_tables(spark))(rows)

        yield materialize_next


def _materialize(rows: DataFrame, base_dir: Location) -> DataFrame:
    path = str(base_dir / f"rows-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from plantshift.sources.files import Location
from plantshift.sources.tables import (
    SCHEMAS,
    to_ddl,
    get_declared_types,
    find_table,
    read_table,
)

# Process a backlog in at least this many micro-batches so that progress is checkpointed along the way.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, data_dir: str, table: str, landing_dir: Location
) -> DataFrame:
    """Read an input table as a stream, using its declared schema plus any extra columns it currently has.

    A directory is streamed in place, picking up new files as they are added. Spark cannot stream a single file, so
    it is first copied to ``landing_dir`` in chunks. If that file is later replaced, all its rows are ingested again.
    """
    source = find_table(spark, data_dir, table)
    df = read_table(spark, data_dir, table)
    stream_path = source
    if not source.is_folder():
        chunks_dir = landing_dir / source.fingerprint()
        stream_path = landing_dir / "*"
        if not chunks_dir.is_complete():
            rows_per_file = math.ceil(df.count() / MIN_BATCHES)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                str(chunks_dir), mode="overwrite"
            )
        df = spark.read.schema(df.schema).parquet(str(chunks_dir))
    files_per_batch = min(
        max(1, len(df.inputFiles()) // MIN_BATCHES), MAX_FILES_PER_BATCH
    )
    schema = to_ddl(SCHEMAS[table] | dict(df.dtypes) | get_declared_types(table))
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(stream_path))

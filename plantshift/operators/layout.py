"""Deterministic partitioning of training data for MLlib's iterative algorithms."""

import math
from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from plantshift.sources.scratch import checkpoint

SMALL_TASKS = 256
MAX_ROWS_PER_TASK = 2_000_000


def repartition_deterministically(
    df: DataFrame,
    assembler: VectorAssembler,
    rows_per_task: int,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Repartition and sort rows by value, replace the assembler's input columns with its vector, and checkpoint.

    MLlib's random sampling depends on row position, so this makes a seeded fit reproducible on any cluster, even when
    a lost partition is recomputed. A fit runs hundreds of short jobs, so there is one task per ``rows_per_task`` rows
    up to ``SMALL_TASKS``, and more are added only to keep each task within memory.

    ``df`` is counted first, so it should be materialised. ``prepare`` runs after repartitioning, so rows that it
    makes identical do not cause skew. Each partition is then sorted by the prepared columns, left to right.
    """
    row_count = df.count()
    if not row_count:
        raise ValueError("There are no labelled rows to fit a model on.")
    num_partitions = max(
        min(math.ceil(row_count / rows_per_task), SMALL_TASKS),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    prepared_df = prepare(df.repartition(num_partitions, *df.columns))
    sorted_df = prepared_df.sortWithinPartitions(*prepared_df.columns)
    return checkpoint(assembler.transform(sorted_df).drop(*assembler.getInputCols()))

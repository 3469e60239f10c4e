"""Random forests and gradient-boosted trees for large datasets, grown level-wise from histograms aggregated by Spark.

MLlib keeps several objects per row and scans every row for every level of every tree. Here duplicate rows are merged
and packed into blocks, rows that share the most predictive (leading) features traverse a tree together as a run, and
histograms are recomputed only for the smaller child of each split. The training set is not downsampled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby
from threading import Event
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plantshift.operators.features import LABEL
from plantshift.operators.joins import join_dimension
from plantshift.operators.sizing import repartition_by_size
from plantshift.operators.tree_blocks import (
    MOST_COPIES,
    BlockLayout,
    add_sparse_cells,
    to_sparse_cells,
    compute_forest_histograms,
    pack_block,
    compute_poisson_quantiles,
    compute_run_histograms,
    freeze_worker_gc,
    unpack_block,
)
from plantshift.operators.tree_nodes import (
    NODE_DTYPE,
    grow_tree_level,
    compute_feature_gains,
    concat_trees,
    get_smaller_siblings,
    make_root_box,
)
from plantshift.operators.tree_residuals import (
    as_residuals,
    box_to_selection,
    tree_to_residual_update,
    box_histograms,
    join_blocks,
    merge_residual_updates,
    take_steps,
)
from plantshift.operators.tree_rounds import boost
from plantshift.operators.tree_scores import (
    sum_leaf_values,
    coalesce_batches,
    coalesce_grouped_batches,
    build_lookup_tables,
)
from plantshift.sources.files import Location
from plantshift.sources.scratch import interim_tables, successive_tables
from plantshift.sources.tables import create_small_table

ROWS_PER_BLOCK = 200_000
ROUNDS_PER_CHECKPOINT = 40
# Between refreshes, jobs subtract the latest trees from the cached residuals on the fly, which is cheaper than recaching.
ROUNDS_PER_CACHE = 10
# Leading features are added while the run count and the total cells of the per-run histograms stay within these limits.
MOST_RUNS = 4096
MOST_CELLS = 1 << 20

_BLOCK_COLUMNS = "runs binary, bounds binary, boxes binary, words binary"


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees over features binned by ``edges``. A prediction is the weighted sum of leaf values divided by ``divisor``.

    Rows with the same ``leading`` features are scored together. The choice of those does not affect predictions.
    """

    edges: list[list[float]]
    trees: list[np.ndarray]
    weights: list[float]
    divisor: int = 1
    leading: Sequence[int] = ()

    def predict(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        tables_bc = self._tables
        to_bins = _make_binner(self.edges)

        @F.arrow_udf("double")
        def score_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in coalesce_batches(batch.flatten() for batch in batches):
                yield pa.array(sum_leaf_values(tables_bc.value, to_bins(values)))

        return rows.withColumn(
            "prediction", score_rows(_as_doubles(input_cols)) / self.divisor
        )

    def predict_options(
        self, input_cols: Sequence[str], option_cols: Mapping[str, str]
    ) -> Column:
        """Return an array column with one prediction for each of a row's options.

        ``option_cols`` maps the inputs that vary by option to equal-length array columns. The rest come from the row.
        """
        shared_cols = [name for name in input_cols if name not in option_cols]
        index_groups = [
            [input_cols.index(name) for name in names]
            for names in (shared_cols, option_cols)
        ]
        bin_shared, bin_options = (
            _make_binner(self.edges, indices) for indices in index_groups
        )
        tables_bc = self._tables
        divisor = self.divisor
        feature_order = np.argsort(np.concatenate(index_groups))

        @F.arrow_udf("array<double>")
        def score_options(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            def expand_options(
                shared: pa.Array, arrays: Sequence[pa.Array]
            ) -> tuple[np.ndarray, np.ndarray]:
                lengths = arrays[0].value_lengths().to_numpy()
                option_bins = bin_options([array.flatten() for array in arrays])
                return (
                    lengths,
                    np.vstack(
                        [
                            bin_shared(shared.flatten()).repeat(lengths, axis=1),
                            option_bins,
                        ]
                    )[feature_order],
                )

            for lengths, bins in coalesce_grouped_batches(
                expand_options(shared, arrays.flatten()) for shared, arrays in batches
            ):
                offsets = np.append(0, lengths.cumsum()).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, sum_leaf_values(tables_bc.value, bins) / divisor
                )

        return score_options(_as_doubles(shared_cols), F.struct(*option_cols.values()))

    def blend(
        self,
        input_cols: Sequence[str],
        baseline: Sequence[float],
        coalitions: Sequence[int],
        weight_matrix: np.ndarray,
    ) -> Column:
        """Return an array column of weighted sums of a row's predictions over ``coalitions``.

        A coalition is a bitmask of the inputs that keep the row's value; the rest use ``baseline``.
        ``weight_matrix`` has one row of weights per coalition.
        """
        tables_bc = self._tables
        to_bins = _make_binner(self.edges)
        divisor = self.divisor
        baseline_bins = to_bins([[value] for value in baseline])

        @F.arrow_udf("array<double>")
        def score_coalitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in coalesce_batches(batch.flatten() for batch in batches):
                bins = to_bins(values)
                sums = np.zeros((values.shape[1], weight_matrix.shape[1]))
                for mask, weights in zip(coalitions, weight_matrix, strict=True):
                    in_coalition = mask >> np.arange(len(bins))[:, None] & 1
                    sums += np.outer(
                        sum_leaf_values(
                            tables_bc.value, np.where(in_coalition, bins, baseline_bins)
                        )
                        / divisor,
                        weights,
                    )
                yield pa.ListArray.from_arrays(
                    np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1],
                    sums.ravel(),
                )

        return score_coalitions(_as_doubles(input_cols))

    def importances(self) -> list[float]:
        """Return each feature's share of the total squared error reduction, or all zeros if there are no splits."""
        gains = sum(compute_feature_gains(tree, len(self.edges)) for tree in self.trees)
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, location: Location) -> None:
        table = pa.table(
            {
                name: [tree[name].copy() for tree in self.trees]
                for name in NODE_DTYPE.names
            }
        )
        indexed_table = table.append_column("tree", pa.array(range(len(self.trees))))
        location.spark.createDataFrame(indexed_table).write.parquet(
            str(location / "trees"), "overwrite"
        )
        cuts = [edges[1:-1] for edges in self.edges]
        metadata = {
            "cuts": cuts,
            "weights": self.weights,
            "divisor": self.divisor,
            "leading": list(self.leading),
        }
        (location / "ensemble.json").write_json(metadata)

    @classmethod
    def load(cls, location: Location) -> "Ensemble":
        metadata = (location / "ensemble.json").read_json()
        table = (
            location.spark.read.parquet(str(location / "trees"))
            .toArrow()
            .sort_by("tree")
        )
        trees = [np.zeros(len(nodes), NODE_DTYPE) for nodes in table["left"]]
        for name in NODE_DTYPE.names:
            for tree, field in zip(trees, table[name]):
                tree[name] = field.values.to_numpy()
        edges = [[-math.inf, *cuts, math.inf] for cuts in metadata["cuts"]]
        return cls(
            edges,
            trees,
            metadata["weights"],
            metadata["divisor"],
            metadata.get("leading", ()),
        )

    @cached_property
    def _tables(self) -> Broadcast:
        sc = SparkSession.active().sparkContext
        return sc.broadcast(
            build_lookup_tables(
                self.trees, self.weights, _bin_offsets(self.edges), self.leading
            )
        )


class PackedRows(NamedTuple):
    """Checkpointed ``blocks`` of training rows, with their bin ``edges`` and the bounding box of each run.

    Set ``side_by_side`` before training both models concurrently. Each is then limited to half of the cores until
    boosting finishes, so that the hundreds of short boosting jobs are not blocked by the forest's long tasks.
    """

    edges: list[list[float]]
    layout: BlockLayout
    run_boxes: np.ndarray
    blocks: DataFrame
    side_by_side: Event

    @property
    def cores(self) -> int:
        """The current limit on concurrent tasks for one model fit."""
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(cores // 2, 1) if self.side_by_side.is_set() else cores


def pack_rows(binned_df: DataFrame, edges: dict[str, list[float]]) -> PackedRows:
    """Merge duplicates into weighted rows and pack them into blocks that either model can train on.

    ``binned_df`` must have ``LABEL`` and a bin index column for each feature in ``edges``.
    """
    counts_df = (
        repartition_by_size(binned_df, *edges)
        .groupBy(*edges, LABEL)
        .agg(F.count("*").alias("copies"))
    )
    chunks_df = counts_df.withColumn(
        "rest", F.explode(F.sequence("copies", F.lit(1), F.lit(-MOST_COPIES)))
    )
    with interim_tables(binned_df.sparkSession) as materialize:
        weighted_df = materialize(chunks_df.drop("copies")).withColumn(
            "weight", F.least("rest", F.lit(MOST_COPIES))
        )
        layout, run_boxes, blocks_df = _pack(weighted_df, edges)
        return PackedRows(
            list(edges.values()), layout, run_boxes, blocks_df.checkpoint(), Event()
        )


def fit_random_forest(
    rows: PackedRows, count: int, max_depth: int, seed: int
) -> Ensemble:
    """Fit a random forest of ``count`` trees.

    Each job grows all trees by one level: per-block histograms are shuffled by tree, summed and used to split nodes.
    Rows are sampled with a Poisson bootstrap. Poisson draws are additive, so duplicate rows share a single draw.
    """
    edges = rows.edges
    layout = rows.layout
    blocks_df = rows.blocks
    spark = blocks_df.sparkSession
    bin_offsets = layout.starts
    n_bins = bin_offsets[-1]
    quantiles = compute_poisson_quantiles()
    hash_multipliers = np.random.PCG64(seed).random_raw(count) | np.uint64(1)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        freeze_worker_gc()
        return (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )

    def add_run_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            histograms = compute_run_histograms(
                layout, unpack_block(block), hash_multipliers, quantiles
            )
            yield pa.RecordBatch.from_pylist([block | {"tables": histograms}])

    def compute_level_histograms(
        routing_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            if histograms := list(
                compute_forest_histograms(
                    layout, block | unpack_block(block), *routing_bc.value
                )
            ):
                yield pa.record_batch(
                    list(map(pa.array, zip(*histograms))), ["tree", "cells", "sums"]
                )

    def split_level(
        trees_bc: Broadcast, depth: int, partials: Iterator[Row]
    ) -> Iterator[tuple]:
        freeze_worker_gc()
        for tree_id, tree_partials in groupby(partials, lambda row: row.tree):
            tree = trees_bc.value[tree_id]
            histograms = np.zeros(
                (2, len(get_smaller_siblings(tree, depth)), n_bins), complex
            )
            for row in tree_partials:
                add_sparse_cells(histograms[int(row.of_parents)], row.cells, row.sums)
            tree, parent_histograms = grow_tree_level(
                tree, depth, *histograms, bin_offsets
            )
            parent_histograms = (
                parent_histograms if depth + 1 < max_depth else parent_histograms[:0]
            )
            yield tree_id, *to_sparse_cells(
                parent_histograms, np.arange(len(parent_histograms))
            ), True, tree.tobytes()

    blocks_df = (
        blocks_df.drop("block")
        .mapInArrow(add_run_histograms, f"{_BLOCK_COLUMNS}, tables array<binary>")
        .checkpoint()
    )
    trees, level_df = [np.zeros(1, NODE_DTYPE)] * count, None
    with successive_tables(spark) as materialize:
        for depth in range(max_depth):
            trees_bc = spark.sparkContext.broadcast(trees)
            routing_bc = spark.sparkContext.broadcast(
                (
                    concat_trees(trees),
                    _compute_node_slots(trees, depth),
                    hash_multipliers,
                    quantiles,
                )
            )
            partials_df = blocks_df.mapInArrow(
                partial(compute_level_histograms, routing_bc),
                "tree long, cells binary, sums binary",
            )
            # Coalescing after mapInArrow keeps each block in its own Arrow batch, which bounds task memory.
            partials_df = partials_df.coalesce(rows.cores).withColumn(
                "of_parents", F.lit(False)
            )
            partials_df = (
                partials_df.union(level_df.drop("nodes")) if depth else partials_df
            )
            n_partitions = min(count, rows.cores)
            by_tree_df = partials_df.repartitionById(
                n_partitions, F.col("tree").cast("int")
            ).sortWithinPartitions("tree")
            level_rdd = by_tree_df.rdd.mapPartitions(
                partial(split_level, trees_bc, depth)
            )
            level_df = materialize(
                level_rdd.toDF(
                    "tree long, cells binary, sums binary, of_parents boolean, nodes binary"
                )
            )
            trees = [
                np.frombuffer(nodes, NODE_DTYPE)
                for _, nodes in sorted(level_df.select("tree", "nodes").collect())
            ]
            trees_bc.destroy()
            routing_bc.destroy()
    return Ensemble(edges, trees, [1.0] * count, count, layout.leading)


def fit_boosted_trees(
    rows: PackedRows, count: int, max_depth: int, rate: float
) -> Ensemble:
    """Fit ``count`` gradient-boosted trees. The first has weight 1 and the rest use the learning ``rate``.

    Per-run histograms come from short jobs over the cached residuals, with at most one task per core. After the first
    job, they are computed only for the smaller children of splits on trailing features.
    """
    trees, weights = [], [1.0] + [rate] * (count - 1)
    with closing(_ResidualCache(rows)) as residuals:
        for tree, values in boost(
            rows.layout, rows.run_boxes, residuals.count, weights, max_depth
        ):
            trees.append(tree)
            residuals.subtract(tree, values)
    rows.side_by_side.clear()
    return Ensemble(rows.edges, trees, weights, leading=rows.layout.leading)


class _ResidualCache:
    """Cached residual blocks, plus the pending updates from the latest trees."""

    def __init__(self, rows: PackedRows):
        n_partitions = min(rows.blocks.rdd.getNumPartitions(), rows.cores)
        partitioned_df = rows.blocks.repartitionById(
            n_partitions, "block"
        ).sortWithinPartitions("block")
        self.blocks = partitioned_df.rdd.map(
            partial(as_residuals, rows.layout)
        ).mapPartitions(join_blocks)
        self.layout = rows.layout
        self.run_boxes = rows.run_boxes
        self.steps = []
        self.rounds_to_checkpoint = 0

    def subtract(self, tree: np.ndarray, values: np.ndarray) -> None:
        self.steps = [
            *self.steps,
            tree_to_residual_update(self.layout, self.run_boxes, tree, values),
        ]
        self.rounds_to_checkpoint -= 1

    def count(self, wanted: Sequence[tuple]) -> list[np.ndarray]:
        """Return a (run, trailing bin) histogram for each (bounding box, overlapping runs) pair in ``wanted``."""
        previous_rdd = self.blocks
        if previous_rdd.isCheckpointed():
            # Cache locality can pin all tasks to one executor. Reading from the checkpoint files redistributes them.
            previous_rdd.unpersist(blocking=True)
        if not previous_rdd.is_cached or len(self.steps) >= ROUNDS_PER_CACHE:
            self.blocks = previous_rdd.map(
                partial(take_steps, merge_residual_updates(self.steps))
            )
            self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self.steps = []
            if self.rounds_to_checkpoint <= 0:
                self.blocks.checkpoint()
                self.rounds_to_checkpoint = ROUNDS_PER_CHECKPOINT
        end_offsets = list(accumulate(len(runs) for _, runs in wanted))
        histograms = np.zeros((end_offsets[-1], self.layout.width), complex)
        selections = [box_to_selection(self.layout, box, runs) for box, runs in wanted]
        compute_block_histograms = partial(
            box_histograms, self.layout, merge_residual_updates(self.steps), selections
        )
        for cells, sums in self.blocks.map(compute_block_histograms).collect():
            add_sparse_cells(histograms, cells, sums)
        if previous_rdd is not self.blocks:
            previous_rdd.unpersist()
        return np.split(histograms, end_offsets[:-1])

    def close(self) -> None:
        self.blocks.unpersist()


def _compute_node_slots(trees: Sequence[np.ndarray], depth: int) -> np.ndarray:
    """Return each node's index in its tree's ``get_smaller_siblings`` result, or -1, concatenated across trees."""
    slots = [np.full(len(tree), -1, np.int32) for tree in trees]
    for tree_slots, tree in zip(slots, trees):
        smaller_siblings = get_smaller_siblings(tree, depth)
        tree_slots[smaller_siblings] = np.arange(len(smaller_siblings))
    return np.concatenate(slots)


def _select_top_features(rows: DataFrame, edges: dict[str, list[float]]) -> list[int]:
    """Select the most predictive features that fit the run and cell limits. The choice affects only performance."""
    feature_cols = list(edges)
    bin_counts = np.diff(_bin_offsets(edges.values()))
    label_sum = F.col("weight") * F.col(LABEL)
    bins_df = rows.select(
        F.posexplode(F.array(*feature_cols)).alias("input", "bin"),
        "weight",
        label_sum.alias("total"),
    )
    scores = np.zeros(len(feature_cols))
    for feature, _, total, weight in sorted(
        bins_df.groupBy("input", "bin").sum("total", "weight").collect()
    ):
        scores[feature] += total**2 / weight
    ranked_features = np.argsort(-scores, kind="stable").tolist()
    for n_leading in range(1, len(ranked_features)):
        max_runs = min(
            MOST_RUNS, MOST_CELLS // bin_counts[ranked_features[n_leading:]].sum()
        )
        runs_df = rows.select(
            *(feature_cols[feature] for feature in ranked_features[:n_leading])
        ).distinct()
        if (
            math.prod(bin_counts[ranked_features[:n_leading]].tolist()) > max_runs
            and runs_df.count() > max_runs
        ):
            return ranked_features[: n_leading - 1]
    return ranked_features[:-1]


def _pack(
    rows: DataFrame, edges: dict[str, list[float]]
) -> tuple[BlockLayout, np.ndarray, DataFrame]:
    """Pack materialized, weighted rows. Return the layout, the run bounding boxes and a DataFrame of one block per row.

    Each input row represents ``weight`` of its ``rest`` remaining duplicates. Runs are sorted by their leading features,
    so a block reaches few of a tree's deep nodes and has few histograms to shuffle. A long run spans several blocks.
    """
    spark = rows.sparkSession
    feature_cols = list(edges)
    bin_offsets = _bin_offsets(edges.values())
    leading = _select_top_features(rows, edges)
    keyed_df = rows.withColumn(
        "key",
        F.array(*(feature_cols[feature] for feature in leading)).cast("array<int>"),
    )
    run_keys, run_lengths = zip(*sorted(keyed_df.groupBy("key").count().collect()))
    layout = BlockLayout(bin_offsets, leading)
    run_boxes = np.tile(make_root_box(bin_offsets), (len(run_keys), 1, 1))
    run_boxes[:, leading] = (
        run_boxes[:, leading, :1] + np.array(run_keys, int)[..., None]
    )

    # Every run has a fixed overhead equivalent to a few hundred rows.
    *run_offsets, total_cost = accumulate(
        (length + ROWS_PER_BLOCK // 400 for length in run_lengths), initial=0
    )
    cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(total_cost / ROWS_PER_BLOCK)
    n_blocks = n_blocks if n_blocks < cores else cores * math.ceil(n_blocks / cores)
    run_records = zip(run_keys, range(len(run_keys)), run_lengths, run_offsets)
    runs_df = create_small_table(
        spark, run_records, "key array<int>, run int, length long, first long"
    )
    # Colocate rows with identical bins in one block so boosting can merge them. Very large groups are salted.
    offset_expr = (
        f"pmod(xxhash64({', '.join(feature_cols)}, rest div {ROWS_PER_BLOCK}), length)"
    )
    block_id = F.expr(
        f"cast((first + {offset_expr}) * {n_blocks} div {total_cost} AS int)"
    )
    row_hash = F.xxhash64(*feature_cols, LABEL, "rest")
    assigned_df = join_dimension(keyed_df, runs_df, "key").select(
        block_id.alias("block"),
        "run",
        *feature_cols,
        "weight",
        F.col(LABEL).alias("total"),
        row_hash.alias("ticket"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        if batch_list := list(batches):
            sorted_table = (
                pa.Table.from_batches(batch_list).combine_chunks().sort_by("run")
            )
            bins = np.stack([sorted_table[name].to_numpy() for name in feature_cols])
            values = {
                name: sorted_table[name].to_numpy()
                for name in ("weight", "total", "ticket")
            }
            block = {
                "block": sorted_table["block"][0],
                **pack_block(layout, sorted_table["run"].to_numpy(), bins, values),
            }
            yield pa.RecordBatch.from_pylist([block])

    # Adjacent blocks have similar costs. Interleave them to balance the load of tasks that process several blocks.
    partition_id = F.expr(
        f"block % {cores} * {max(n_blocks // cores, 1)} + block div {cores}"
    ).cast("int")
    return (
        layout,
        run_boxes,
        assigned_df.repartitionById(n_blocks, partition_id).mapInArrow(
            pack_partition, f"block int, {_BLOCK_COLUMNS}"
        ),
    )


def _make_binner(
    edges: Sequence[Sequence[float]], feature_indices: Sequence[int] | None = None
) -> Callable:
    """Return a function that maps one array of values per feature to global bin indices.

    ``feature_indices`` defaults to all features. A value equal to an edge falls in the upper bin.
    """
    bin_offsets, feature_indices = _bin_offsets(edges), (
        range(len(edges)) if feature_indices is None else feature_indices
    )
    bin_specs = [
        (bin_offsets[feature], np.array(edges[feature][1:-1]))
        for feature in feature_indices
    ]

    def to_bins(columns: Sequence) -> np.ndarray:
        arrays = [np.asarray(column, float) for column in columns]
        if any(np.isnan(array).any() for array in arrays):
            raise ValueError("A row that lacks a feature cannot be scored.")
        return np.array(
            [
                offset + cuts.searchsorted(array, "right")
                for (offset, cuts), array in zip(bin_specs, arrays)
            ],
            np.int32,
        )

    return to_bins


def _bin_offsets(edges: Iterable[Sequence[float]]) -> list[int]:
    return list(
        accumulate((len(feature_edges) - 1 for feature_edges in edges), initial=0)
    )


def _as_doubles(col_names: Sequence[str]) -> Column:
    return F.struct(*(F.col(name).cast("double") for name in col_names))

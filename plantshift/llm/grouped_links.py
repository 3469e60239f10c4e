"""Link matching members within groups of any size.

Returns only enough edges to span each connected component rather than all matching pairs, and skips comparisons
between members that are already connected. A task processes at most two blocks of a group at a time.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.llm.batches import run_offsets, align_batches_by_key
from plantshift.llm.selection import broadcast_or_shuffle_join
from plantshift.sources.scratch import Materializer

# Approximate number of leaders: members replicated to every block of a split group to connect the blocks' components.
LEADERS = 16
# Comparing up to this many blocks with the whole group costs no more than another pass with better leaders.
FEW_BLOCKS = 2

# Takes a member index and an array of candidate indices, and returns a boolean mask of the matching candidates.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.Array], MatchFn]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher: MatcherFactory,
    block_weight: int,
    stage: Materializer,
) -> DataFrame:
    """Return ``id, root`` edges that form the same connected components as all matching pairs within the groups.

    ``members`` is a materialized table of ``group, id, weight``, and ``payloads`` has the ``id, payload`` rows that
    ``matcher`` compares. A group whose total weight exceeds ``block_weight`` is split and takes up to three passes:

    1. Replicate random leaders to every block. This resolves a large set of mutually matching members in linear time.
    2. Replicate the members with the most matches, which does the same for many variants of a single original.
    3. Compare members still outside the largest component with the whole group, block by block, so no edge is missed.

    ``payloads`` is read once. Members of split groups carry their payloads from one pass to the next.
    """
    pass_results = []

    def run_pass(cells: DataFrame) -> DataFrame:
        pass_results.append(stage(_link_cells(cells, matcher)))
        return pass_results[-1].where("carried")

    group_stats = members.groupBy("group").agg(
        _count_blocks(F.sum("weight"), block_weight), F.count("*")
    )
    groups = stage(group_stats.toDF("group", "blocks", "size").where(F.col("size") > 1))
    members_with_stats = broadcast_or_shuffle_join(members, groups, "group").withColumn(
        "root", F.col("id")
    )
    is_leader = F.pmod(F.xxhash64("id", "group"), "size") < LEADERS
    linked = run_pass(
        broadcast_or_shuffle_join(
            payloads,
            stage(_assign_leader_cells(members_with_stats, is_leader, F.col("blocks"))),
            "id",
        )
    )

    if not groups.where(F.col("blocks") > 1).isEmpty():
        unresolved, max_open_blocks = _find_unresolved_groups(
            linked, block_weight, stage
        )
        if max_open_blocks > FEW_BLOCKS:
            blocks = F.col("open_blocks") + F.col("core_blocks")
            linked = run_pass(
                _assign_leader_cells(
                    _mark_hubs(unresolved, stage), F.col("is_hub"), blocks, "payload"
                )
            )
            unresolved, max_open_blocks = _find_unresolved_groups(
                linked, block_weight, stage
            )
        if max_open_blocks:
            run_pass(_assign_block_pair_cells(unresolved))
    return reduce(
        DataFrame.union, (result.select("id", "root") for result in pass_results)
    ).where("id != root")


def _assign_leader_cells(
    members: DataFrame, is_leader: Column, blocks: Column, *extra_columns: str
) -> DataFrame:
    """Assign one cell per block, replicating leaders to all of their group's blocks and hash-partitioning the rest."""
    target_blocks = F.when(is_leader, _index_range(blocks)).otherwise(
        F.array(_hash_bucket(blocks))
    )
    carry_forward = (blocks > 1) & (F.col("block") == _hash_bucket(blocks))
    cell_columns = (
        F.xxhash64("group", "block").alias("cell"),
        is_leader.alias("leads"),
        carry_forward.alias("carried"),
    )
    return members.withColumn("block", F.explode(target_blocks)).select(
        "group", "id", "weight", "root", *cell_columns, *extra_columns
    )


def _find_unresolved_groups(
    linked: DataFrame, block_weight: int, stage: Materializer
) -> tuple[DataFrame, int]:
    """Return the members of groups with multiple roots, and the maximum ``open_blocks`` across those groups.

    A group's ``core`` is the root of its largest component by weight. Members outside that component are "open".
    """
    components = linked.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    groups = components.groupBy("group").agg(
        F.max_by("root", F.struct("weight", "root")).alias("core"),
        _count_blocks(F.max("weight"), block_weight).alias("core_blocks"),
        _count_blocks(F.sum("weight") - F.max("weight"), block_weight).alias(
            "open_blocks"
        ),
    )
    groups = stage(groups.where(F.col("open_blocks") > 0))
    return (
        broadcast_or_shuffle_join(linked, groups, "group"),
        groups.agg(F.max("open_blocks")).first()[0] or 0,
    )


def _mark_hubs(members: DataFrame, stage: Materializer) -> DataFrame:
    """Add ``is_hub`` to flag each group's members with the most matches. Each task shuffles only its local top-k."""
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("finds"), "id")
    )
    hubs = members.select("group", "id", rank.alias("place")).where(
        F.col("place") <= LEADERS
    )
    return broadcast_or_shuffle_join(
        members, stage(hubs), ["group", "id"], "left"
    ).withColumn("is_hub", F.col("place").isNotNull())


def _assign_block_pair_cells(members: DataFrame) -> DataFrame:
    """Pair each block of open members with every other block in its group, assigning one cell per pair."""
    in_core = F.col("root") == F.col("core")
    open_blocks = F.col("open_blocks")
    core_blocks = F.col("core_blocks")
    block = F.col("block")
    bucketed = members.withColumn(
        "block",
        F.when(in_core, open_blocks + _hash_bucket(core_blocks)).otherwise(
            _hash_bucket(open_blocks)
        ),
    )
    partner_blocks = _index_range(
        F.when(in_core, open_blocks).otherwise(open_blocks + core_blocks)
    )
    paired = bucketed.withColumn(
        "partner", F.explode(F.array_remove(partner_blocks, block))
    )
    cell = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    flags = in_core.alias("leads"), F.lit(False).alias("carried")
    return paired.select(cell.alias("cell"), "id", "root", "payload", *flags)


def _link_cells(cells: DataFrame, matcher: MatcherFactory) -> DataFrame:
    """Label each component in a cell with its first member's root. Members that share a root are already connected."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            roots = batch["root"].to_numpy().copy()
            match_counts = np.zeros(len(batch), np.int64)
            payload = batch["payload"]
            for start, end in pairwise(run_offsets(batch["cell"].to_numpy())):
                if end - start > 1:
                    roots[start:end], match_counts[start:end] = _flood_fill(
                        roots[start:end], matcher(payload[start:end])
                    )
            carried_payload = payload.take(
                pa.array(np.arange(len(batch)), mask=~batch["carried"].to_numpy(False))
            )
            yield pa.record_batch(
                [
                    *batch.select(passthrough_columns).columns,
                    roots,
                    match_counts,
                    carried_payload,
                ],
                output_columns,
            )

    passthrough_columns = cells.drop("cell", "leads", "payload", "root").columns
    schema = (
        cells.select(passthrough_columns)
        .schema.add("root", "long")
        .add("finds", "long")
    )
    output_columns = schema.add("payload", cells.schema["payload"].dataType).names
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell", F.desc("leads"), "id")
        .mapInArrow(link_batches, schema)
    )


def _flood_fill(roots: np.ndarray, match_fn: MatchFn) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's new root and match count. Each member is compared only with unvisited members."""
    new_roots = np.empty_like(roots)
    match_counts = np.zeros_like(roots)
    component_ids = np.unique(roots, return_inverse=True)[1]
    component_visited = np.zeros(len(roots), bool)
    unvisited, frontier = np.arange(len(roots)), []
    while len(unvisited):
        if frontier:
            member = frontier.pop()
            discovered = unvisited[match_fn(member, unvisited)]
            match_counts[member] = len(discovered)
        else:
            discovered = unvisited[:1]
            root = roots[unvisited[0]]
        if len(discovered):
            component_visited[component_ids[discovered]] = True
            visited_mask = component_visited[component_ids[unvisited]]
            new_roots[unvisited[visited_mask]] = root
            frontier.extend(unvisited[visited_mask])
            unvisited = unvisited[~visited_mask]
    return new_roots, match_counts


def _count_blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _hash_bucket(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def _index_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)

"""An exact k-nearest-neighbor join that uses spatial partitioning to prune comparisons.

Space is partitioned into regions with roughly equal point counts. Each query first searches its own
region to get an upper bound on its search radius, then is replicated only to the other regions within
that radius. Regions with too many points or queries are searched in splits, which bounds the work per
task without dropping any candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskprep.arrays import list_array_to_matrix
from riskprep.frames import aggregate, project, create_small_dataframe
from riskprep.operators.regions import Regions
from riskprep.operators.scaling import compute_bounding_box
from riskprep.runtime import ROWS_PER_TASK, materialize

# These two cap the size of the sample used to fit the regions and of every table with one row per region.
_MAX_REGIONS = 1 << 15
_SAMPLE_PER_REGION = 64

_MIN_REGION_POINTS = 2048
# Each task subdivides its region and computes distances one block at a time.
_BLOCK_POINTS = 512
_BLOCK_QUERIES = 512


def find_nearest_neighbors(
    queries_df: DataFrame, points_df: DataFrame, k: int
) -> DataFrame:
    """Return each query's ``neighbors``: the payloads of the k nearest points, nearest first.

    Queries have a unique ``query_id`` and points a unique ``payload``, each of any orderable type.
    Both have a ``position``: equal-length arrays of finite doubles. Distance is Euclidean.
    """
    # Keep at most k points per position, since more cannot change the resulting distances. Spark also
    # applies this limit before the shuffle, so heavily duplicated positions do not cause skew.
    row_number_expr = "row_number() OVER (PARTITION BY position ORDER BY payload)"
    capped_df = (
        project(points_df, "payload", "position", copy_no=row_number_expr)
        .filter(f"copy_no <= {k}")
        .drop("copy_no")
    )
    points_df = materialize(capped_df)
    if not (n_points := points_df.count()):
        raise ValueError("There are no points to search.")

    # Use smaller tasks because searching costs far more per row than sorting.
    rows_per_task = max(ROWS_PER_TASK.of(points_df.sparkSession) // 4, 32 * k)
    regions = _fit_regions(points_df, n_points, rows_per_task)

    def assign_regions(positions: pa.Array) -> pa.Array:
        return pa.array(regions.homes(list_array_to_matrix(positions)))

    region_expr = F.arrow_udf(assign_regions, "int")("position")
    partitioned_points = _PartitionedRows(
        points_df.withColumn("region", region_expr), "payload", rows_per_task
    )
    unbounded_queries_df = project(
        queries_df, "query_id", "position", reach="double('inf')"
    ).withColumn("region", region_expr)
    same_region_df = materialize(
        _search(
            _PartitionedRows(unbounded_queries_df, "query_id", rows_per_task),
            partitioned_points,
            k,
        )
    )
    cross_region_df = _search(
        _PartitionedRows(
            _replicate_to_nearby_regions(same_region_df.drop("found"), regions),
            "query_id",
            rows_per_task,
        ),
        partitioned_points,
        k,
    )

    # A query has at most k candidates for each region split it searched.
    candidates_df = same_region_df.unionByName(cross_region_df).filter(
        "array_size(found) > 0"
    )
    top_k_expr = f"slice(sort_array(flatten(collect_list(found))), 1, {k}).payload"
    return aggregate(candidates_df, ["query_id"], neighbors=top_k_expr)


class _PartitionedRows:
    """A materialized DataFrame with a ``region`` column, and the number of splits each region needs."""

    def __init__(self, rows: DataFrame, key: str, rows_per_task: int) -> None:
        self.rows, self.key = materialize(rows), key
        self.n_pieces = dict(
            aggregate(
                self.rows, ["region"], n_pieces=f"ceil(count(*) / {rows_per_task})"
            ).collect()
        )


def _fit_regions(points_df: DataFrame, n_points: int, rows_per_task: int) -> Regions:
    """Fit region boundaries on a sample of the points. Sampling affects only load balancing, not the result."""
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    n_regions = max(
        math.ceil(2 * n_points / rows_per_task),
        min(parallelism, n_points // _MIN_REGION_POINTS),
    )
    n_regions = min(n_regions, _MAX_REGIONS)
    sample_fraction = min(1.0, n_regions * _SAMPLE_PER_REGION / n_points)
    sample = (
        project(points_df, "position")
        .sample(sample_fraction, seed=0)
        .toArrow()["position"]
    )
    low, high = compute_bounding_box(points_df, "position")
    if not len(sample):
        return Regions(0, low, high)
    return Regions.divide(
        list_array_to_matrix(sample),
        math.ceil(1.25 * len(sample) / n_regions),
        low,
        high,
    )


def _replicate_to_nearby_regions(queries_df: DataFrame, regions: Regions) -> DataFrame:
    """Replicate each query to every other region within its search radius (``reach``)."""

    def replicate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_regions = batch["region"].to_numpy()
            region_field_index = batch.schema.get_field_index("region")
            for region, nearby_indices in regions.within_reach(
                list_array_to_matrix(batch["position"]), batch["reach"].to_numpy()
            ):
                if len(
                    replica_indices := nearby_indices[
                        query_regions[nearby_indices] != region
                    ]
                ):
                    yield batch.take(replica_indices).set_column(
                        region_field_index,
                        "region",
                        np.full(len(replica_indices), region, np.int32),
                    )

    return queries_df.mapInArrow(replicate_queries, queries_df.schema)


def _search(queries: _PartitionedRows, points: _PartitionedRows, k: int) -> DataFrame:
    """Add ``found``, up to k points in the query's region within its search radius, and tighten that radius (``reach``)."""
    split_counts = [
        (region, n_splits, points.n_pieces.get(region, 1))
        for region, n_splits in queries.n_pieces.items()
    ]
    split_counts_df = create_small_dataframe(
        points.rows.sparkSession,
        split_counts,
        "region int, query_pieces int, point_pieces int",
    )
    n_tasks = max(
        1,
        sum(
            n_query_splits * n_point_splits
            for _, n_query_splits, n_point_splits in split_counts
        ),
    )

    def group_by_task(
        side: _PartitionedRows, side_name: str, other_side_name: str
    ) -> GroupedData:
        salt_exprs = {
            f"{side_name}_piece": f"int(pmod(xxhash64({side.key}), {side_name}_pieces))",
            f"{other_side_name}_piece": f"explode(sequence(0, {other_side_name}_pieces - 1))",
        }
        partition_keys = ["region", "query_piece", "point_piece"]
        salted_df = project(
            side.rows.join(F.broadcast(split_counts_df), "region"),
            *side.rows.columns,
            **salt_exprs,
        )
        return salted_df.repartition(n_tasks, *partition_keys).groupBy(*partition_keys)

    query_columns = queries.rows.columns

    def search_split(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        return _append_neighbors(query_table.select(query_columns), point_table, k)

    neighbors_type = f"array<struct<distance: double, payload: {dict(points.rows.dtypes)['payload']}>>"
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*queries.rows.dtypes, ("found", neighbors_type)]
    )
    cogrouped = group_by_task(queries, "query", "point").cogroup(
        group_by_task(points, "point", "query")
    )
    return cogrouped.applyInArrow(search_split, schema)


def _append_neighbors(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    distances = np.repeat(queries["reach"].to_numpy()[:, None], k, axis=1)
    neighbor_indices = np.full(distances.shape, -1)
    if len(queries) and len(points):
        _update_nearest(
            distances,
            neighbor_indices,
            list_array_to_matrix(queries["position"]),
            list_array_to_matrix(points["position"]),
        )
    is_found = neighbor_indices >= 0
    neighbor_structs = pa.StructArray.from_arrays(
        [
            pa.array(distances[is_found]),
            points["payload"].take(neighbor_indices[is_found]).combine_chunks(),
        ],
        ["distance", "payload"],
    )
    neighbors = pa.ListArray.from_arrays(
        np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32), neighbor_structs
    )
    radius_field_index = queries.schema.get_field_index("reach")
    return queries.set_column(
        radius_field_index, "reach", pa.array(distances.max(axis=1))
    ).append_column("found", neighbors)


def _update_nearest(
    distances: np.ndarray,
    neighbor_indices: np.ndarray,
    queries: np.ndarray,
    points: np.ndarray,
) -> None:
    """Update each query's squared ``distances`` and ``neighbor_indices`` in place with any closer points."""
    blocks = Regions.divide(
        points, _BLOCK_POINTS, points.min(axis=0), points.max(axis=0)
    )
    point_indices_by_block = _group_indices_by_value(blocks.homes(points))
    query_blocks = blocks.homes(queries)
    squared_radii = distances.max(axis=1)
    k = distances.shape[1]

    def search_block(query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        for start in range(0, len(query_indices), _BLOCK_QUERIES):
            batch_indices = query_indices[start : start + _BLOCK_QUERIES]
            candidate_indices = point_indices[
                _nearest_indices(queries[batch_indices], points[point_indices], k)
            ]
            # Clamp overflowed distances so they sort before infinity, the sentinel for no neighbor yet.
            candidate_distances = np.nan_to_num(
                ((queries[batch_indices, None] - points[candidate_indices]) ** 2).sum(
                    axis=2
                )
            )
            merged_distances = np.hstack(
                [distances[batch_indices], candidate_distances]
            )
            order = merged_distances.argsort(axis=1, kind="stable")[:, :k]
            neighbor_indices[batch_indices] = np.take_along_axis(
                np.hstack([neighbor_indices[batch_indices], candidate_indices]),
                order,
                axis=1,
            )
            distances[batch_indices] = np.take_along_axis(
                merged_distances, order, axis=1
            )
            squared_radii[batch_indices] = distances[batch_indices, -1]

    for block, query_indices in _group_indices_by_value(query_blocks).items():
        search_block(query_indices, point_indices_by_block[block])
    for block, query_indices in blocks.within_reach(queries, squared_radii):
        search_block(
            query_indices[query_blocks[query_indices] != block],
            point_indices_by_block[block],
        )


def _nearest_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's k nearest points. Centering keeps the matrix product numerically stable."""
    centroid = points.mean(axis=0)
    centered_points = points - centroid
    relative_distances = (centered_points**2).sum(axis=1) - 2 * (
        queries - centroid
    ) @ centered_points.T
    return relative_distances.argpartition(min(k, len(points)) - 1, axis=1)[:, :k]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    unique_values, offsets = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, offsets[1:]), strict=True))

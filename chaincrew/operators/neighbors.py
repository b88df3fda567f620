"""An exact k-nearest-neighbor join for low-dimensional points with standardized features.

Points are sorted along a Z-order curve and split into cells of equal row count, so dense regions
and even duplicate points cause no skew. Searching a point's own cell gives an upper bound on its
search radius. A top-down traversal of a bounding-box hierarchy then finds the few other cells that
intersect that radius.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from chaincrew.functions.expressions import named
from chaincrew.operators.columns import rename_columns
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.ordered import number_rows
from chaincrew.sources.workspace import materialize

_POINTS_PER_CELL = 32
_FAN_OUT = 16
_BROADCAST_BOXES = 4096


def nearest_neighbors(
    points: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    differ_in: str,
    k: int,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors that differ in the ID column ``differ_in``.

    Returns the IDs, ``neighbor_rank``, the neighbor's IDs as ``other_<id>`` and the Euclidean
    ``distance``. Ties are broken by the lowest IDs, except that any ``k`` neighbors at distance 0
    may be returned.
    """
    with_z_order = points.selectExpr(*ids, *features, f"{_z_order(features)} AS curve")
    numbered = number_rows(with_z_order, [], ["curve", *ids], "place", start=0)
    cell_size = max(_POINTS_PER_CELL, 4 * k)
    n_cells = max(numbered.count() // cell_size, 1)
    cell_expr = f"least(place div {cell_size}, {n_cells - 1}) AS cell"
    indexed = materialize(numbered.selectExpr(*ids, *features, cell_expr), "cells")

    def find_candidates(probes: DataFrame) -> DataFrame:
        deltas = [f"{name} - other_{name}" for name in features]
        pairs = probes.join(rename_columns(indexed, "other_{}", keep=["cell"]), "cell")
        pairs = pairs.filter(f"{differ_in} <> other_{differ_in}")
        return pairs.selectExpr("*", f"{_length(deltas)} AS distance")

    same_cell = materialize(_keep_k_nearest(find_candidates(indexed), ids, k), "nearby")
    radii = same_cell.groupBy(*ids, *features, col("cell").alias("home")).agg(
        *named(radius=f"if(count(*) = {k}, max(distance), double('inf'))")
    )
    unmatched = indexed.join(same_cell, list(ids), "left_anti")
    unmatched = unmatched.selectExpr(
        *ids, *features, "cell AS home", "double('inf') AS radius"
    )
    queries = radii.unionByName(unmatched).filter("radius > 0")
    probes = _cells_within_radius(queries, indexed, features, n_cells).filter(
        "cell <> home"
    )

    pair_columns = [*ids, *[f"other_{name}" for name in ids], "distance"]
    cross_cell = find_candidates(probes).filter("distance <= radius")
    nearest = _keep_k_nearest(
        same_cell.select(*pair_columns).union(cross_cell.select(*pair_columns)), ids, k
    )
    return nearest.select(*ids, "neighbor_rank", *pair_columns[len(ids) :])


def _cells_within_radius(
    queries: DataFrame, indexed: DataFrame, features: Sequence[str], n_cells: int
) -> DataFrame:
    """Return one row per query and cell whose bounding box is within the query's radius."""
    cells_per_box = 1
    while cells_per_box < n_cells:
        cells_per_box *= _FAN_OUT
    bounds = {
        f"{agg}_{name}": f"{agg}({name})" for name in features for agg in ("min", "max")
    }
    deltas = [
        f"greatest(min_{name} - {name}, {name} - max_{name}, 0)" for name in features
    ]
    probes = queries.selectExpr("*", f"home div {cells_per_box} AS cell")
    while cells_per_box > 1:
        cells_per_box //= _FAN_OUT
        boxes = indexed.groupBy(*named(part=f"cell div {cells_per_box}")).agg(
            *named(**bounds)
        )
        boxes = boxes.selectExpr("*", f"part div {_FAN_OUT} AS cell")
        can_broadcast = n_cells // cells_per_box < _BROADCAST_BOXES
        children = (
            probes.join(broadcast(boxes), "cell")
            if can_broadcast
            else skew_safe_join(probes, boxes, "cell")
        )
        children = children.filter(f"{_length(deltas)} <= radius")
        probes = children.selectExpr(*queries.columns, "part AS cell")
    return probes


def _keep_k_nearest(pairs: DataFrame, ids: Sequence[str], k: int) -> DataFrame:
    neighbor_ids = ", ".join(f"other_{name}" for name in ids)
    rank = f"row_number() OVER (PARTITION BY {', '.join(ids)} ORDER BY distance, {neighbor_ids})"
    return pairs.selectExpr("*", f"{rank} AS neighbor_rank").filter(
        f"neighbor_rank <= {k}"
    )


def _length(deltas: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'({delta}) * ({delta})' for delta in deltas)})"


def _z_order(features: Sequence[str]) -> str:
    """Build the SQL for a Z-order code by interleaving the bits of the quantized features.

    A sigmoid is applied first so that normally distributed values fill the range evenly.
    """
    bits = min(62 // len(features), 15)
    quantized = [
        f"bigint({2**bits - 1} / (1 + exp(-1.7 * {name})))" for name in features
    ]
    bit_offset = f"bit * {len(features)}"
    interleaved = " + ".join(
        f"shiftleft(shiftright({value}, bit) & 1, {bit_offset} + {axis})"
        for axis, value in enumerate(quantized)
    )
    return (
        f"aggregate(sequence(0, {bits - 1}), 0L, (code, bit) -> code + {interleaved})"
    )

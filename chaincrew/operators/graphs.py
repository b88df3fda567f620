"""Graph algorithms that process many graphs at once, one per distinct value of ``keys``.

Edges have the key columns plus the string columns ``source`` and ``target``. Results have a
``node`` column.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from chaincrew.functions.expressions import named, explode_rows
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.linear_systems import solve_systems
from chaincrew.sources.workspace import LoopCheckpointer, materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each node with its ``component`` (the smallest node ID in it) and ``component_size``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): until no edges remain, each node
    is mapped to the node with the lowest hash among itself and its neighbors. Rehashing on every
    iteration removes a steady fraction of the nodes, so even a long chain converges in a
    logarithmic number of iterations.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession, "contracted")
    remaining = checkpointer.save(edges.select(*keys, "source", "target"))
    mappings = []
    for seed in count():
        mappings.append(materialize(_lowest_neighbors(remaining, keys, seed), "moves"))
        remaining = checkpointer.save(_contract_edges(remaining, mappings[-1], keys))
        if remaining.isEmpty():
            break
    # Later mappings are smaller, so composing them in reverse order is cheapest.
    roots = reduce(
        lambda later, earlier: _compose_root_mappings(earlier, later, keys),
        reversed(mappings),
    )
    roots = materialize(roots, "roots")
    components = roots.groupBy(*keys, "root").agg(
        *named(component="min(node)", component_size="count(*)")
    )
    return skew_safe_join(roots, components, [*keys, "root"]).drop("root")


def _lowest_neighbors(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    def hash_key(endpoint: str) -> str:
        return f"named_struct('draw', xxhash64({seed}, {endpoint}), 'name', {endpoint})"

    hashed = edges.selectExpr(
        "*", f"least({hash_key('source')}, {hash_key('target')}) AS lower"
    )
    endpoints = hashed.select(
        *keys, "lower", explode_rows({"node": "source"}, {"node": "target"})
    )
    return endpoints.groupBy(*keys, "node").agg(*named(root="min(lower).name"))


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("source", "target"):
        new_ids = mapping.selectExpr(
            *keys, f"node AS {endpoint}", f"root AS new_{endpoint}"
        )
        edges = edges.join(new_ids, [*keys, endpoint])
    endpoints = named(
        source="least(new_source, new_target)",
        target="greatest(new_source, new_target)",
    )
    return edges.filter("new_source <> new_target").select(*keys, *endpoints).distinct()


def _compose_root_mappings(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str]
) -> DataFrame:
    next_roots = later.selectExpr(*keys, "node AS root", "root AS next_root")
    joined = earlier.join(next_roots, [*keys, "root"], "left")
    return joined.selectExpr(*keys, "node", "coalesce(next_root, root) AS root")


def shortest_paths(
    edges: DataFrame, origins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find all nodes reachable from an origin ``node`` by directed BFS, with no depth limit.

    ``hops`` is the shortest path length and ``via`` is the predecessor on that path, with ties
    broken by the smallest node ID.
    """
    edges = materialize(edges.select(*keys, "source", "target").distinct(), "edges")
    checkpointer = LoopCheckpointer(edges.sparkSession, "reached")
    visited = checkpointer.save(
        origins.selectExpr(*keys, "node", "0 AS hops", "string(NULL) AS via")
    )
    for hops in count():
        frontier = visited.filter(f"hops = {hops}").selectExpr(
            *keys, "node AS source", "hops"
        )
        if frontier.isEmpty():
            break
        neighbors = (
            edges.join(frontier, [*keys, "source"])
            .groupBy(*keys, col("target").alias("node"))
            .agg(*named(hops="min(hops) + 1", via="min(source)"))
        )
        unvisited = neighbors.join(visited, [*keys, "node"], "left_anti")
        visited = checkpointer.save(visited.unionByName(unvisited).hint("rebalance"))
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` that sums to 1 per graph. Duplicate edges add weight.

    Dangling nodes distribute their score across all nodes. That only rescales the solution of
    ``x = 1 + damping * inflow``, so this sparse system is solved and then normalized. The number of
    graphs must be small, and ``edges`` is read twice.
    """
    edge_counts = edges.groupBy(*keys, "source", "target").agg(
        *named(n_edges="count(*)")
    )
    out_degrees = edges.groupBy(*keys, "source").agg(*named(degree="count(*)"))
    coefficients = skew_safe_join(edge_counts, out_degrees, [*keys, "source"]).select(
        *keys,
        *named(
            node="target",
            neighbor="source",
            weight=f"-double({damping}) * n_edges / degree",
        ),
    )
    unknowns = nodes.select("*", *named(diagonal="1D", target="1D"))
    solved = materialize(
        solve_systems(unknowns, coefficients, keys, symmetric=False), "page-rank"
    )
    totals = solved.groupBy(*keys).agg(*named(total="sum(solution)"))
    with_totals = solved.join(broadcast(totals), list(keys))
    return with_totals.select(*nodes.columns, *named(score="solution / total"))

"""Connected components of the document link graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chaincrew.llm.tasks import ship_library
from chaincrew.operators.graphs import connected_components
from chaincrew.operators.sizing import apply_by_group_size
from chaincrew.sources.workspace import materialize

EDGE_SCHEMA = "source long, target long"


def find_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``source`` or ``target`` with the lowest id in its ``component``.

    Graphs within the session's per-task limit are processed in a single task. Larger graphs are
    contracted with distributed joins.
    """
    ship_library(links.sparkSession)
    graph = materialize(
        links.select("source", "target", lit(0).alias("graph")), "links"
    )

    def find_distributed(edges: DataFrame) -> DataFrame:
        return connected_components(edges, []).select("node", "component")

    schema = StructType.fromDDL("node long, component long")
    return materialize(
        apply_by_group_size(
            graph, ["graph"], _find_components_locally, find_distributed, schema
        ),
        "components",
    )


def _find_components_locally(links: pa.Table) -> pa.Table:
    edges = np.stack([links["source"].to_numpy(), links["target"].to_numpy()])
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"node": nodes, "component": nodes[parent]})

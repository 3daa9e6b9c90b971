"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the smallest hash. This shrinks any graph
by a constant factor, so the iteration count is logarithmic in its size, regardless of its diameter.
Each step is an aggregation or a join, so no node's adjacency list is ever collected.
"""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.kernels.graphs import label_components
from matchledger.sources.scratch import materialize, scratch_table

# Once the contracted graph has at most this many edges, it is labelled in a single task.
MAX_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `component` representative, ignoring self-loops."""
    distinct_edges = (
        edges.where("a != b")
        .select(*named_columns(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )
    edges = scratch_table(distinct_edges)
    if edges.count() <= max_task_edges:
        node_type = dict(edges.dtypes)["a"]
        schema = f"node {node_type}, component {node_type}"
        return materialize(edges.groupBy().applyInPandas(label_components, schema))

    def build_priority_struct(endpoint: str) -> str:
        return f"struct(xxhash64({seed}, {endpoint}) AS priority, {endpoint} AS id)"

    min_endpoint = f"least({build_priority_struct('a')}, {build_priority_struct('b')})"
    representatives = materialize(
        edges.select(*named_columns(node="explode(array(a, b))", low=min_endpoint))
        .groupBy("node")
        .agg(*named_columns(target="min_by(low.id, low.priority)"))
    )
    for endpoint in ("a", "b"):
        targets = representatives.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(targets, endpoint)
            .drop(endpoint)
            .withColumnRenamed("target", endpoint)
        )
    labels = connected_components(edges, max_task_edges, seed + 1)
    return materialize(
        representatives.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    )

"""Connected components of a graph that fits in memory."""

import numpy as np
import pandas as pd


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the root node of its `component`."""
    endpoints, nodes = pd.factorize(pd.concat([edges.a, edges.b]))
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        # Union-find: attach each tree to its smallest adjacent root, then compress paths.
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})

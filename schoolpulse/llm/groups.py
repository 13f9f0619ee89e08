"""Connected components for edge lists of any size."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from schoolpulse.llm.batches import Batches, Columns, map_partitions
from schoolpulse.llm.frames import stored
from schoolpulse.operators.components import connected_components

EDGES_PER_BLOCK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return a materialized table mapping each ``node`` to ``root``, its component's smallest node.

    ``edges`` must have two non-null long columns. Roots have no row of their own. Each block of
    edges is first contracted locally into star graphs with the same connectivity. This saves most
    of the iterations the distributed algorithm would need for long chains and dense clusters.
    """

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        block = []
        for batch in batches:
            block.append(np.column_stack(batch.columns))
            if sum(map(len, block)) >= links_per_block:
                yield _to_star_edges(np.concatenate(block))
                block = []
        if block:
            yield _to_star_edges(np.concatenate(block))

    edges = stored(edges)
    blocks = edges.coalesce(max(math.ceil(edges.count() / links_per_block), 1))
    return connected_components(
        map_partitions(blocks, contract_edges, "node long, root long")
    )


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]

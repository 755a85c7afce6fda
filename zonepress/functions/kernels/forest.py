"""Map-side union-find that reduces a task's graph edges before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

MAX_BUFFERED_BATCHES = 100


def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``(node, parent)`` edges with one edge from each node to the smallest node of its local component."""
    while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        src, dst = node_idx.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root][is_child]}
        )

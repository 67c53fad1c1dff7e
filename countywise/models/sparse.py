"""Sparse matrices indexed by model parameters."""

from typing import NamedTuple

import numpy as np

_RELATIVE_TOLERANCE = 1e-13


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(vector))


def solve_symmetric(matrix: SparseMatrix, target: np.ndarray) -> np.ndarray:
    """Solve using Jacobi-preconditioned conjugate gradients. The solution is 0 for empty rows."""
    on_diagonal = matrix.rows == matrix.columns
    preconditioner = np.zeros(len(target))
    preconditioner[matrix.rows[on_diagonal]] = 1 / matrix.values[on_diagonal]
    solution = np.zeros(len(target))
    residual = target
    direction = preconditioner * target
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RELATIVE_TOLERANCE**2 * initial_norm_sq:
        product = matrix.times(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return solution


def strongly_connected_components(edges: SparseMatrix, num_nodes: int) -> np.ndarray:
    """Label each node with a representative node of its component, using Kosaraju's algorithm."""
    successors = [[] for _ in range(num_nodes)]
    predecessors = [[] for _ in range(num_nodes)]
    for source, target in zip(edges.rows.tolist(), edges.columns.tolist()):
        successors[source].append(target)
        predecessors[target].append(source)
    unvisited = set(range(num_nodes))
    order = [
        node
        for root in range(num_nodes)
        for node in _dfs_postorder(root, successors, unvisited)
    ]
    components, unvisited = np.zeros(num_nodes, int), set(range(num_nodes))
    for root in reversed(order):
        components[_dfs_postorder(root, predecessors, unvisited)] = root
    return components


def _dfs_postorder(
    root: int, adjacency: list[list[int]], unvisited: set[int]
) -> list[int]:
    """Return the unvisited nodes reachable from ``root`` in depth-first postorder.

    Removes traversed edges from ``adjacency`` and visited nodes from ``unvisited``.
    """
    stack = [root] if root in unvisited else []
    postorder = []
    while stack:
        unvisited.discard(stack[-1])
        if not adjacency[stack[-1]]:
            postorder.append(stack.pop())
        elif (node := adjacency[stack[-1]].pop()) in unvisited:
            stack.append(node)
    return postorder

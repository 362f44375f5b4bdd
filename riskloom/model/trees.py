"""Boosted trees, stored as a table of nodes and compiled to SQL over encoded feature columns."""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aggregate, expr, lit

from riskloom.functions.evaluation import without_whole_stage_codegen_sql
from riskloom.functions.sql import (
    array_sql,
    collection_literal_sql,
    double_literal_sql,
    quote,
)
from riskloom.sources.tables import (
    collect_at_most,
    read_table,
    create_small_dataframe,
    write_table,
)

NODES_TABLE = "model_nodes"
_NODES_SCHEMA = (
    "node_path string, tree_no int, tree_weight double, node_kind string, "
    "column_name string, threshold double, left_codes array<int>, node_value double"
)
MAX_NODES = 200_000


class Node(NamedTuple):
    """A tree node. ``7:`` is the path of tree 7's root, and each child appends ``L`` or ``R``.

    A row goes left at a ``numeric`` node if its value is at most ``threshold``, and at a
    ``category`` node if its code is in ``left_codes``. A ``leaf`` has no split condition.
    """

    node_path: str
    tree_no: int
    tree_weight: float
    node_kind: str = "leaf"
    column_name: str = ""
    threshold: float = 0.0
    left_codes: tuple[int, ...] = ()
    node_value: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.node_kind == "leaf"

    @property
    def output(self) -> float:
        return self.tree_weight * self.node_value

    def goes_left_sql(self) -> str:
        column = quote(self.column_name)
        if self.node_kind == "numeric":
            return f"{column} <= {double_literal_sql(self.threshold)}"
        # A single binary literal with one flag per code is much faster to plan than a list of a thousand codes.
        left_codes = set(self.left_codes)
        flags = bytes(
            code in left_codes for code in range(max(left_codes, default=0) + 1)
        )
        return f"substr(X'{flags.hex()}', CAST({column} AS INT) + 1, 1) = X'01'"


class Ensemble:
    """Trees whose weighted outputs sum to a margin, which is positive for fraud."""

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_path))
        self.roots = [node for node in self.nodes if node.node_path.endswith(":")]
        self.leaves = [node for node in self.nodes if node.is_leaf]
        self._by_path = {node.node_path: node for node in self.nodes}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        rows = collect_at_most(
            read_table(spark, folder, NODES_TABLE, _NODES_SCHEMA),
            MAX_NODES,
            "tree nodes",
        )
        return cls(
            Node(*row)._replace(left_codes=tuple(row.left_codes)) for row in rows
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(
            create_small_dataframe(spark, self.nodes, _NODES_SCHEMA).coalesce(1),
            folder,
            NODES_TABLE,
        )

    @property
    def tested_features(self) -> set[str]:
        return {node.column_name for node in self.nodes if not node.is_leaf}

    def first(self, num_trees: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``num_trees`` trees."""
        return Ensemble(node for node in self.nodes if node.tree_no < num_trees)

    def way_to(self, node: Node) -> list[Node]:
        """Return the decision path from the tree's root to ``node``."""
        path = node.node_path
        return [
            self._by_path[path[:length]]
            for length in range(path.index(":") + 1, len(path) + 1)
        ]

    def _walk_sql(self, node: Node, leaf_to_sql: Callable[[Node], str]) -> str:
        if node.is_leaf:
            return leaf_to_sql(node)
        left, right = (
            self._walk_sql(self._by_path[node.node_path + side], leaf_to_sql)
            for side in "LR"
        )
        return f"if({node.goes_left_sql()}, {left}, {right})"

    def _per_tree(self, leaf_to_sql: Callable[[Node], str]) -> list[str]:
        return without_whole_stage_codegen_sql(
            self._walk_sql(root, leaf_to_sql) for root in self.roots
        )

    def _outputs_sql(self) -> list[str]:
        return self._per_tree(lambda leaf: double_literal_sql(leaf.output))

    def margin(self) -> Column:
        """Sum the tree outputs in a fixed order, so rows that reach the same leaves get identical margins."""
        # Summing in chunks keeps the expression shallow enough to analyse for a model of any size.
        return expr(
            " + ".join(
                f"({' + '.join(chunk)})" for chunk in batched(self._outputs_sql(), 32)
            )
        )

    def outputs(self) -> Column:
        """Return an array of each tree's weighted output for a row, in tree order."""
        return expr(array_sql(self._outputs_sql()))

    def reached_leaves(self) -> Column:
        """Return, for each tree, the index in :attr:`leaves` of the leaf that a row reaches."""
        index_by_path = {
            leaf.node_path: index for index, leaf in enumerate(self.leaves)
        }
        return expr(
            array_sql(self._per_tree(lambda leaf: str(index_by_path[leaf.node_path])))
        )


def sum_tree_outputs(outputs: Column) -> Column:
    """Sum an array of tree outputs into a margin."""
    return aggregate(outputs, lit(0.0), lambda margin, output: margin + output)


def compute_margin(leaf_indices: Column, leaves: Sequence[Node]) -> Column:
    """Compute a row's margin from its array of indices into ``leaves``."""
    outputs = expr(
        collection_literal_sql([leaf.output for leaf in leaves], "array<double>")
    )
    return aggregate(
        leaf_indices, lit(0.0), lambda margin, leaf_index: margin + outputs[leaf_index]
    )

"""Hierarchy traversal and connected components using pointer doubling.

Each iteration doubles the distance traversed from every node, so the number of joins is logarithmic in chain length,
and each iteration holds at most one row per node. Intermediate results are staged in the shared scratch folder,
which truncates lineage and lets the job recover from executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallylake.functions.sql import with_columns, named_columns, union_all
from tallylake.operators.skew import fits_broadcast, lookup_join, salted_join
from tallylake.storage import stage_with_counts


@dataclass(frozen=True)
class Ancestry:
    """Resolved roots and ancestor jump tables for a graph of parent links.

    ``roots`` holds each ``node`` and ``parent`` with its ``root`` and ``depth``, both null if it leads into a cycle.
    ``jumps[k]`` maps each ``node`` at least 2**k hops from a root to its ``ancestor`` 2**k hops up.
    """

    roots: DataFrame
    jumps: Sequence[DataFrame]

    def subtree_totals(self, values: DataFrame) -> DataFrame:
        """Sum every value column over each ``node`` and its descendants. All nodes must have a root.

        After iteration k, a node's total covers descendants fewer than 2**(k+1) hops away. Ancestor-descendant
        pairs are never fully materialised, and a high-fan-out parent receives one partial sum per task.
        """
        sums = named_columns(
            **{name: f"sum({name})" for name in values.columns if name != "node"}
        )
        for jump_table in self.jumps:
            values = (
                _propagate_to_ancestor(values, jump_table).groupBy("node").agg(*sums)
            )
        return values

    def reachable_from(self, nodes: DataFrame) -> DataFrame:
        """Return each distinct ``node`` reachable from ``nodes`` via parent links, including the starting nodes."""
        for jump_table in self.jumps:
            nodes = _propagate_to_ancestor(nodes, jump_table).distinct()
        return nodes


def _propagate_to_ancestor(df: DataFrame, jump_table: DataFrame) -> DataFrame:
    joined = df.join(jump_table, "node", "left")
    return with_columns(
        joined, node="explode(array_compact(array(node, ancestor)))"
    ).drop("ancestor")


def trace_ancestry(links: DataFrame, min_reach: int = 0) -> Ancestry:
    """Resolve ancestry from ``links``, which has one row per ``node`` with a ``parent`` that is null or a known node.

    Iteration stops when no new node resolves to a root, since all remaining nodes then lead into cycles. For callers
    that also traverse cycles, ``min_reach`` continues until the jump tables cover paths of that many nodes.
    """
    count_conditions = {"rooted": "rooted", "climbing": "NOT rooted"}
    initial_columns = named_columns(
        ancestor="coalesce(parent, node)",
        depth="if(parent IS NULL, 0L, 1L)",
        rooted="parent IS NULL",
    )
    state, counts = stage_with_counts(
        links.select("node", "parent", *initial_columns), **count_conditions
    )
    can_broadcast = fits_broadcast(state)
    resolved, jumps = [], []
    while counts["climbing"] and (counts["rooted"] or 2 ** len(jumps) < min_reach):
        ancestors = union_all([*resolved, state]).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS further_depth",
            "rooted",
        )
        unresolved = state.filter("NOT rooted").drop("rooted")
        resolved.append(state.filter("rooted"))
        jumps.append(unresolved.select("node", "ancestor"))
        joined = (
            unresolved.join(broadcast(ancestors), "ancestor")
            if can_broadcast
            else salted_join(unresolved, ancestors, ["ancestor"])
        )
        next_state = joined.selectExpr(
            "node",
            "parent",
            "further AS ancestor",
            "depth + further_depth AS depth",
            "rooted",
        )
        state, counts = stage_with_counts(next_state, **count_conditions)
    result_columns = named_columns(
        root="if(rooted, ancestor, NULL)", depth="if(rooted, int(depth), NULL)"
    )
    return Ancestry(
        union_all([*resolved, state]).select("node", "parent", *result_columns), jumps
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with its ``component``'s minimum node. Self-loops are ignored.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to their roots, then
    repeats on the edges between trees. The number of trees in a component at least halves every two iterations.
    """
    contractions = []
    while True:
        canonical_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, counts = stage_with_counts(canonical_edges, edges="true")
        if not counts["edges"]:
            break
        parent_candidates = edges.selectExpr(
            "stack(2, b, a, a, NULL) AS (node, parent)"
        )
        roots = trace_ancestry(
            parent_candidates.groupBy("node").agg(*named_columns(parent="min(parent)"))
        ).roots
        contractions.append(roots.selectExpr("node", "root AS component"))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, contractions[-1])
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "component AS _label"), [column]
    )
    return with_columns(joined, **{column: f"coalesce(_label, {column})"}).drop(
        "_label"
    )

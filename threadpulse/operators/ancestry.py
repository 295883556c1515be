"""Traverse parent-child hierarchies of any depth using pointer jumping.

Each iteration replaces a node's pointer with its target's pointer, which at least doubles the distance covered, so
a chain of a million nodes needs at most twenty iterations. Nodes that have reached their root are removed from the
working set, so later iterations process less data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if, expr

from threadpulse.operators.relational import union
from threadpulse.storage.scratch import materialize_with_metrics

# Up to BROADCAST_ROWS ancestors (four numbers each) are broadcast. A hop then needs no shuffle, so each iteration
# follows BROADCAST_HOPS pointers. Larger inputs fall back to a shuffle join with one hop per iteration.
BROADCAST_ROWS = 1_000_000
BROADCAST_HOPS = 7

# Used to coalesce the working set into fewer tasks and files as it shrinks.
MIN_ROWS_PER_TASK = 20_000


def _join_ancestors(
    nodes: DataFrame, ancestors: DataFrame, use_broadcast: bool
) -> tuple[DataFrame, list[str]]:
    """Join ``nodes``, aliased ``start``, to successive ancestors. Return the joined DataFrame and the hop aliases."""
    hops = [f"hop{i}" for i in range(BROADCAST_HOPS if use_broadcast else 1)]
    # Rebalancing gives each side its own exchange, so AQE can split partitions skewed by a parent with many children.
    ancestors = broadcast(ancestors) if use_broadcast else ancestors.hint("rebalance")
    joined = nodes.alias("start")
    for previous, hop in zip(["start", *hops], hops):
        joined = joined.join(
            ancestors.alias(hop), expr(f"{hop}.node = {previous}.up"), "left"
        )
    return joined, hops


def propagate_root_labels(
    nodes: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Propagate each root's label to every node in its tree.

    ``nodes`` has a unique ``node``; ``up``, its parent among the nodes, null for roots; and ``label``, which is
    null except for roots. Other columns pass through. In the result, ``depth`` starts at 1 for roots, and
    ``up`` is null unless the node is in a cycle or descends from one, in which case it has no label.
    """
    passthrough_columns = [
        name for name in nodes.columns if name not in ("up", "label")
    ]
    metric_exprs = {
        "rows": count("*"),
        "open": count("up"),
        "deepest": expr("max(IF(up IS NULL, depth, NULL))"),
    }
    working_set, metrics = materialize_with_metrics(
        nodes.selectExpr("*", "1L AS depth", "false AS delivered"), **metric_exprs
    )
    resolved_dfs, covered_depth = [], 1
    # Depths are contiguous: if no resolved node is at covered_depth, all remaining nodes lead to cycles.
    while metrics["open"] and metrics["deepest"] == covered_depth:
        resolved_dfs.append(working_set.where("up IS NULL AND NOT delivered"))
        unresolved = working_set.where("up IS NOT NULL")
        # Only referenced nodes can be traversed, so the unresolved count bounds the size of the ancestor table.
        use_broadcast = metrics["open"] <= broadcast_rows
        ancestor_ids = unresolved.selectExpr("up AS node")
        ancestors = working_set.select("node", "up", "label", "depth")
        ancestors = ancestors.join(
            broadcast(ancestor_ids) if use_broadcast else ancestor_ids.distinct(),
            "node",
            "semi",
        )
        joined, hops = _join_ancestors(unresolved, ancestors, use_broadcast)
        updated = joined.selectExpr(
            *(f"start.{name}" for name in passthrough_columns),
            f"{hops[-1]}.up",
            f"coalesce({', '.join(f'{hop}.label' for hop in hops)}) AS label",
            f"start.depth + {' + '.join(f'coalesce({hop}.depth, 0)' for hop in hops)} AS depth",
            "false AS delivered",
        )
        resolved_ancestors = ancestors.where("up IS NULL").selectExpr(
            "*", "true AS delivered"
        )
        num_partitions = metrics["rows"] // MIN_ROWS_PER_TASK + 1
        working_set, metrics = materialize_with_metrics(
            union([updated, resolved_ancestors]).coalesce(num_partitions),
            **metric_exprs,
        )
        covered_depth *= len(hops) + 1
    return union([*resolved_dfs, working_set.where("NOT delivered")]).drop("delivered")


def find_cycle_representatives(
    nodes: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the minimum ``node`` of each cycle. Every ``up`` must reference a node in ``nodes``.

    Each node tracks its minimum ancestor until convergence. A cycle's representative is its own minimum ancestor.
    """
    metric_exprs = {"rows": count("*"), "changed": count_if("changed")}
    working_set, metrics = materialize_with_metrics(
        nodes.selectExpr("node", "up", "up AS low", "true AS changed"), **metric_exprs
    )
    while metrics["changed"]:
        joined, hops = _join_ancestors(
            working_set,
            working_set.select("node", "up", "low"),
            metrics["rows"] <= broadcast_rows,
        )
        min_ancestor = f"least(start.low, {', '.join(f'{hop}.low' for hop in hops)})"
        updated = joined.selectExpr(
            "start.node",
            f"{hops[-1]}.up",
            f"{min_ancestor} AS low",
            f"{min_ancestor} < start.low AS changed",
        )
        working_set, metrics = materialize_with_metrics(updated, **metric_exprs)
    return working_set.where("low = node").select("node")

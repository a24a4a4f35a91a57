"""Resolve root nodes in parent-child hierarchies of any depth."""

from pyspark.sql import DataFrame

from tillbook.operators.columns import project, union_by_name
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and its distance in ``hops``, given one (node, parent) row per node.

    A node is a root if its parent is null, itself or unknown. Both columns are null for nodes that
    are part of a cycle or lead into one.

    This uses pointer jumping: each iteration advances every unresolved node to its target's target,
    doubling the distance covered, so a chain of a million edges takes twenty iterations. Resolved nodes
    are written once and then only serve as targets. If an iteration resolves no nodes, the remaining
    ones can never reach a root, because a longer chain also has nodes at every shorter distance.
    """
    flagged_edges = skew_join(
        edges, project(edges, parent="node", parent_exists="true"), "parent"
    )
    is_root = "(parent_exists IS NULL OR parent = node)"
    pointers = materialise(
        project(
            flagged_edges,
            "node",
            target=f"IF({is_root}, node, parent)",
            hops=f"IF({is_root}, 0L, 1L)",
            done=is_root,
        )
    )
    resolved_dfs = []
    previous_unresolved_count = None
    while True:
        resolved_dfs.append(pointers.filter("done"))
        unresolved_df = pointers.filter("NOT done")
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        previous_unresolved_count = unresolved_count
        next_pointers = project(
            union_by_name([*resolved_dfs, unresolved_df]),
            "done",
            target="node",
            beyond="target",
            further="hops",
        )
        joined_df = skew_join(
            unresolved_df.drop("done"), next_pointers, "target", "inner"
        )
        pointers = materialise(
            project(joined_df, "node", "done", target="beyond", hops="hops + further")
        )
    return project(
        union_by_name([*resolved_dfs, unresolved_df]),
        "node",
        root="IF(done, target, NULL)",
        hops="IF(done, hops, NULL)",
    )

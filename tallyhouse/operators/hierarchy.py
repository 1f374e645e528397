"""Hierarchy operators for a forest of any depth, stored as an ``(id, parent_id)`` adjacency list.

Traversal uses pointer jumping. Every internal node (a node with children) points to the highest
ancestor reached so far. Each iteration replaces that pointer with the ancestor's own, doubling the
distance covered: twenty levels take five iterations and a million take twenty. Each iteration is
materialized to a scratch table, and only unresolved nodes advance in the next one. The leaves,
which are most of the nodes, are joined to their parent's result once at the end.

Ids are unique and non-null. A root has a null ``parent_id``. An ancestor chain may also end at a
missing parent or enter a cycle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_all
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class _PathAggregate:
    """An aggregate over a path: a per-node value and a function that merges upper and lower segments."""

    own: Column
    combine: Callable[[Column, Column], Column]


class _PointerJumping:
    """Iteratively resolve each internal node to the end of its ancestor chain, if the chain terminates.

    In iteration ``k``, ``_top`` is the ancestor ``_steps`` levels above a node, and ``_steps`` is ``2**k``
    unless the chain terminated earlier. ``_rooted`` is true if it terminated at a root. ``_trail``
    aggregates the path from the node up to ``_top``, which is included only once the chain terminates.

    A missing parent is treated as an internal node that terminates its chain and has a null ``_trail``.
    """

    def __init__(self, nodes: DataFrame, path_agg: _PathAggregate | None = None):
        self._nodes, self._trail = nodes, path_agg
        self._carried = ["_top", "_steps", "_rooted", *(["_trail"] if path_agg else [])]
        self.passes: list[DataFrame] = []
        self.reach = self.climbing_count = 0

        should_continue = self._add_pass(self._first_step(nodes))
        while should_continue:
            should_continue = self.double()

    def _first_step(self, nodes: DataFrame) -> DataFrame:
        has_parent = F.col("parent_id").isNotNull()
        parents = (
            nodes.filter(has_parent)
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.count("*").alias("children"))
        )
        existing_nodes = nodes.withColumns(
            {
                "_rooted": ~has_parent,
                **({"_trail": self._trail.own} if self._trail else {}),
            }
        )
        initial_state = {
            "_top": F.coalesce("parent_id", "id"),
            "_steps": has_parent.cast("bigint"),
            "_rooted": F.coalesce("_rooted", F.lit(False)),
        }
        return (
            parents.join(existing_nodes, "id", "left")
            .withColumns(initial_state)
            .select("id", "children", *self._carried)
        )

    def _add_pass(self, df: DataFrame) -> bool:
        """Materialize an iteration and return whether any unresolved chain may still terminate."""
        self.reach = 2 ** len(self.passes)
        self.passes.append(materialize(df, "hierarchy"))
        counts = (
            F.count_if(F.col("_steps") == steps)
            for steps in (self.reach, self.reach - 1)
        )
        self.climbing_count, frontier_count = self.passes[-1].agg(*counts).first()
        # Any longer terminating chain must pass through a node that resolved at exactly reach - 1 steps.
        return self.climbing_count > 0 and frontier_count > 0

    def double(self) -> bool:
        """Run one more iteration and return whether another could resolve more chains."""
        all_pointers = union_all(
            [*self._ended_by_pass()[:-1], self.passes[-1].select("id", *self._carried)]
        )
        ancestors = all_pointers.toDF(
            "_top", *(f"_upper{name}" for name in self._carried)
        )
        next_state = [
            F.col("_upper_top").alias("_top"),
            (F.col("_steps") + F.col("_upper_steps")).alias("_steps"),
            F.col("_upper_rooted").alias("_rooted"),
        ]
        if self._trail:
            next_state.append(
                self._trail.combine(F.col("_upper_trail"), F.col("_trail")).alias(
                    "_trail"
                )
            )
        return self._add_pass(
            lookup(self.climbing(), ancestors, "_top", "inner").select(
                "id", *next_state
            )
        )

    def jumps(self) -> list[tuple[int, DataFrame]]:
        """Return each distance 1, 2, 4, ... with the internal nodes that have an ancestor at that distance."""
        return [
            (2**k, df.filter(F.col("_steps") == 2**k))
            for k, df in enumerate(self.passes)
        ]

    def climbing(self) -> DataFrame:
        """Return the unresolved internal nodes, whose chain has not terminated."""
        return self.passes[-1].filter(F.col("_steps") == self.reach)

    def _ended_by_pass(self) -> list[DataFrame]:
        return [
            df.filter(F.col("_steps") < 2**k).select("id", *self._carried)
            for k, df in enumerate(self.passes)
        ]

    def ended(self) -> DataFrame:
        """Return the internal nodes whose chain terminated at a root or a missing parent."""
        return union_all(self._ended_by_pass())

    def placed(self) -> DataFrame:
        """Return all nodes at or below a root, with their ``level`` and optional path aggregate ``_trail``."""
        nodes, path_agg = self._nodes, self._trail
        parents = self.ended().filter("_rooted").withColumnRenamed("id", "parent_id")
        is_root = F.col("parent_id").isNull()
        new_columns = {
            "level": F.when(is_root, 0).otherwise(F.col("_steps") + 1).cast("int")
        }
        if path_agg:
            new_columns["_trail"] = F.when(is_root, path_agg.own).otherwise(
                path_agg.combine(F.col("_trail"), path_agg.own)
            )
        reachable_nodes = lookup(nodes, parents, "parent_id").filter(
            is_root | F.col("_rooted")
        )
        return reachable_nodes.withColumns(new_columns).select(
            *nodes.columns, *new_columns
        )


def compute_levels(nodes: DataFrame) -> DataFrame:
    """Return the nodes at or below a root with an added ``level`` column, which is 0 for a root."""
    return _PointerJumping(nodes).placed()


def build_paths(nodes: DataFrame, label_col: str, separator: str) -> DataFrame:
    """Like ``compute_levels``, but also add ``path``: the labels joined from the root down, or null if any is null."""
    path_agg = _PathAggregate(
        F.col(label_col), lambda upper, lower: F.concat(upper, F.lit(separator), lower)
    )
    return _PointerJumping(nodes, path_agg).placed().withColumnRenamed("_trail", "path")


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure ``(id, ancestor_id, distance)`` for all nodes below a root."""
    path_agg = _PathAggregate(
        F.array("id"), lambda upper, lower: F.concat(lower, upper)
    )
    closure = (
        _PointerJumping(nodes, path_agg)
        .placed()
        .select("id", F.posexplode("_trail").alias("distance", "ancestor_id"))
    )
    return closure.filter(F.col("distance") > 0).select("id", "ancestor_id", "distance")


def compute_subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Return ``(id, children, descendants, height)`` for each node at or below a root.

    Every internal node propagates its running totals to its ancestors 1, 2, 4, ... levels up, in turn.
    Each distance has a unique binary decomposition, so every ancestor counts a node's children
    exactly once, without building the transitive closure.
    """
    traversal = _PointerJumping(nodes)
    totals = traversal.passes[0].select(
        "id",
        "children",
        F.col("children").alias("descendants"),
        F.lit(1).alias("height"),
    )
    is_propagated = F.col("jumped") == 1
    for distance, pointers in traversal.jumps():
        totals = (
            totals.join(pointers.select("id", "_top"), "id", "left")
            .select(
                "children",
                "descendants",
                "height",
                F.posexplode(F.array("id", "_top")).alias("jumped", "id"),
            )
            .filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(
                F.sum(F.when(~is_propagated, F.col("children"))).alias("children"),
                F.sum("descendants").alias("descendants"),
                F.max(
                    F.col("height") + F.when(is_propagated, distance).otherwise(0)
                ).alias("height"),
            )
        )
    return (
        traversal.placed()
        .select("id")
        .join(totals, "id", "left")
        .fillna(0, ["children", "descendants", "height"])
    )


def _find_cycle_candidates(traversal: _PointerJumping) -> DataFrame:
    """Return the unresolved nodes that are the pointer target of an unresolved node."""
    unresolved = traversal.climbing()
    return unresolved.join(
        unresolved.select(F.col("_top").alias("id")).distinct(), "id", "left_semi"
    )


def _cycles_are_resolved(traversal: _PointerJumping) -> bool:
    """Return whether the candidates are exactly the cycle members and each holds its cycle's minimum id.

    This holds once the jump distance is at least the number of unresolved nodes. It also holds if
    every candidate is the target of a candidate with the same minimum id: the pointers then form a
    permutation of the candidates, which happens only on cycles.
    """
    if traversal.reach >= traversal.climbing_count:
        return True
    candidates = _find_cycle_candidates(traversal).select(
        "id", "_top", "_trail.smallest"
    )
    targets = candidates.select(F.col("_top").alias("id"), "smallest").distinct()
    return candidates.join(targets, ["id", "smallest"], "left_anti").isEmpty()


def find_detached_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``(id, cause, break_id)`` for each node that is not reachable from a root.

    For the cause ``missing_parent``, ``break_id`` is the node whose parent does not exist. For
    ``in_cycle`` and ``below_cycle``, it is the minimum id in the cycle.
    """

    def build_state(min_id: Column, top_id: Column) -> Column:
        return F.struct(min_id.alias("smallest"), top_id.alias("uppermost"))

    def merge_states(upper: Column, lower: Column) -> Column:
        return build_state(
            F.least(upper.smallest, lower.smallest),
            F.coalesce(upper.uppermost, lower.uppermost),
        )

    traversal = _PointerJumping(
        nodes, _PathAggregate(build_state(F.col("id"), F.col("id")), merge_states)
    )
    while not _cycles_are_resolved(traversal):
        traversal.double()

    cycle_members = _find_cycle_candidates(traversal).select(
        "id", F.col("_trail.smallest").alias("break_id")
    )
    orphaned = (
        traversal.ended()
        .filter(~F.col("_rooted"))
        .select("id", F.col("_trail.uppermost").alias("break_id"))
    )
    in_or_below_cycle = lookup(
        traversal.climbing(),
        cycle_members.withColumnRenamed("id", "_top"),
        "_top",
        "inner",
    )
    parents = union_all(
        [
            orphaned.withColumn("cause", F.lit("missing_parent")),
            in_or_below_cycle.select(
                "id", "break_id", F.lit("below_cycle").alias("cause")
            ),
        ]
    )
    return (
        lookup(
            nodes,
            materialize(parents, "hierarchy").withColumnRenamed("id", "parent_id"),
            "parent_id",
            "inner",
        )
        .join(
            cycle_members.select("id", F.lit("in_cycle").alias("own_cause")),
            "id",
            "left",
        )
        .select(
            "id",
            F.coalesce("own_cause", "cause").alias("cause"),
            F.coalesce("break_id", "id").alias("break_id"),
        )
    )

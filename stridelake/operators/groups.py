"""Detect groups of sessions that ran together.

A slot is a (map cell, clock minute) pair. Two sessions are linked if they share slots in two different
minutes, and a group is a connected component of those links. Comparing all sessions in a slot pairwise
would be quadratic at a mass start, so links are found in two steps that avoid it:

1. Sessions with the same slot transition between consecutive minutes are connected to a node for that
   transition. This is linear and yields initial components ("packs") of any size.
2. Only a slot with outsiders (sessions outside its largest pack) can add a link. Such a link is a
   4-cycle of two sessions and two slots, which is found from its highest-degree vertex (Chiba and
   Nishizeki, 1985). Members of the largest pack are never compared with each other, so a bystander
   at a race costs one comparison per runner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from stridelake.functions.times import period_number
from stridelake.operators.components import connected_components
from stridelake.operators.skew import lookup_join, salted_join
from stridelake.scratch import materialize

_SLOT = ["minute", "cell_row", "cell_col"]


def find_session_groups(fixes: DataFrame) -> DataFrame:
    """Return the group id (the smallest member session id) and group size of each session with timestamped fixes."""
    distinct_visits = (
        fixes.withColumn("minute", period_number("ts", 60))
        .select("session_id", *_SLOT)
        .distinct()
    )
    visits = materialize(distinct_visits, "visits").withColumn(
        "visit", xxhash64("session_id", *_SLOT)
    )

    shared_visits = materialize(_filter_shared_slots(visits), "shared")
    packs = connected_components(_build_transition_edges(shared_visits))
    labelled_visits = lookup_join(
        shared_visits.withColumn("node", _session_node()),
        packs,
        ["node"],
        "visit",
        "left",
    )
    labelled_visits = labelled_visits.select(
        *shared_visits.columns, coalesce("component", "node").alias("pack")
    )
    candidate_visits = materialize(_with_outsider_flags(labelled_visits), "unsettled")

    groups = packs
    if not candidate_visits.isEmpty():
        groups = connected_components(
            packs.toDF("a", "b").unionByName(_build_cycle_edges(candidate_visits))
        )
    return _assign_group_ids(visits.select("session_id").distinct(), groups)


def _session_node(session_id: str = "session_id") -> Column:
    return concat(lit("session "), session_id)


def _slot_pair_node(*slots: str) -> Column:
    """Build the node id for a pair of slots in different minutes. All sessions adjacent to this node are linked."""
    return concat_ws(
        " ", lit("slots"), *(f"{slot}.{name}" for slot in slots for name in _SLOT)
    )


def _filter_shared_slots(visits: DataFrame) -> DataFrame:
    """Keep only visits to slots with more than one visit."""
    shared_slots = visits.groupBy(*_SLOT).count().where(col("count") > 1)
    return salted_join(visits, shared_slots.select(*_SLOT), _SLOT, "visit", "left_semi")


def _with_outsider_flags(visits: DataFrame) -> DataFrame:
    """Keep visits to slots with multiple packs, adding the slot's `outsiders` count and an `is_outsider` flag."""
    slot_stats = (
        visits.groupBy(*_SLOT, "pack")
        .count()
        .groupBy(*_SLOT)
        .agg(
            F.max(struct("count", "pack"))["pack"].alias("largest_pack"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    candidates = salted_join(
        visits, slot_stats.where(col("outsiders") > 0), _SLOT, "visit"
    )
    return candidates.withColumn(
        "is_outsider", col("pack") != col("largest_pack")
    ).drop("pack", "largest_pack")


def _build_transition_edges(visits: DataFrame) -> DataFrame:
    """Connect each session to its slot transitions between consecutive minutes, using the smallest slot per minute."""
    slot = struct(*_SLOT)
    is_source = col("back") == 0
    return (
        visits.withColumn("back", explode(lit([0, 1])))
        .groupBy("session_id", col("minute") - col("back"))
        .agg(
            F.min(when(is_source, slot)).alias("source"),
            F.min(when(~is_source, slot)).alias("target"),
        )
        .dropna(subset=["source", "target"])
        .select(
            _session_node().alias("a"), _slot_pair_node("source", "target").alias("b")
        )
    )


def _paths(visits: DataFrame) -> DataFrame:
    """Enumerate two-hop paths `top` -> `side` -> `bottom` in which `top` ranks highest by degree (`busyness`).

    Every 4-cycle consists of two such paths with the same endpoints. A vertex is either a session or a slot.
    """
    visit_counts = visits.groupBy("session_id").agg(count("*").alias("session_visits"))
    visits = materialize(
        salted_join(visits, visit_counts, ["session_id"], "visit"), "visits"
    )

    null_slot = (lit(None).cast("long").alias(name) for name in _SLOT)
    null_session = lit(None).cast("string").alias("session_id")
    session = struct(col("session_visits").alias("busyness"), "session_id", *null_slot)
    slot = struct(col("outsiders").alias("busyness"), null_session, *_SLOT)

    def build_hop(side: Column, bottom: Column, to_insider: Column) -> Column:
        return struct(
            side.alias("side"), bottom.alias("bottom"), to_insider.alias("to_insider")
        )

    directed_hops = array(
        build_hop(session, slot, lit(False)),
        build_hop(slot, session, ~col("is_outsider")),
    )
    second_hops = visits.select("visit", inline(directed_hops))
    # Only paths that start at an outsider may continue to a member of the slot's largest pack.
    insider_flags = when(
        col("is_outsider") & (session > slot), lit([False, True])
    ).otherwise(lit([False]))
    first_hops = visits.select(
        greatest(session, slot).alias("top"),
        least(session, slot).alias("side"),
        explode(insider_flags).alias("to_insider"),
    )
    return salted_join(second_hops, first_hops, ["side", "to_insider"], "visit").where(
        col("bottom") < col("top")
    )


def _build_cycle_edges(visits: DataFrame) -> DataFrame:
    """Build edges that cover every cross-pack link in `visits` without connecting unlinked sessions."""
    paths = _paths(visits)
    # Session -> slot -> session paths: the sessions are linked if their shared slots span at least two minutes.
    session_edges = (
        paths.where(col("top.session_id").isNotNull())
        .groupBy(
            _session_node("top.session_id").alias("a"),
            _session_node("bottom.session_id").alias("b"),
        )
        .agg((F.min("side.minute") < F.max("side.minute")).alias("linked"))
        .where("linked")
        .select("a", "b")
    )
    # Slot -> session -> slot paths across different minutes: all sessions with the same slot pair are linked.
    slot_pair_edges = paths.where(col("top.minute") != col("bottom.minute")).select(
        _session_node("side.session_id").alias("a"),
        _slot_pair_node("top", "bottom").alias("b"),
    )
    return session_edges.unionByName(slot_pair_edges)


def _assign_group_ids(sessions: DataFrame, groups: DataFrame) -> DataFrame:
    members = sessions.withColumn("node", _session_node()).join(groups, "node", "left")
    members = materialize(
        members.select("session_id", coalesce("component", "node").alias("group")),
        "members",
    )
    group_stats = members.groupBy("group").agg(
        F.min("session_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, group_stats, ["group"], "session_id").select(
        "session_id", "group_id", "group_size"
    )

"""Documents dealt to shards by balanced label propagation, with DataFrame operations only.

Documents are linked through hubs: all members of a hub (say, a text that
several documents share) are neighbours of each other. Each round, the
members of a hub that have not settled move together to the shard that holds
most of them, as far as that shard has room; a hub that fits only partly goes
whole to a shard with room for it, and what is left tries again in the next
round. Documents without neighbours fill the gaps, so that
shard sizes differ by one row at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import checkpointed
from starloom.operators.keys import rank_globally


def _fill(rank: Column, room: list[int]) -> Column:
    """The shard of the row with this rank (from 1) when shards are filled in order; null beyond the room."""
    ends = [sum(room[: s + 1]) for s in range(len(room))]
    return F.coalesce(*[F.when(rank <= end, F.lit(s)) for s, end in enumerate(ends)])


def _numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows from 0 within each value of ``key``, which has a few values, by one distributed sort."""
    ranked = checkpointed(rank_globally(rows, [key, *order], "_rank"))
    first = ranked.groupBy(key).agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(first), key).withColumn(name, F.col("_rank") - F.col("_first")).drop("_rank", "_first")


def propagate_labels(members: DataFrame, room: list[int]) -> DataFrame:
    """Shards for linked rows: ``node`` (unique) and ``shard``, at most ``room[s]`` rows in shard s.

    ``members`` has a ``node`` and its ``hub``. A hub is split only when no
    shard has room for all of it. Shards with less than half of the largest
    room wait and large hubs go first, so a round settles everyone or at least
    halves the room of a shard; a few rounds do. A hub of any size is counted and moved
    in pieces by a distributed sort, never gathered in one task.
    """
    room = list(room)
    unsettled = checkpointed(members.select("node", "hub", F.pmod(F.xxhash64("node"), F.lit(len(room))).cast("int").alias("label")))
    settled = []
    while any(room) and not unsettled.isEmpty():
        open_shards = [s for s, left in enumerate(room) if 2 * left >= max(room)]
        label = F.col("label")
        if len(open_shards) < len(room):
            moved = F.element_at(F.array(*map(F.lit, open_shards)), (F.pmod(F.xxhash64("node"), F.lit(len(open_shards))) + 1).cast("int"))
            label = F.when(label.isin(open_shards), label).otherwise(moved)
        votes = unsettled.withColumn("label", label).groupBy("hub", "label").agg(F.count("*").alias("votes"))
        choice = votes.groupBy("hub").agg(F.max_by("label", F.struct("votes", F.xxhash64("hub", "label"))).alias("goal"), (-F.sum("votes")).alias("minus_size"))
        ranked = checkpointed(_numbered(unsettled.join(choice, "hub"), "goal", ["minus_size", "hub", "node"], "place"))
        ends = list(room)
        for row in ranked.groupBy("goal").agg(F.count("*").alias("n")).collect():
            room[row["goal"]] -= min(room[row["goal"]], row["n"])
        end = F.element_at(F.array(*map(F.lit, ends)), F.col("goal") + 1)
        spans = ranked.groupBy("goal", "hub").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        partly = spans.filter((F.col("first") < end) & (F.col("first") + F.col("n") > end)).collect()  # one for each shard at most
        for row in partly:
            room[row["goal"]] = ends[row["goal"]] - row["first"]
            ends[row["goal"]] = row["first"]
        whole, split = [], []
        for row in sorted(partly, key=lambda row: (-row["n"], row["goal"])):
            widest = room.index(max(room))
            if row["n"] <= room[widest]:
                whole.append(F.when(F.col("hub") == row["hub"], F.lit(widest)))
                room[widest] -= row["n"]
            else:
                split.append(row["goal"])
        for goal in split:
            ends[goal] += room[goal]
            room[goal] = 0
        end = F.element_at(F.array(*map(F.lit, ends)), F.col("goal") + 1)
        ranked = ranked.withColumn("shard", F.coalesce(*whole, F.when(F.col("place") < end, F.col("goal"))))
        settled.append(ranked.filter("shard is not null").select("node", "shard"))
        unsettled = ranked.filter("shard is null").select("node", "hub", "label")
    return reduce(DataFrame.unionByName, settled) if settled else unsettled.select("node", F.col("label").alias("shard"))


def assign_shards(rows: DataFrame, link_cols: list[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    Rows that agree in all ``link_cols`` (nulls count as equal) are
    neighbours; such groups stay in one shard unless none has room for all of it. Shard
    sizes differ by at most one row. Repeated rows are placed one by one. An
    empty table gives an empty result. Columns called ``shard`` or ``slot``
    are replaced.
    """
    rows = checkpointed(
        rows.drop("shard", "slot").withColumns({"_node": F.monotonically_increasing_id(), "_hub": F.xxhash64(*link_cols)})
    )
    total = rows.count()
    targets = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = rows.groupBy("_hub").agg(F.count("*").alias("_n"))
    hubs = sizes.filter("_n > 1").select("_hub")
    linked = rows.join(hubs, "_hub", "left_semi").select(F.col("_node").alias("node"), F.col("_hub").alias("hub"))
    placed = checkpointed(propagate_labels(linked, targets))
    taken = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    left = rows.select(F.col("_node").alias("node")).join(placed, "node", "left_anti")
    gaps = [target - taken.get(s, 0) for s, target in enumerate(targets)]
    filled = rank_globally(left, ["node"], "rank").select("node", _fill(F.col("rank"), gaps).alias("shard"))
    labels = _numbered(placed.unionByName(filled), "shard", ["node"], "slot")
    return rows.join(labels.withColumnRenamed("node", "_node"), "_node").drop("_node", "_hub")


def cut_links(sharded: DataFrame, link_cols: list[str]) -> DataFrame:
    """One row: ``linked`` rows, and ``cut`` ones that lie outside the main shard of their group."""
    per = sharded.groupBy(*link_cols, "shard").agg(F.count("*").alias("n"))
    groups = per.groupBy(*link_cols).agg(F.sum("n").alias("all"), F.max("n").alias("main")).filter("`all` > 1")
    return groups.agg(F.coalesce(F.sum("all"), F.lit(0)).alias("linked"), F.coalesce(F.sum(F.col("all") - F.col("main")), F.lit(0)).alias("cut"))

"""Balanced sharding of linked documents by label propagation, in Spark operations only.

Documents with equal texts are linked.  Large groups are placed first, each in a
shard with room for it; only a group that fits into no shard is split, into parts
that fill shards.  The other documents start in shards drawn from their ids, in
proportion to the room left.  In each round, a group of linked documents asks to
move to the shard that already holds most of it, and shards accept groups up to a
quota.  Groups that are still scattered then share out the room that is left.  At
the end documents are numbered in the order of their shards and cut into equal
runs: the number of rows differs by at most one between shards, and at most one
group is cut at each boundary.

Missing texts are linked with each other and have size 1.  Repeated rows are
separate documents of one group.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorstats.llm.common import whole_text, written
from sensorstats.operators.reshape import number_rows
from sensorstats.sources.tables import read_table

#: A linked group larger than this fraction of a shard is placed before all others.
PART_OF_SHARD = 64
#: Moves are admitted in this many random slices per shard.
_SLICES = 1024


def packed(groups: Sequence[tuple[int, int]], shards: int, total: int) -> tuple[list[dict], list[int]]:
    """Places for groups (group, members), the largest first, and the room then left in each shard.

    A place is a range of a group's members and their shard.
    A group goes whole into the fullest shard with room for it.  One that fits
    nowhere fills the emptiest shards until the rest of it fits.
    """
    room = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    places = []
    for group, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < members:
            fitting = [k for k in range(shards) if room[k] >= members - start]
            shard = min(fitting, key=lambda k: (room[k], k)) if fitting else max(range(shards), key=lambda k: (room[k], -k))
            end = min(members, start + room[shard])
            places.append({"large": group, "members": members, "first": start, "end": end, "home": shard})
            room[shard] -= end - start
            start = end
    return places, room


def drawn_shard(room: Sequence[int]) -> Column:
    """A shard drawn from the document's id, in proportion to the shards' room."""
    *bounds, whole = accumulate(room)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(max(whole, 1)))
    return sum(((draw >= b).cast("int") for b in bounds), F.lit(0))


def linked_parts(docs: DataFrame, shards: int, total: int) -> DataFrame:
    """Add ``home``, the shard of documents in large groups, and for all documents ``part`` and their first ``shard``."""
    limit = max(1, total // (shards * PART_OF_SHARD))
    sizes = docs.groupBy("group").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > limit)
    large = [(r["group"], r["members"]) for r in sizes.collect()]  # few rows: about shards * PART_OF_SHARD at most
    places, room = packed(large, shards, total)
    kind = "array<struct<large: bigint, members: bigint, first: bigint, end: bigint, home: int>>"
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(places)), kind)))
    member = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members"))
    own = (F.col("group") == F.col("large")) & (member >= F.col("first")) & (member < F.col("end"))
    found = docs.join(F.broadcast(table), own, "left").drop("large", "members", "first", "end")
    part = F.xxhash64("group", F.coalesce("home", F.lit(-1)))
    return found.withColumn("part", part).withColumn("shard", F.coalesce("home", drawn_shard(room)))


def propagate(parts: DataFrame, shards: int, total: int, rounds: int = 3, slack: float = 1.02) -> DataFrame:
    """Move linked parts towards the shard that holds most of them; returns every part and its one shard.

    ``parts`` counts the members of each part in each shard.  A shard admits
    incoming parts, in random slices, while its quota lasts.  Parts refused to
    the end are laid, slice by slice, into the room that the others leave.
    """
    fair = total / shards
    quota = F.lit(slack * fair + 3 * fair**0.5)  # the first, random shards already differ by about a square root
    for turn in range(rounds):
        most = F.max_by(F.col("shard"), F.struct(F.col("members"), F.xxhash64("part", "shard", F.lit(turn))))
        wishes = parts.groupBy("part").agg(
            most.alias("to"), F.sum("members").alias("all"), F.max("members").alias("there"), F.count("*").alias("spread")
        )
        wishes = wishes.filter("spread > 1").withColumn("slice", F.pmod(F.xxhash64("part", F.lit(turn + 7)), F.lit(_SLICES)))
        load = parts.groupBy("shard").agg(F.sum("members").alias("load"))
        leaving = (
            parts.join(wishes.select("part", "to"), "part").filter("shard <> to")
            .groupBy("shard").agg(F.sum("members").alias("leaving"))
        )
        room = load.join(leaving, "shard", "left").select(
            F.col("shard").alias("to"), (quota - F.col("load") + F.coalesce("leaving", F.lit(0))).alias("room")
        )
        arriving = wishes.groupBy("to", "slice").agg(F.sum(F.col("all") - F.col("there")).alias("arriving"))
        admitted = (
            arriving.withColumn("upto", F.sum("arriving").over(Window.partitionBy("to").orderBy("slice")))
            .join(room, "to").filter("upto <= room").select("to", "slice")
        )
        accepted = wishes.join(admitted, ["to", "slice"]).select("part", "to")
        parts = (
            parts.join(accepted, "part", "left")
            .groupBy("part", F.coalesce("to", "shard").alias("shard")).agg(F.sum("members").alias("members"))
        )
        parts = written(parts, "sharding-round")
    slice_ = F.pmod(F.xxhash64("part", F.lit(-1)), F.lit(_SLICES))
    whole = parts.groupBy("part").agg(F.max("shard").alias("shard"), F.count("*").alias("spread"), F.sum("members").alias("members"))
    whole = whole.withColumn("slice", F.when(F.col("spread") > 1, slice_))
    loads = whole.groupBy("slice", F.when(F.col("spread") == 1, F.col("shard")).alias("shard")).agg(F.sum("members").alias("load"))
    loads = loads.collect()  # a row per shard and per slice at most
    settled = {r["shard"]: r["load"] for r in loads if r["slice"] is None}
    room = list(accumulate(max(0.0, fair - settled.get(k, 0)) for k in range(shards)))
    refused = {r["slice"]: r["load"] for r in loads if r["slice"] is not None}
    ends = accumulate(refused.get(i, 0) for i in range(_SLICES))
    scale = room[-1] / max(1, sum(refused.values()))
    homes = [min(shards - 1, bisect_right(room, (end - refused.get(i, 0) / 2) * scale)) for i, end in enumerate(ends)]
    return whole.select("part", F.coalesce(F.get(F.lit(homes), "slice"), "shard").alias("to"))


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard) to documents with ``doc_id`` and ``group``."""
    total = docs.count()
    docs = written(linked_parts(docs, shards, total), "sharding-parts")
    parts = docs.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("members"))
    homes = propagate(parts, shards, total)
    small = docs.filter("home IS NULL").join(homes, "part").withColumn("shard", F.col("to")).drop("to")
    settled = docs.filter("home IS NOT NULL").unionByName(small)
    # large groups stand in the middle of their shard, away from the cuts
    place = F.when(F.col("home").isNotNull(), 1).otherwise(F.pmod(F.xxhash64("part", F.lit(2)), F.lit(2)) * 2)
    numbered = number_rows(settled.withColumn("middle", place), ["shard", "middle", "group", "part", "doc_id"], "place")
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {max(total, 1)} + {shards - 1}) div {shards}")
    return (
        numbered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("place") - 1 - start)
        .drop("place", "part", "home", "middle")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts, copies of a text kept together."""
    text = whole_text()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    placed = balanced_shards(docs)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )

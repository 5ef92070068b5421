"""Placing rows in shards through a weighted tree of regions and racks, with built-in functions only.

At each level every child draws a number from a hash of the key and its own name, scaled by its weight, and the best
draw wins (Weil et al., 2006). A child's draws do not depend on its siblings, so a change of weights moves rows only
into, out of or within the subtrees that changed. A shard in a new region takes rows only into itself.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.tables import get_shuffle_partitions, unique_column_name
from newslake.operators.keys import lookup

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"
_SLICES_PER_PARTITION = 8


class Shard(NamedTuple):
    """A leaf of the tree. It receives rows in proportion to its ``weight``; 0 drains it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Shards of equal weight, numbered from 0, that fill one rack and one region after another."""
    racks = [number // shards_per_rack for number in range(shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """For regions, racks and shards in turn, the children of every parent. A child's target indexes the next level."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must be finite, not negative and not all zero")
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in sorted(layout):
            weights[shard[:depth]] += shard.weight
        targets = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(+weights)
        }
        children = [[] for _ in parents]
        for path, target in targets.items():
            children[parents[path[:-1]]].append(
                {"name": json.dumps(path), "weight": weights[path], "target": target}
            )
        levels.append(children)
        parents = targets
    return levels


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """The number of the shard for a key, which is hashed as text. Null is a key like any other."""

    def draw(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            -F.log(uniform) / child["weight"], child["target"].alias("target")
        )

    node = F.lit(0)
    for level in _build_tree_levels(layout):
        node = F.array_min(
            F.transform(
                F.from_json(F.lit(json.dumps(level)), _LEVEL_SCHEMA)[node], draw
            )
        )["target"]
    return node


def assign_shards(
    rows: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Slots follow a hash of the whole row, so a shard is read in a shuffled but repeatable order. They are numbered in
    slices of that hash, and each slice is shifted by the counts of those before it; no task sees a whole shard.

    Every row is placed, whatever nulls or texts it holds. Rows with equal keys, or with none, share a shard, and
    repeated rows get neighbouring slots. An empty table stays empty. Columns named ``shard`` and ``slot`` are
    replaced; others pass through.
    """
    order, part, before = (
        unique_column_name(rows, name) for name in ("order", "part", "before")
    )
    hashed = rows.withColumns(
        {
            order: F.xxhash64(F.struct("*").cast("string")),
            "shard": shard_for_key(F.col(key), layout),
        }
    )
    bits = max(
        1,
        math.ceil(
            math.log2(
                _SLICES_PER_PARTITION
                * get_shuffle_partitions(rows.sparkSession)
                / len(layout)
            )
        ),
    )
    sliced = hashed.withColumn(part, F.shiftright(order, 64 - bits))

    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy(part)) - F.col(
        "count"
    )
    # At most 2 ** bits rows per shard, whatever the size of the input.
    shifts = F.broadcast(
        sliced.groupBy("shard", part)
        .count()
        .select("shard", part, earlier.alias(before))
    )
    in_slice = F.row_number().over(
        Window.partitionBy("shard", part).orderBy(order, key)
    )
    numbered = lookup(sliced, shifts, ["shard", part]).withColumn(
        "slot", F.col(before) + in_slice - 1
    )
    return numbered.drop(order, part, before)


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write placed rows as Parquet under ``shard=N``. A shard's files, by name, hold its rows in slot order.

    Fails if the folder exists.
    """
    placed.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)

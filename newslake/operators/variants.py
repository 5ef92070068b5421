"""JSON values of which no field is declared: what fields they have, and a flat table of them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from newslake.operators.cleaning import union_batches
from newslake.schemas import LONG
from newslake.sources.folders import Scratch

# A path is a list of steps: this one to a list's entry, or a dot and a key to an object's member.
ARRAY_ELEMENT_STEP = "[]"
_LEVELS_PER_PASS = 8
_UNVISITED = "UNVISITED"
# Values nested more deeply than this stay variants in a flat table.
_MAX_TYPED_DEPTH = 12
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_SCALAR_TYPES = {
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "BIGINT": LONG,
    "DOUBLE": DoubleType(),
}


def _variant_type(value: str) -> Column:
    """A variant's own type, such as ``OBJECT`` or ``DECIMAL(3,1)``, without those of its parts."""
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def json_type(kind: str) -> Column:
    """The name that JSON has for a kind of value."""
    names = F.map_from_arrays(F.lit([*_JSON_TYPES]), F.lit([*_JSON_TYPES.values()]))
    return F.coalesce(names[F.col(kind)], F.lit("number"))


def _expand_children(nodes: DataFrame) -> DataFrame:
    """Replace each ``value`` by its parts. The first, or a row without a value, carries on what was ``seen``."""
    noted = F.array_append(
        "seen", F.struct("steps", _variant_type("value").alias("kind"))
    )
    parents = nodes.withColumn(
        "seen", F.when(F.isnotnull("value"), noted).otherwise(F.col("seen"))
    )
    parts = nodes.sparkSession.tvf.variant_explode_outer(F.col("value").outer()).toDF(
        "place", "key", "part"
    )
    return parents.lateralJoin(parts).selectExpr(
        "origin",
        f"if(part is null, null, array_append(steps, coalesce('.' || key, '{ARRAY_ELEMENT_STEP}'))) as steps",
        "part as value",
        "if(place > 0, array(), seen) as seen",
    )


def count_values_by_path(
    rows: DataFrame, origin: str, value: str, scratch: Scratch
) -> DataFrame:
    """The ``num_values`` of each ``kind`` at each path of ``steps`` in a variant column, per value of ``origin``.

    Every value counts, objects and lists too. A pass goes down several levels and counts them before it shuffles;
    only if values lie deeper still does another follow, over just those.
    """
    nodes = rows.selectExpr(
        f"{origin} as origin",
        "cast(array() as array<string>) as steps",
        f"{value} as value",
        "cast(array() as array<struct<steps: array<string>, kind: string>>) as seen",
    )
    passes = []
    while True:
        reached = reduce(
            lambda level, _: _expand_children(level), range(_LEVELS_PER_PASS), nodes
        )
        seen = F.expr(
            f"if(value is null, seen, array_append(seen, (steps, '{_UNVISITED}' as kind)))"
        )
        listed = reached.select(F.col("origin").alias(origin), F.inline(seen))
        passes.append(
            scratch.save(
                listed.groupBy(origin, "steps", "kind").agg(
                    F.count("*").alias("num_values")
                )
            )
        )
        if passes[-1].where(F.col("kind") == _UNVISITED).isEmpty():
            return union_batches(passes).where(F.col("kind") != _UNVISITED)
        nodes = scratch.save(
            reached.where("value is not null").withColumn("seen", F.slice("seen", 1, 0))
        )


@dataclass
class Shape:
    """The ``kinds`` of value found at a path, and the shapes of their parts by the step that leads to each."""

    kinds: set[str] = field(default_factory=set)
    parts: dict[str, "Shape"] = field(default_factory=dict)

    @classmethod
    def of(cls, paths: Iterable[tuple[Sequence[str], Iterable[str]]]) -> "Shape":
        """The shape of some paths, each with the kinds of ``count_values`` found there."""
        root = cls()
        for steps, kinds in sorted(paths):
            shape = reduce(
                lambda parent, step: parent.parts.setdefault(step, cls()),
                steps[:_MAX_TYPED_DEPTH],
                root,
            )
            shape.kinds |= (
                {_UNVISITED} if len(steps) > _MAX_TYPED_DEPTH else set(kinds) - {"VOID"}
            )
        return root

    @property
    def members(self) -> dict[str, "Shape"]:
        """The shapes of the objects' members, by key."""
        return {
            step[1:]: shape
            for step, shape in self.parts.items()
            if step != ARRAY_ELEMENT_STEP
        }

    def data_type(self) -> DataType:
        """The plainest type that holds all the values without loss, which is a variant if no other does."""
        if self.kinds == {"ARRAY"}:
            return ArrayType(self.parts.get(ARRAY_ELEMENT_STEP, Shape()).data_type())
        if self.kinds == {"OBJECT"}:
            has_column_names = (
                0
                < len(self.members)
                == len({key.lower() for key in self.members} - {""})
            )
            fields = [
                StructField(key, shape.data_type())
                for key, shape in self.members.items()
            ]
            return StructType(fields) if has_column_names else VariantType()
        if (
            len(self.kinds) <= 1
            and (kind := min(self.kinds, default="STRING")) in _SCALAR_TYPES
        ):
            return _SCALAR_TYPES[kind]
        if all(kind.startswith(("BIGINT", "DECIMAL")) for kind in self.kinds):
            numbers = [
                DataType.fromDDL(kind.replace("BIGINT", "DECIMAL(19,0)"))
                for kind in self.kinds
            ]
            scale = max(number.scale for number in numbers)
            precision = scale + max(
                number.precision - number.scale for number in numbers
            )
            return DecimalType(precision, scale) if precision <= 38 else VariantType()
        return VariantType()

    def flatten(
        self, value: Column, keys: tuple[str, ...] = ()
    ) -> Iterator[tuple[tuple[str, ...], Column]]:
        """The keys and the typed value of each field, with objects taken apart and lists left whole.

        A field that is only sometimes an object has a column of its own beside those of its members.
        """
        if self.kinds != {"OBJECT"} or not self.members:
            yield keys, value.try_cast(self.data_type())
        for key, shape in self.members.items():
            yield from shape.flatten(
                value.try_cast(StructType([StructField(key, VariantType())]))[key],
                (*keys, key),
            )

"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, each document occupies an interval of the cumulative sum of expected copy counts, shifted by a single
random offset. A document is sampled once per integer in its interval, so its copy count is the expected count rounded
up or down. Because documents are sorted by size, the sampled word count differs from the target by less than the
length of the longest document.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.columns import null_to_empty
from newslake.llm.tables import unique_column_name
from newslake.operators.keys import lookup
from newslake.operators.numbering import assign_sequential_ids
from newslake.sources.folders import Scratch, materialize

# Decimal sums are exact, so the sample does not depend on the order in which tasks aggregate them.
_DECIMAL_TYPE = "decimal(30, 15)"


def systematic_sample(
    df: DataFrame, stratum: str, order_by: Sequence[Column | str], seed: int = 0
) -> DataFrame:
    """Add a ``copies`` column sampled from each row's ``expected`` count, using one random offset per ``stratum``.

    A two-level prefix sum distributes strata of any size across the cluster: rows are range-partitioned by
    ``order_by`` and summed within each partition, and the partition totals give each partition's starting offset.
    Rows that tie in the ordering are treated as interchangeable.
    """
    part_col, start_col, end_col = (
        unique_column_name(df, name) for name in ("part", "start", "end")
    )
    partitioned = materialize(
        df.repartitionByRange(stratum, *order_by).withColumn(
            part_col, F.spark_partition_id()
        )
    )
    expected = F.coalesce(F.col("expected"), F.lit(0)).cast(_DECIMAL_TYPE)

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), stratum), F.lit(1 << 40)) / (1 << 40)
    ).cast(_DECIMAL_TYPE)
    prior_total = F.sum(end_col).over(
        Window.partitionBy(stratum).orderBy(part_col)
    ).cast(_DECIMAL_TYPE) - F.col(end_col)
    partition_totals = partitioned.groupBy(stratum, part_col).agg(
        F.sum(expected).cast(_DECIMAL_TYPE).alias(end_col)
    )
    partition_starts = partition_totals.select(
        stratum, part_col, (offset + prior_total).alias(start_col)
    )

    window = (
        Window.partitionBy(stratum, part_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col(start_col) + F.sum(expected).over(window).cast(_DECIMAL_TYPE)
    intervals = lookup(
        partitioned, materialize(partition_starts), [stratum, part_col]
    ).withColumn(end_col, running_total)
    copies = F.floor(F.col(end_col)) - F.floor(F.col(end_col) - expected)
    return intervals.withColumn("copies", copies.cast("long")).drop(
        part_col, start_col, end_col
    )


def _allocate_word_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate ``volume`` times the total word count by ``weight``, redistributing any excess over a source's cap.

    Uses water-filling: all uncapped sources get the same ``level`` of words per unit of weight, so each iteration
    needs only three sums.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            uncapped_weight
            and (volume * total_words - max_epochs * capped_words) / uncapped_weight
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with null last."""
    sources = docs.select("source").distinct()
    order_by = [F.asc_nulls_last("source")]
    indexed = assign_sequential_ids(
        sources, "place", order_by, Scratch(docs.sparkSession), after=-1
    )
    return indexed.select(
        "source",
        F.lit(list(cycle))[(F.col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix, without shuffling or persisting any text.

    A budget of ``volume`` times the corpus word count is split across sources by ``weights``, either a mapping or a
    DataFrame of ``source`` and ``weight``. Each source is capped at ``max_epochs`` epochs and its excess is
    redistributed to the others; if all sources are capped, the mix falls short of the budget. Returns ``doc_id``,
    ``source``, ``text_hash``, ``size`` in words, the source's ``source_size`` and ``target``, the ``expected`` and
    actual ``copies``, and the sampled word count (``taken``).

    A null source is treated like any other. Sources without a positive, finite weight are not sampled; if a source
    has several weights, the highest is used. Null or blank text has size 0 and no copies, and long text is counted in
    full. Every row is planned, including duplicates and rows with a null ID. Ties in size are broken by a hash, so
    the plan is deterministic for a given ``seed`` regardless of input partitioning. Empty input returns no rows.
    Other columns are ignored.
    """
    if not (0 <= volume < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "volume must not be negative, max_epochs must be positive, and both finite"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    valid_weights = weights.where((F.col("weight") > 0) & (F.col("weight") < math.inf))
    weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )

    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(r"\S+")).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        lookup(source_sizes, weights, ["source"], "left").fillna(0, ["weight"])
    )
    targets = _allocate_word_targets(sources, volume, max_epochs).drop("weight")

    doc_rates = lookup(doc_sizes, targets, ["source"]).selectExpr(
        "*", "if(size > 0, target / source_size, 0) as expected"
    )
    order_by = ["size", F.xxhash64(F.lit(seed), "doc_id", "text_hash"), "doc_id"]
    return systematic_sample(doc_rates, "source", order_by, seed).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, column: str = "epoch") -> DataFrame:
    """Replicate documents according to a ``plan_mix`` plan, numbering the copies from 1 in ``column``.

    Rows with the same ID, source and text are deduplicated to one arbitrary row, which receives all their copies.
    All input columns are preserved, except that an existing ``column`` is overwritten.
    """
    key_col = unique_column_name(docs, f"{column}_key")
    copies_col = unique_column_name(docs, f"{column}_copies")
    plan_by_key = plan.where("copies > 0").groupBy(
        F.struct("doc_id", "source", "text_hash").alias(key_col)
    )
    keyed = docs.withColumn(
        key_col, F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    )
    deduplicated = keyed.groupBy(key_col).agg(
        F.any_value(F.struct(docs["*"])).alias("row")
    )
    sampled = deduplicated.join(
        plan_by_key.agg(F.sum("copies").alias(copies_col)), key_col
    ).select("row.*", copies_col)
    return sampled.withColumn(column, F.explode(F.sequence(F.lit(1), copies_col))).drop(
        copies_col
    )

"""Rejecting text that is too short, too repetitive or unlike its language, with built-in functions only.

Each document has two histograms: of character classes, and of its language's common words. Both are compared with
the language's typical ones by Jensen-Shannon distance. Menus, shouting, symbol noise and keyword lists lie far from
prose in at least one of them.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.text import all_of
from newslake.llm.columns import bind, null_to_empty, split_words
from newslake.llm.tables import unique_column_name
from newslake.operators.keys import lookup
from newslake.sources.folders import materialize

# Most of any prose: white space and small letters. Listed singly, the Latin ones are matched by one table lookup.
_PLAIN_TEXT_PATTERN = (
    "[ \t\n\v\f\rabcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ]+"
)
# The character classes besides white space. What none of them matches counts as one more.
_CHARACTER_CLASSES = {
    "punctuation": r"""[.,;:'"…。、，\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}]""",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "emphasis": r"[!?¡¿！？]",
    "digits": r"\p{N}",
    "letters": r"[\p{L}\p{M}]",
}
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3
# A profile takes about a kilobyte.
_MAX_BROADCAST_PROFILES = 10_000


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep, and what the typical histograms are drawn from.

    A histogram of few observations strays from the typical one by chance. So each distance may exceed its limit by
    as much as ``chance_factor`` times the divergence expected at the document's length. A language's common words
    are its most used ones, of any length: articles, pronouns and the like, which do not depend on the topic.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.2
    chance_factor: float = 2.0
    common_words: int = 20
    min_profile_documents: int = 10


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_remainder(counts: Column, whole: Column) -> Column:
    return bind(
        counts,
        lambda known: F.concat(
            known, F.array(F.greatest(whole - _array_sum(known), F.lit(0.0)))
        ),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """From 0 for histograms in equal proportions to 1 for disjoint ones; null if either is null or all zero."""

    def shares(counts: Column) -> Column:
        return bind(
            counts,
            lambda bins: bind(
                _array_sum(bins),
                lambda n: F.transform(bins, lambda x: F.try_divide(x, n)),
            ),
        )

    def surprise(own: Column, other: Column) -> Column:
        return F.when(own == 0, 0.0).otherwise(own * F.log2(2 * own / (own + other)))

    terms = F.zip_with(
        shares(left), shares(right), lambda p, q: surprise(p, q) + surprise(q, p)
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _argsort_ngrams(words: Column) -> Column:
    """The position of the last word of every window, in an order that puts equal windows side by side."""
    count = F.greatest(F.size(words) - _REPEAT_NGRAM_SIZE + 1, F.lit(0))
    parts = [F.slice(words, first + 1, count) for first in range(_REPEAT_NGRAM_SIZE)]
    ends = F.slice(F.sequence(F.lit(0), F.size(words)), _REPEAT_NGRAM_SIZE, count)
    return F.sort_array(F.arrays_zip(*parts, ends.alias("end")))["end"]


def _count_repeated_words(words: Column, order: Column) -> Column:
    """The number of words in the windows that equal a neighbour in ``_window_order``."""

    def if_equal(one: Column, other: Column) -> Column:
        # Neighbours rarely end in the same word, so the first comparison rules out nearly all.
        places = [
            (one, other),
            *((one - back, other - back) for back in range(1, _REPEAT_NGRAM_SIZE)),
        ]
        equal = all_of(
            F.get(words, left).eqNullSafe(F.get(words, right)) for left, right in places
        )
        return F.when(equal, F.array(*(place for pair in places for place in pair)))

    following = F.slice(order, 2, F.size(order))
    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.zip_with(order, following, if_equal)))
        )
    )


def _count_duplicate_lines(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _join_language_profiles(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each row's profile. A saved table of profiles is broadcast if it has been counted and is small."""
    few = profiles.count() <= _MAX_BROADCAST_PROFILES
    return lookup(rows, F.broadcast(profiles) if few else profiles, ["lang"], "left")


def _version() -> Column:
    """Tells apart rows that share an id but could get different verdicts."""
    return F.xxhash64("text", "lang")


def _compute_metrics(
    docs: DataFrame, common: DataFrame, rules: QualityRules
) -> DataFrame:
    """The counts and both histograms of every row, beside its id, ``version`` and ``lang``, as a saved table.

    Saving them also keeps the optimizer from copying these costly expressions into later filters.
    """
    identity = ["doc_id", _version().alias("version"), F.col("lang").cast("string")]
    texts = docs.select(*identity, null_to_empty("text").alias("text"))
    rows = _join_language_profiles(
        texts, common.select("lang", F.array_join("common_words", ",").alias("common"))
    )
    words = F.col("words")
    left = ["unusual", *_CHARACTER_CLASSES]

    rows = rows.withColumn("unusual", F.regexp_replace("text", _PLAIN_TEXT_PATTERN, ""))
    for before, name in pairwise(left):
        rows = rows.withColumn(
            name, F.regexp_replace(before, f"{_CHARACTER_CLASSES[name]}+", "")
        )
    rows = rows.withColumns({"words": split_words("text"), "chars": F.length("text")})
    rows = rows.withColumns(
        {
            "order": _argsort_ngrams(words),
            "found": F.array_remove(
                F.transform(words, lambda word: F.find_in_set(word, "common")), 0
            ),
            "word_chars": F.length(F.concat_ws("", words)),
        }
    )

    *classes, other_letters = (
        F.length(before) - F.length(after) for before, after in pairwise(left)
    )
    letters = F.col("word_chars") - F.length("unusual") + other_letters
    uses = [
        F.size("found") - F.size(F.array_remove("found", place + 1))
        for place in range(rules.common_words)
    ]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(left[-1], F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(F.col("text")),
        "n_repeat_words": _count_repeated_words(words, F.col("order")),
    }
    measures = rows.select(
        *texts.drop("text").columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array(
            letters, F.col("chars") - F.col("word_chars"), *classes, F.length(left[-1])
        ).alias("character_counts"),
        F.array(*uses).cast("array<int>").alias("common_word_counts"),
    )
    return materialize(measures)


def _build_word_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Each language's ``common_words``, and the sums of their shares in its long documents as ``word_weights``."""
    # A one-row generator keeps the optimizer from splitting the text again for the filters below.
    split = docs.where("lang is not null").select(
        "lang", F.explode(F.array(split_words("text"))).alias("words")
    )
    weighted = split.where(F.size("words") >= max(rules.min_words, 1)).withColumn(
        "weight", 1 / F.size("words")
    )
    uses = weighted.select(
        F.col("lang").cast("string"), "weight", F.explode("words").alias("word")
    )
    # Testing the sum too keeps the pattern behind the aggregation, where it runs once per different word.
    is_word = F.when(F.col("weight") > 0, F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    totals = (
        uses.groupBy("lang", "word")
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
        .where(is_word)
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    )
    commonest = (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
        .groupBy("lang")
    )
    top = F.sort_array(F.collect_list(F.struct("rank", "word", "weight")))
    return materialize(
        commonest.agg(
            top["word"].alias("common_words"), top["weight"].alias("word_weights")
        )
    )


def _aggregate_profiles(
    measured: DataFrame, common: DataFrame, rules: QualityRules
) -> DataFrame:
    counts = F.col("character_counts")
    # Shares in steps of 1/10,000 have few values, which keeps an exact median small in every task.
    steps = F.transform(
        counts, lambda count: F.rint(F.try_divide(count * 1e4, _array_sum(counts)))
    )
    shares = measured.select(
        "lang", F.when(F.col("n_words") >= rules.min_words, steps).alias("steps")
    )
    medians = F.array(
        *(
            F.median(F.col("steps")[index]) / 1e4
            for index in range(len(_CHARACTER_CLASSES) + 2)
        )
    )
    enough = F.count("steps") >= max(rules.min_profile_documents, 1)
    pooled = shares.select(F.when(enough, medians)).scalar()
    own = F.when(enough & F.isnotnull("lang"), medians).alias("own")
    languages = (
        shares.groupBy("lang")
        .agg(own, F.count("steps").alias("documents"))
        .join(common, "lang", "left")
    )
    word_shares = F.transform(
        "word_weights", lambda weight: weight / F.col("documents")
    )
    profiles = languages.select(
        "lang",
        F.coalesce("own", pooled).alias("character_shares"),
        F.when(F.isnotnull("own"), F.col("common_words")).alias("common_words"),
        F.when(F.isnotnull("own"), _append_remainder(word_shares, F.lit(1.0))).alias(
            "word_shares"
        ),
    )
    return materialize(profiles)


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each ``lang``'s typical ``character_shares``, its ``common_words`` and their ``word_shares``.

    All documents of at least ``rules.min_words`` count. Character shares are medians, and every document has the
    same weight in the word shares, so a minority of junk barely moves either. Null, and a language with too few
    documents, get the character shares of the whole corpus and no common words.
    """
    common = _build_word_profiles(docs, rules)
    return _aggregate_profiles(_compute_metrics(docs, common, rules), common, rules)


def _exceeds_distance_limit(
    distance: str, limit: float, shares: str, rules: QualityRules
) -> Column:
    """Whether a distance exceeds its limit by more than chance explains at the document's number of words."""
    by_chance = F.try_divide(F.size(shares) - 1, 8 * math.log(2) * F.col("n_words"))
    return F.coalesce(
        F.col(distance) ** 2 > limit**2 + rules.chance_factor * by_chance, F.lit(False)
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, profiles: DataFrame | None
) -> DataFrame:
    common = _build_word_profiles(docs, rules) if profiles is None else profiles
    measured = _compute_metrics(docs, common, rules)
    rows = _join_language_profiles(
        measured,
        _aggregate_profiles(measured, common, rules) if profiles is None else profiles,
    )

    is_long = F.col("n_words") >= rules.min_words
    uses = _append_remainder(
        F.slice("common_word_counts", 1, F.array_size("common_words")), F.col("n_words")
    )
    histograms = {"character": F.col("character_counts"), "word": uses}
    distances = {
        name: jensen_shannon_distance(own, F.col(f"{name}_shares"))
        for name, own in histograms.items()
    }
    rows = rows.withColumns(
        {
            f"{name}_distance": F.when(is_long, distance)
            for name, distance in distances.items()
        }
    )
    failed = ~is_long | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    odd_characters = _exceeds_distance_limit(
        "character_distance", rules.max_character_distance, "character_shares", rules
    )
    odd_words = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, "word_shares", rules
    )
    return rows.withColumns(
        {"base_failed": failed, "kept": ~(failed | odd_characters | odd_words)}
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Measure every row's ``text`` and say whether it is ``kept``.

    With ``doc_id`` come ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words in three-word windows that occur twice). ``base_failed`` marks a text
    that is too short or repetitive; any other is kept unless its ``character_distance`` or ``word_distance`` is too
    large. ``profiles`` default to the ``language_profiles`` of the documents themselves.

    A null text is empty, and a long one is measured whole. A distance is null, and rejects nothing, if the text is
    too short or its ``lang`` has no such profile. A value equal to its limit passes. Repeated rows and rows without
    an id are judged like any other. An empty table gives no rows. Only ``doc_id``, ``text`` and ``lang`` are read.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = _apply_quality_rules(docs, rules, profiles)
    return judged.select(
        "doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    version = unique_column_name(docs, "version")
    rejected = (
        _apply_quality_rules(docs, rules, profiles)
        .where("not kept")
        .select("doc_id", F.col("version").alias(version))
    )
    versioned = docs.withColumn(version, _version())
    return lookup(
        versioned, materialize(rejected.distinct()), ["doc_id", version], "left_anti"
    ).drop(version)

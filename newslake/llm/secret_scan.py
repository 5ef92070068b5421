"""Finding credentials, and telling real ones from examples by who holds them, with built-in functions only.

A key from a tutorial turns up in the repositories of many unrelated owners, while a leaked one stays with one owner
however often that owner copies it. So every candidate is hashed, and its distinct repositories and owners are
counted over the whole corpus. Only hashes are counted, and no result holds a candidate itself.
"""

import operator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.columns import bind, null_to_empty, prefix_scan, split_words
from newslake.llm.tables import unique_column_name, replace_text
from newslake.operators.cleaning import union_batches
from newslake.operators.keys import lookup
from newslake.sources.folders import materialize


class SecretRule(NamedTuple):
    """A form of credential: the ``group`` that ends a match of ``pattern``, if it has ``min_length`` characters.

    It ``is_certain`` if its surroundings prove it a credential, whether or not it looks generated.
    """

    name: str
    pattern: str | Column
    group: int = 0
    min_length: int = 1
    is_certain: bool = False


_PRIVATE_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Reported wherever they occur: assignments to a telling name, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Reported only where they are judged live: tokens with well-known prefixes, JSON web tokens, passwords in URLs,
# private key blocks, and long strings that mix capitals, small letters and digits.
EXTENDED_RULES = (
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza|npm_|hf_)[\w-]{16,}",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4, is_certain=True),
    SecretRule(
        "private_key",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}(?:[^-]++|-(?!----))++-----END {_PRIVATE_KEY_LABEL_PATTERN}",
        is_certain=True,
    ),
    SecretRule("opaque", r"(?<!\w)(?=\w{24})(?=\w*[A-Z])(?=\w*[a-z])(?=\w*\d)\w+"),
)
SECRET_RULES = BASE_RULES + EXTENDED_RULES
# What an edit has left of a credential, once the text that gave it away is gone.
REMNANT_KIND = "remnant"
_KIND_ORDER = [*(kind.name for kind in SECRET_RULES), REMNANT_KIND]

# What people write where a credential belongs.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|12345678"
)
# What stands for a password in a template: a variable, a row of stars, or just the word.
_TEMPLATE_PATTERN = (
    r"\A(?:[$%]?[<{(].*[>})]s?|\$[A-Z_]+|\*+|(?i:pass(?:word|wd)?|secret))\z"
)
_MIN_DISTINCT_CHARS = 6
_SPAN_SCHEMA = "struct<start: int, rank: int, end: int, kind: string, verdict: string, match_start: int>"


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say where a text comes from, and how widely a candidate must be copied to be an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def _extract_matches(text: Column, kind: SecretRule) -> Column:
    """The leftmost matches that do not overlap. Their positions are running totals of gap and match lengths."""
    pattern = F.lit(kind.pattern)

    def located(values: Column) -> Column:
        matches = F.regexp_extract_all(text, pattern, 0)
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        found = F.zip_with(
            F.arrays_zip(matches.alias("whole"), values.alias("value")), ends, described
        )
        return F.when(
            F.size(values) > 0,
            F.filter(found, lambda span: F.length(span["value"]) >= kind.min_length),
        )

    def described(match: Column, end: Column) -> Column:
        names = [
            F.lit(_KIND_ORDER.index(kind.name)).alias("rank"),
            F.lit(kind.name).alias("kind"),
        ]
        start, match_start = (
            end - F.length(match[part]) for part in ("value", "whole")
        )
        places = [
            start.alias("start"),
            end.alias("end"),
            match_start.alias("match_start"),
        ]
        return F.struct(*names, *places, match["value"].alias("value"))

    return bind(F.regexp_extract_all(text, pattern, kind.group), located)


def _is_likely_secret(value: Column, kind: Column) -> Column:
    varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    generated = varied & value.rlike("[A-Za-z]") & value.rlike("[0-9A-Z]")
    is_certain = kind.isin(
        [certain.name for certain in SECRET_RULES if certain.is_certain]
    )
    return F.when(is_certain, ~value.rlike(_TEMPLATE_PATTERN)).otherwise(
        generated
    ) & ~value.rlike(_PLACEHOLDER_PATTERN)


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """One row for every match of ``KINDS``."""
    found = F.flatten(
        F.array_compact(
            F.array(
                *(
                    _extract_matches(null_to_empty("text"), kind)
                    for kind in SECRET_RULES
                )
            )
        )
    )
    origin = [
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
    ]
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), *origin, "text")
    hashed = {
        "secret_hash": F.unhex(F.sha2("value", 256)),
        "looks_live": _is_likely_secret(F.col("value"), F.col("kind")),
    }
    return texts.select("*", F.inline(found)).withColumns(hashed).drop("text")


def _classify_candidates(
    candidates: DataFrame, corpus: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Add to some matches how widely those of the ``corpus`` spread them, and the verdict."""
    holders = corpus.select("secret_hash", "owner", "repository").distinct()
    by_owner = holders.groupBy("secret_hash", "owner").count()
    spread = by_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    copied = (F.col("repositories") >= ownership.example_repositories) & (
        F.col("owners") >= ownership.example_owners
    )
    verdict = (
        F.when(copied, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("unlikely")
    )
    return (
        lookup(candidates, spread, ["secret_hash"])
        .withColumn("verdict", verdict)
        .drop("looks_live")
    )


def find_secret_candidates(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Every match of ``KINDS``, with the corpus-wide ``repositories`` and ``owners`` of its ``secret_hash``.

    The ``verdict`` is ``example`` if it is widely copied, else ``live`` if it looks real, else ``unlikely``.
    ``start`` and ``end`` count code points from 0, and ``version`` tells apart the texts of rows that share an id.
    ``match_start`` is where the whole match begins, which includes the name that a value is assigned to.
    Null counts as one owner, and as one repository of each owner; repeated rows add to neither count.
    """
    candidates = materialize(_find_candidates(docs, ownership).drop("value"))
    return _classify_candidates(candidates, candidates, ownership)


def _compare_with_originals(
    docs: DataFrame, originals: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """The judged matches of edited documents, and as ``lost`` each word of a match that only their originals have."""
    current = materialize(_find_candidates(docs, ownership).drop("value"))
    earlier = materialize(_find_candidates(originals, ownership))
    both = union_batches([current, earlier])
    surplus = F.sum(F.when(F.isnotnull("value"), 1).otherwise(-1)).alias("surplus")
    balance = both.groupBy("doc_id", "secret_hash", "rank", "looks_live").agg(
        surplus, F.max("value").alias("value")
    )
    lost = balance.where("surplus > 0 and doc_id is not null").withColumn(
        "lost", F.explode(split_words("value"))
    )
    return _classify_candidates(
        union_batches([current, lost.drop("value")]), both, ownership
    )


def _find_remnant_spans(text: Column, words: Column) -> Column:
    """The spans at which any of the words stands. Of two that begin alike, the longer is tried first."""
    escaped = F.transform(
        F.sort_array(words, asc=False),
        lambda word: F.regexp_replace(word, r"\p{Punct}", r"\\$0"),
    )

    def span(match: Column) -> Column:
        placed = [match[name] for name in ("start", "rank", "end", "kind")]
        return F.struct(*placed, F.lit("live"), match["match_start"]).cast(_SPAN_SCHEMA)

    return F.transform(
        bind(
            F.array_join(escaped, "|"),
            lambda pattern: _extract_matches(text, SecretRule(REMNANT_KIND, pattern)),
        ),
        span,
    )


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    column: str = "secrets",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Add the reported spans of each ``text`` as ``column``, by start and then in the order of ``KINDS``.

    A span has ``start``, ``end``, ``kind``, ``verdict`` and ``match_start`` as in ``secret_candidates``. Those of
    ``BASE_KINDS`` are always reported, and those of ``FURTHER_KINDS`` if they are live.

    If documents have been dropped or had words cut, pass the corpus from before as ``originals``. Owners are then
    counted there too, and a credential that has lost the words that gave it away is reported as a ``remnant``. Only
    for that do the originals' credentials pass through scratch space.

    Every row is returned, repeated ones and those without an id too. A null or empty text has no spans, and a long
    one is searched whole. An empty table stays empty. A column of the same name is replaced; others pass through.
    """
    if originals is None:
        judged = find_secret_candidates(docs, ownership).withColumn(
            "lost", F.lit(None).cast("string")
        )
    else:
        judged = _compare_with_originals(docs, originals, ownership)

    def own_text(version: Column) -> Column:
        """What a row must match besides its id. An original concerns whatever text now has its id."""
        return version if originals is None else F.when(F.isnull("doc_id"), version)

    key, spans, lost = (
        unique_column_name(docs, f"{column}_{name}")
        for name in ("key", "found", "lost")
    )
    reported = judged.where(f"rank < {len(BASE_RULES)} or verdict = 'live'")
    span = F.struct(
        "version",
        F.struct("start", "rank", "end", "kind", "verdict", "match_start").alias(
            "span"
        ),
    )
    by_text = reported.groupBy("doc_id", own_text(F.col("version")).alias(key)).agg(
        F.collect_set(F.when(F.isnull("lost"), span)).alias(spans),
        F.collect_set("lost").alias(lost),
    )
    marked = lookup(
        docs.withColumn(key, own_text(F.xxhash64("text"))),
        by_text,
        ["doc_id", key],
        "left",
    )
    if originals is None:
        # Nothing after the join reads the text, so it is not shuffled unless the caller keeps it.
        parts = [F.col(spans)["span"]]
    else:
        matched = bind(
            F.xxhash64("text"),
            lambda version: F.filter(
                spans, lambda found: found.version == version
            ).span,
        )
        parts = [
            matched,
            F.when(
                F.size(lost) > 0,
                _find_remnant_spans(null_to_empty("text"), F.col(lost)),
            ),
        ]
    every_span = F.sort_array(F.flatten(F.array_compact(F.array(*parts))))
    return marked.withColumn(column, every_span).drop(key, spans, lost)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with one mask for each stretch that the sorted spans cover."""
    starts = F.concat(spans["start"], F.array(F.length(text) + 1))
    covered = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))

    # In UTF-32 a position is found without counting from the beginning. The byte order mark protects a real one.
    def between(wide: Column, first: Column, end: Column) -> Column:
        part = F.concat(
            F.lit(b"\x00\x00\xfe\xff"),
            F.substring(wide, 4 * first + 1, 4 * (end - first)),
        )
        return F.when((first < end) | (first == 0), F.decode(part, "UTF-32"))

    def joined(wide: Column) -> Column:
        return F.array_join(
            F.zip_with(covered, starts, lambda first, end: between(wide, first, end)),
            mask,
        )

    return F.when(
        F.size(spans) > 0, bind(F.encode(F.make_valid_utf8(text), "UTF-32"), joined)
    ).otherwise(text)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Mask in ``text`` every span that ``scan_secrets`` reports, except for widely copied examples.

    Spans that overlap or touch get one mask. All rows and columns are returned, and a null text stays null.
    """
    spans = unique_column_name(docs, "secrets")
    private = F.filter(spans, lambda span: span["verdict"] != "example")
    masked = bind(private, lambda found: _mask_spans(F.col("text"), found, mask))
    return replace_text(scan_secrets(docs, ownership, spans, originals), masked).drop(
        spans
    )

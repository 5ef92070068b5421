"""Test quality metrics against pure Python references, and filtering on synthetic and labeled documents."""

import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslake.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from newslake.llm.queries import quality_verdicts
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    uses_python_worker,
    read_table_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id, text):
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "b\r\n", "#<é> ", "😀| "]
    half_repeated = " ".join(2 * generate_words(rng, 15) + generate_words(rng, 30))
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated.rpartition(" ")[0],
        generate_prose(rng, 49),
        generate_prose(rng, 150_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(100))) for _ in range(200)]
    result_df = evaluate_quality(documents(spark, texts).repartition(3))
    assert collect_sorted_tuples(result_df, *METRIC_COLUMNS) == [
        brute_force_quality_metrics(*row) for row in enumerate(texts)
    ]
    assert not uses_python_worker(result_df)


def test_jensen_shannon_distance(spark):
    cases = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    result_df = make_df(spark, "p array<int>, q array<int>", cases).select(
        jensen_shannon_distance(F.col("p"), F.col("q"))
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [row[0] for row in result_df.collect()] == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
        None,
    ]


def test_drop_low_quality_removes_junk_and_preserves_prose_and_columns(spark):
    rng = random.Random(2)
    clean = [
        (generate_prose(rng, rng.randint(50, 600), lang), lang)
        for lang in 60 * ["en", "de"]
    ]
    clean += [
        clean[0],
        (generate_prose(rng, 300), None),
        (generate_prose(rng, 300), "rare"),
    ]
    # Synthetic junk: a navigation menu, all-caps text, a table of numbers, a keyword list, and German labeled as English.
    junk = [
        " | ".join(words_of(generate_prose(rng, 200))),
        generate_prose(rng, 200).upper(),
        " ".join(map(str, range(1000, 1200))),
    ]
    junk += [
        " ".join(generate_words(rng, 400)),
        generate_prose(rng, 400, "de"),
        None,
        "",
    ]
    texts, langs = zip(*clean, *((text, "en") for text in junk), (junk[1], None))
    ids = [None if i == 1 else i % 120 for i in range(len(texts))]
    docs_df = add_conflicting_columns(
        documents(spark, texts, lang=langs, doc_id=ids),
        "kept",
        "words",
        "row",
        "common_words",
    )

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_tuples(filtered_df, "text", "lang")) == Counter(clean)
    profiles = {
        row["lang"]: row["common_words"]
        for row in collect_dicts(build_language_profiles(docs_df))
    }
    assert (
        set(profiles["de"][:9]) == set(COMMON_WORDS["de"])
        and profiles["rare"] is profiles[None] is None
    )


def test_language_profiles_include_long_common_words(spark):
    rng = random.Random(3)
    long_words = ["kuitenkin", "esimerkiksi"]
    docs_df = documents(
        spark,
        [
            " ".join([generate_prose(rng, 60), *10 * long_words, long_words[0]])
            for _ in range(20)
        ],
    )
    assert build_language_profiles(docs_df).first()["common_words"][:2] == long_words


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts_by_id = {
        row["doc_id"]: row for row in collect_dicts(quality_verdicts(spark, sample_dir))
    }
    labeled_verdicts = [
        (row["quality"], verdicts_by_id[row["doc_id"]])
        for row in read_table_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row["kept"])
        for label, row in labeled_verdicts
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]


def compute_character_distribution(text):
    class_chars = {
        "punctuation": ".,;:'\"…。、，",
        "emphasis": "!?¡¿！？",
        "space": " \t\n\v\f\r",
    }
    class_categories = {
        "punctuation": ("Pd", "Ps", "Pe", "Pi", "Pf"),
        "capital": ("Lu", "Lt"),
        "digit": "N",
        "letter": ("L", "M"),
    }
    counts = dict.fromkeys([*class_chars, *class_categories, "other"], 0)
    for character, count in Counter(text).items():
        char_matches = [name for name in class_chars if character in class_chars[name]]
        category_matches = [
            name
            for name in class_categories
            if unicodedata.category(character).startswith(class_categories[name])
        ]
        counts[[*char_matches, *category_matches, "other"][0]] += count
    return np.array(list(counts.values())) / len(text)


def distance(left, right):
    distributions = [np.array(counts) / sum(counts) for counts in (left, right)]
    return math.sqrt(
        sum(
            p * math.log2(2 * p / p_sum)
            for dist in distributions
            for p, p_sum in zip(dist, sum(distributions))
            if p
        )
        / 2
    )


def test_profiles_distances_and_verdicts_match_reference_on_sample_data(
    spark, sample_dir
):
    long_docs = [
        row
        for row in read_table_rows(sample_dir, "documents")
        if len(words_of(row["text"])) >= 50
    ]
    verdicts_by_id = {
        row["doc_id"]: row for row in collect_dicts(quality_verdicts(spark, sample_dir))
    }
    for lang in {row["lang"] for row in long_docs}:
        texts, word_frequencies = {
            row["doc_id"]: row["text"] for row in long_docs if row["lang"] == lang
        }, Counter()
        for words in map(words_of, texts.values()):
            word_frequencies.update(
                {
                    word: n / len(words) / len(texts)
                    for word, n in Counter(words).items()
                    if word.isalpha()
                }
            )
        common_words = dict(word_frequencies.most_common(20))
        median_distribution = np.median(
            [compute_character_distribution(text).round(4) for text in texts.values()],
            axis=0,
        )
        for doc_id, text in texts.items():
            words, row = Counter(words_of(text)), verdicts_by_id[doc_id]
            common_counts = [words[word] for word in common_words]
            word_distance = distance(
                [*common_counts, words.total() - sum(common_counts)],
                [*common_words.values(), 1 - sum(common_words.values())],
            )
            character_distance = distance(
                compute_character_distribution(text), median_distribution
            )
            sampling_noise = 1 / (4 * math.log(2) * words.total())
            assert row["character_distance"] == pytest.approx(
                character_distance, abs=2e-4
            )
            assert row["word_distance"] == pytest.approx(word_distance, abs=2e-4)
            within_thresholds = (
                character_distance**2 <= 0.15**2 + 6 * sampling_noise
                and word_distance**2 <= 0.2**2 + 20 * sampling_noise
            )
            assert row["kept"] == (within_thresholds and not row["base_failed"])

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from titlemart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from titlemart.llm.frames import BROADCAST_BYTES_SETTING
from titlemart.llm.quality import (
    Rule,
    apply_cutoffs,
    drop_low_quality,
    evaluate_quality,
    add_text_signals,
    select_cutoffs,
)
from titlemart.llm.text_signals import WORD
from titlemart.operators.sets import create_literal_df

# Strictness level n rejects rows where noise > 20 - n.
NOISE_RULES = [Rule("noise", "noise", 20, 0)]


def expected_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def exact_cdf(failures: int, trials: int, rate: Fraction) -> float:
    terms = (
        comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    return float(sum(terms))


def make_labelled_noise_data(spark, strata: dict) -> tuple:
    """Build signal and label DataFrames from each stratum's (good, bad) document noise values."""
    rows = [
        (stratum, noise, quality)
        for stratum, (good, bad) in strata.items()
        for quality, noise_values in ((1, good), (0, bad))
        for noise in noise_values
    ]
    rows_with_ids = [(doc_id, False, *row) for doc_id, row in enumerate(rows)]
    df = create_literal_df(
        spark,
        rows_with_ids,
        "doc_id long, base_failed boolean, lang string, noise int, quality int",
    )
    return df.drop("quality"), df.select("doc_id", "quality")


def test_text_signals_match_reference_implementation(spark):
    rng = Random(2)
    texts = ["".join(rng.choices(["a ", "b ", "#é\n", "\n"], k=n)) for n in range(120)]
    boundary_text = f"a b c d e {random_text(1, 40)} a b c d e"
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text,
        "x " * 6,
        random_text(2, 100_000) + " " + random_text(2, 50),
    ]
    signals_df = add_text_signals(documents(spark, enumerate(texts)))
    assert not uses_python_udf(signals_df)
    actual = signals_df.drop("text", "n_letters", "n_capitals").collect()
    assert_same_rows(
        actual, [(doc_id, *expected_signals(text)) for doc_id, text in enumerate(texts)]
    )


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (700, 16_000)]
    failures = col("failures")
    trials = col("trials")
    result_df = create_literal_df(spark, cases, "failures long, trials long").select(
        "*",
        binomial_cdf(failures, trials, lit(0.05)),
        clopper_pearson_upper_bound(failures, trials, lit(0.05)),
    )
    bounds = {}
    for *case, cdf, bound in result_df.collect():
        assert cdf == pytest.approx(exact_cdf(*case, Fraction(1, 20)), rel=1e-9)
        bounds[tuple(case)] = bound
    assert bounds[0, 59] == pytest.approx(1 - 0.05 ** (1 / 59))
    assert exact_cdf(3, 200, Fraction(bounds[3, 200])) == pytest.approx(0.05)
    assert bounds[0, 0] == bounds[10, 10] == 1


def test_selects_best_cutoff_per_stratum_within_false_rejection_bound(spark):
    strata = {
        "apart": ([0] * 200, [8] * 30),
        None: ([0] * 188 + [5] * 10 + [9] * 2, [4] * 50 + [7] * 50),
        "few": ([0] * 20, [15] * 30),
    }
    signals_df, labels = make_labelled_noise_data(spark, strata)
    cutoffs_df = select_cutoffs(signals_df, labels, rules=NOISE_RULES)

    actual = {
        row.stratum: (row.cutoffs.noise, row.good_rejected)
        for row in cutoffs_df.collect()
    }
    assert actual == {"apart": (7.0, 0), None: (6.0, 2)}
    assert cutoffs_df.where("false_rejection_bound > 0.05").isEmpty()
    rejected_df = apply_cutoffs(signals_df, cutoffs_df, rules=NOISE_RULES).where(
        "not kept"
    )
    assert set(rejected_df.select("lang", "noise").collect()) == {
        ("apart", 8),
        (None, 7),
        (None, 9),
    }


def test_required_sample_size_grows_with_strata_and_ignores_duplicates(spark):
    minimal_sample = ([0] * 60, [8] * 5)
    assert (
        select_cutoffs(
            *make_labelled_noise_data(spark, {"a": minimal_sample}), rules=NOISE_RULES
        ).count()
        == 1
    )
    signals_df, labels = make_labelled_noise_data(
        spark, {"a": minimal_sample, "b": minimal_sample}
    )
    assert select_cutoffs(
        signals_df.union(signals_df), labels.union(labels), rules=NOISE_RULES
    ).isEmpty()


def test_drops_low_quality_rows_and_preserves_clean_rows(spark, configure):
    configure({BROADCAST_BYTES_SETTING: 0})
    clean_rows = [(n, random_text(n, 30)) for n in range(80)]
    low_quality_rows = [
        (100, random_text(0, 30).replace(" ", " | ")),
        (101, random_text(1, 30).upper()),
        (102, None),
    ]
    retained_rows = [*clean_rows, clean_rows[0], (None, random_text(500, 30))]
    column_names = (
        "lang",
        "row",
        "stratum",
        "stratum_key",
        "cutoffs",
        "record",
        "KEPT",
        "n_words",
    )
    docs = with_conflicting_columns(
        documents(spark, retained_rows + low_quality_rows), *column_names
    )
    label_rows = [*((n, 1) for n in range(70)), (0, 0), (100, 0), (None, 0), (75, None)]
    labels = create_literal_df(spark, label_rows, "doc_id long, quality int")

    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.collect(), [(*row, *["extra"] * 9) for row in retained_rows]
    )
    rejected_df = (
        evaluate_quality(docs, labels)
        .where("not kept")
        .select("doc_id", "failed_rules", "cutoffs")
    )
    assert_same_rows(
        rejected_df.collect(),
        [(100, ["symbols"], "extra"), (101, ["capitals"], "extra"), (102, [], "extra")],
    )


def test_applies_only_base_rule_without_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, random_text(1, 30).upper()), (2, "short")]), "lang"
    )
    empty_labels = create_literal_df(spark, [], "doc_id long, quality int")
    assert [row.doc_id for row in drop_low_quality(docs, empty_labels).collect()] == [1]
    assert evaluate_quality(docs.limit(0), empty_labels).collect() == []

"""Quality filtering with risk-controlled cutoffs, using only built-in DataFrame functions.

All rules share one strictness level, so the filter is tested as a whole rather than rule by rule.
Within a stratum, a level is certified if an exact binomial test on the labelled holdout shows that
it rejects at most ``max_false_rejection`` of the good documents (Angelopoulos et al., "Learn then
Test", 2021). The levels are nested, which allows fixed-sequence testing, and ``risk`` is divided
among the strata (Bonferroni correction). With probability ``1 - risk``, the guarantee therefore
holds simultaneously for all certified levels in all strata, and any of them may be selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from titlemart.functions.base import labels_where, alias_columns
from titlemart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from titlemart.llm.frames import (
    size_aware_join,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from titlemart.llm.text_signals import text_signals
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize

STRICTEST_LEVEL = 20
BASE_FAILURE_CONDITION = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A SQL ``measure`` over text signals, with a cutoff ranging from ``lenient`` to ``strict``."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Linearly interpolate the cutoff for a strictness level."""
        return self.lenient + (self.strict - self.lenient) * level / STRICTEST_LEVEL

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the measure violates the cutoff; false if equal or if either is null."""
        measure = expr(self.measure)
        violates_cutoff = (
            measure > cutoff if self.strict < self.lenient else measure < cutoff
        )
        return coalesce(violates_cutoff, lit(False))


DEFAULT_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.5, 0.1),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.8, 0.2),
    Rule("few_letters", "try_divide(n_letters, word_chars)", 0.3, 0.7),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_words)", 0.25, 0.05),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


def evaluate_quality(
    docs: DataFrame,
    holdout: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Add the text signals, ``base_failed``, ``failed_rules`` and ``kept`` to each row.

    ``holdout`` labels a subset of ``doc_id`` values with a ``quality`` of 1 (good) or 0. Signals
    are computed once and materialized with all other columns. To materialize fewer columns, call
    ``add_text_signals``, ``select_cutoffs`` and ``apply_cutoffs`` directly.

    Null text is treated as empty and fails the base rule. Null is a separate stratum. Added
    columns overwrite those of the same name; other columns and duplicate rows are preserved.
    """
    signals = materialize(add_text_signals(docs), "text-signals")
    cutoffs = select_cutoffs(
        signals, holdout, stratum_col, rules, max_false_rejection, risk
    )
    return apply_cutoffs(signals, cutoffs, stratum_col, rules)


def drop_low_quality(
    docs: DataFrame,
    holdout: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    wrapped = docs.select(
        "doc_id", "text", *alias_columns(stratum=stratum_col, row=struct("*"))
    )
    signals = materialize(add_text_signals(wrapped).drop("text"), "text-signals")
    cutoffs = select_cutoffs(
        signals, holdout, "stratum", rules, max_false_rejection, risk
    )
    return (
        apply_cutoffs(signals, cutoffs, "stratum", rules).where("kept").select("row.*")
    )


def add_text_signals(docs: DataFrame) -> DataFrame:
    """Add the ``text_signals`` and a ``base_failed`` flag for overly short or repetitive text."""
    signals = with_struct_fields(docs, text_signals(text_or_empty()))
    return signals.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def select_cutoffs(
    signals: DataFrame,
    holdout: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return the selected ``level``, per-rule ``cutoffs`` and holdout statistics per ``stratum``.

    Selects the certified level that maximizes bad minus good documents rejected; ties go to the
    most lenient. Strata with too few good labels to certify any level are omitted. Null labels and
    documents that fail the base rule are excluded. A duplicated document counts once, and is
    treated as good if any of its labels is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError(
            "max_false_rejection and risk must lie strictly between 0 and 1."
        )
    rejection_counts = materialize(
        _count_rejections_by_level(signals, holdout, stratum_col, rules), "rejections"
    )
    corrected_risk = lit(risk / max(1, rejection_counts.where("level = 0").count()))

    good_rejected = col("good_rejected")
    n_good = col("n_good")
    lower_tail = binomial_cdf(good_rejected, n_good, lit(max_false_rejection))
    # Skip the CDF when rejections exceed the expected count, since the test cannot pass.
    p_value = when(good_rejected <= n_good * max_false_rejection, lower_tail)
    certified_levels = rejection_counts.where(p_value <= corrected_risk)
    rank_window = Window.partitionBy("stratum").orderBy(
        good_rejected - col("bad_rejected"), "level"
    )
    best_levels = certified_levels.withColumn(
        "place", row_number().over(rank_window)
    ).where("place = 1")
    cutoffs = struct(*[rule.cutoff(col("level")).alias(rule.name) for rule in rules])
    return best_levels.drop("place").withColumns(
        {
            "cutoffs": cutoffs,
            "false_rejection_bound": clopper_pearson_upper_bound(
                good_rejected, n_good, corrected_risk
            ),
        }
    )


def apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rule applies to strata without cutoffs."""
    join_key = unique_column_name(signals, "stratum_key")
    cutoffs_col = unique_column_name(signals, "cutoffs")
    cutoff_lookup = cutoffs.select(
        _null_safe_key("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    failed_rules = labels_where(
        {rule.name: rule.rejects(col(cutoffs_col)[rule.name]) for rule in rules}
    )
    return (
        size_aware_join(
            signals.withColumn(join_key, _null_safe_key(stratum_col)),
            cutoff_lookup,
            join_key,
            "left",
        )
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", expr("not base_failed and size(failed_rules) = 0"))
        .drop(join_key, cutoffs_col)
    )


def _null_safe_key(column: str) -> Column:
    return concat_ws("=", lit("stratum"), col(column).cast("string"))


def _count_rejections_by_level(
    signals: DataFrame, holdout: DataFrame, stratum_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count the good and bad labelled documents rejected per stratum and level."""

    def is_rejected(level: Column) -> Column:
        rule_failures = [rule.rejects(rule.cutoff(level)) for rule in rules]
        return array_contains(array(lit(False), *rule_failures), True)

    def count_docs_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    levels = sequence(lit(0), lit(STRICTEST_LEVEL))
    labels = (
        holdout.where("quality is not null")
        .groupBy("doc_id")
        .agg(F.max(col("quality").cast("int") == 1).alias("good"))
    )
    rejection_levels = signals.where("not base_failed").select(
        "doc_id",
        *alias_columns(
            stratum=stratum_col, first_level=array_min(F.filter(levels, is_rejected))
        ),
    )
    histogram = (
        lookup_join(rejection_levels, labels, "doc_id")
        .groupBy("doc_id", "stratum", "good")
        .agg(F.min("first_level").alias("first_level"))
        .groupBy("stratum", "good", "first_level")
        .count()
    )
    agg_exprs = alias_columns(
        n_good=count_docs_where("good"),
        good_rejected=count_docs_where("good and first_level <= level"),
        n_bad=count_docs_where("not good"),
        bad_rejected=count_docs_where("not good and first_level <= level"),
    )
    histogram_by_level = histogram.withColumn("level", explode(levels))
    return histogram_by_level.groupBy("stratum", "level").agg(*agg_exprs)

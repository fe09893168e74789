import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from titlemart.operators.constraints import enforce_rules, find_invalid_rows
from titlemart.operators.sets import create_literal_df


@pytest.fixture
def scores(spark):
    return create_literal_df(
        spark, [(1, 50), (2, None), (3, 102), (4, 101)], "id int, score int"
    )


@pytest.fixture
def rules(spark):
    return {"at_most_100": col("score") <= 100, "even": col("score") % 2 == 0}


def test_warn_policy_keeps_all_rows_and_lists_violations(scores, rules):
    violations = [
        row.violations for row in enforce_rules(scores, rules, "warn").collect()
    ]
    assert violations == [[], [], ["at_most_100"], ["at_most_100", "even"]]


def test_separates_valid_and_invalid_rows_treating_null_as_valid(scores, rules):
    assert [row.id for row in enforce_rules(scores, rules, "drop").collect()] == [1, 2]
    assert [row.id for row in find_invalid_rows(scores, rules).collect()] == [3, 4]


def test_error_policy_raises_with_violated_rule_name(scores, rules):
    with pytest.raises(SparkRuntimeException, match="breaks: at_most_100"):
        enforce_rules(scores, rules, "error").collect()


def test_error_policy_ignores_invalid_rows_removed_by_upstream_join(
    spark, scores, rules
):
    valid_df = scores.join(create_literal_df(spark, [(1,), (2,)], "id int"), "id")
    assert enforce_rules(valid_df, rules, "error").count() == 2


def test_rejects_unknown_policy(scores, rules):
    with pytest.raises(ValueError, match="ignore"):
        enforce_rules(scores, rules, "ignore")

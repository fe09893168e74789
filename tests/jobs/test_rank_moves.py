"""Check ranks and rank changes in a small synthetic chart against hand-computed results."""

from tests.comparing import assert_same_rows
from tests.tables import write_tables
from titlemart.plans.analytics.timelines import chart_rank_moves


def test_rank_moves_handles_nulls_duplicates_ties_and_year_boundaries(spark, tmp_path):
    columns = ("line_no", "game", "year", "month", "hours_watched", "rank_in_month")
    chart_rows = [
        (1, "Moss", "2000", "12", "5", "2"),
        (1, "Moss", "2000", "12", "5", "2"),
        (2, "Fern", "2000", "12", "9", "1"),
        (3, "Reed", "2000", "12", None, None),
        (4, "MOSS", "2000", "12", "99", "1"),
        (5, "Moss", "2001", " 01", "7", "1"),
        (6, "Fern", "2001", "1", "7", "2"),
        (7, "Reed", "2100", "12", "-3", "1"),
        (8, None, "2001", "1", "50", "1"),
        (9, "Reed", None, "1", "50", "1"),
    ]
    data_dir = write_tables(
        tmp_path, monthly_stats=[dict(zip(columns, row)) for row in chart_rows]
    )
    moves_df = chart_rank_moves(spark, data_dir)

    expected = [
        ("fern", 2000, 12, 9, 1, 1, "new", None),
        ("moss", 2000, 12, 5, 2, 2, "new", None),
        ("reed", 2000, 12, 0, 0, 3, "new", None),
        ("fern", 2001, 1, 7, 2, 1, "stayed", 0),
        ("moss", 2001, 1, 7, 1, 1, "stayed", 1),
        ("reed", 2100, 12, 0, 1, 1, "returned", None),
    ]
    assert_same_rows(moves_df.collect(), expected)
    assert moves_df.dtypes[:3] == [
        ("title_key", "string"),
        ("year", "int"),
        ("month", "int"),
    ]

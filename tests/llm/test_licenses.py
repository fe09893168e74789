import re
from collections import Counter
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from titlemart.llm.license_templates import FAMILY_TEMPLATES, NOTICE_TEMPLATES, Template
from titlemart.llm.licenses import WORD, find_license_spans, scan_licenses

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_base_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD, (text or "").encode().lower().decode())
    matches = [
        (start, family.label)
        for family in FAMILY_TEMPLATES
        for start in range(len(words))
        if words[start : start + len(family.text.split())] == family.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_base_phrase_detection_matches_naive_search(spark):
    rng = Random(1)
    parts = "GNU General Public License,gnu general,Apache,license,MIT,cc,BY,é,mıt,by2".split(
        ","
    )
    texts = [
        rng.choice(" -\n_").join(rng.choices(parts, k=rng.randrange(12)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 3000,
        random_text(1, 200_000) + " MIT license",
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (0, "mit license"),
        *[(999, "cc-by cc by")] * 3,
    ]

    docs = with_conflicting_columns(
        documents(spark, rows), "words", "place", "label", "score"
    )
    scanned_df = scan_licenses(docs)
    assert not uses_python_udf(scanned_df)
    assert_same_rows(
        scanned_df.select(*BASE_COLUMNS).collect(),
        [expected_base_matches(*row) for row in rows],
    )


def test_edited_notice_merges_adjacent_diagonals_into_one_span(spark):
    notice_words = random_text(2, 40).split()
    edited = [
        *notice_words[:10],
        "new",
        "words",
        *notice_words[10:20],
        *notice_words[21:30],
        "other",
        *notice_words[31:],
    ]
    rotated = [*notice_words[20:], *notice_words[:20]]
    texts = [
        " ".join(["intro"] * 7 + words)
        for words in (edited, notice_words * 2, rotated, notice_words[:25])
    ]

    spans_df = find_license_spans(
        documents(spark, enumerate(texts)),
        [Template("own", " ".join(notice_words), 0.2)],
    )
    assert_same_rows(
        spans_df.collect(),
        [(0, "own", 7, 48, 0.9), (1, "own", 7, 47, 1.0), (1, "own", 47, 87, 1.0)],
    )


def test_notices_and_variants_extend_base_labels(spark):
    (mit_notice,) = [
        notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit"
    ]
    texts = [
        mit_notice.replace("any person", "anybody"),
        "Under CC BY-NC 4.0.",
        "Nothing to see.",
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    reworded, variant, unmatched = scanned_df.sort("doc_id").collect()
    assert (reworded.base_labels, reworded.labels, 0.9 < reworded.score < 1) == (
        "",
        "mit",
        True,
    )
    assert (variant.base_labels, variant.labels, variant.score) == (
        "cc-by",
        "cc-by,cc-by-nc",
        1.0,
    )
    assert (unmatched.labels, unmatched.score) == ("", 0.0)


def test_accepts_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark, []), [Template("none", "...")])


def test_preserves_heavily_duplicated_rows_with_single_file_scan(spark, tmp_path):
    docs = spark.range(25_001).selectExpr(
        "least(id, 1) as doc_id", "'MIT License' as text"
    )
    docs.write.parquet(f"{tmp_path}/docs")
    scanned_df = scan_licenses(spark.read.parquet(f"{tmp_path}/docs"))
    row_counts = Counter(
        (row.doc_id, row.n_base, row.labels) for row in scanned_df.collect()
    )
    assert row_counts == {(0, 1, "mit"): 1, (1, 1, "mit"): 25_000}
    final_plan, _ = (
        scanned_df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")
    )
    assert final_plan.count("FileScan") == 1

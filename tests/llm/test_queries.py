"""Test the corpus queries and pipeline against the sample tables."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import avg, expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from titlemart.expected_sql import expected_sql, has_expected_sql
from titlemart.llm import queries
from titlemart.llm.queries import read_corpus_table
from titlemart.llm.tokenizing import ID_TYPE, tokenizer_path
from titlemart.llm.warc_format import sha1_base32
from titlemart.operators.sets import create_literal_df
from titlemart.storage.scratch import materialize


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = parquet.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def fraction_matching(df, condition: str) -> float:
    return df.select(avg(expr(condition).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write synthetic tables with nulls, ties, and duplicate rows and IDs; return the directory."""
    texts = [*EDGE_CASE_TEXTS, "CC BY cc-by MIT\nlicense", "a b c d e\n" * 9]
    texts += ["# Apache License 2.0 | <é>"]
    urls = [
        None,
        "",
        "com/",
        "x://COM",
        "http://a.Example.com/en/?x",
        "a://www.example.com/en/#",
    ]
    urls += ["http://notexample.com/en/", "http://net/es/://com/"]
    urls += ["://É.net/fr/", "a://b.net:1/es/"]
    vectors = [
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [0.0, float("inf")],
        [-0.001, 0.5],
    ]
    vectors += [[0.5, 0.5]] * 7
    docs = [(n, text, None) for n, text in enumerate(texts)]
    docs += [docs[8], (8, "x", None), (None, "y", None)]
    pages = [(n, url, texts[n % 4]) for n, url in enumerate(urls)]
    pages += [
        pages[0],
        pages[-1],
        (9, "http://other.test/", ""),
        (None, "http://com/", "one"),
    ]
    tables = {
        "documents": (("doc_id", "text", "lang"), docs),
        "labels": (("doc_id", "quality"), [(8, 1), (8, 0), (None, 1), (9, None)]),
        "pages": (("page_id", "url", "html"), pages),
        "embeddings": (
            ("vec_id", "embedding"),
            [(25 * n, x) for n, x in enumerate(vectors)],
        ),
    }
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    for name, (columns, rows) in tables.items():
        parquet.write_table(
            pa.table(dict(zip(columns, zip(*rows)))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", list(filter(has_expected_sql, queries.QUERIES)))
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir)


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, ID_TYPE).tobytes(),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[sha256(payload).hexdigest() for payload in payloads])
        )
    assert_same_rows(queries.token_round_trip(spark, small_dir).collect(), expected)


def test_archive_round_trip_preserves_all_pages(spark, small_dir):
    result_df = queries.archive_round_trip(spark, small_dir).select(
        "page_id", "payload_digest"
    )
    pages = read_stored_rows(small_dir, "pages", "page_id", "html")
    assert_same_rows(
        result_df.collect(),
        [(page_id, sha1_base32(html.encode())) for page_id, html in pages],
    )


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    evaluated_df = queries.quality_verdicts(spark, large_dir)
    labelled_df = evaluated_df.where("not base_failed").join(labels, "doc_id")
    assert fraction_matching(labelled_df.where("quality = 1"), "kept") >= 0.99
    assert fraction_matching(labelled_df.where("quality = 0"), "kept") <= 0.1


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, large_dir).join(labels, "doc_id").toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, small_dir):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    baseline = queries.train_toxicity_model(docs, labels)
    retrained = queries.train_toxicity_model(docs, flipped_labels)
    assert (baseline.bias, list(baseline.weights)) == (
        retrained.bias,
        list(retrained.weights),
    )


def test_identifies_languages_of_held_out_documents(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    predictions_df = queries.document_languages(spark, small_dir).join(docs, "doc_id")
    assert (
        fraction_matching(predictions_df.where("held_out"), "lang_pred = lang") >= 0.98
    )


def test_each_filter_stage_drops_documents_and_remainder_is_packed(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, small_dir), name)
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert 0.7 < filtered_df.count() / docs.count() < 1
        docs = filtered_df
    packed_df = pack(spark, docs, small_dir).where("piece = 0")
    assert sorted(packed_df.select("doc_id").collect()) == sorted(
        docs.select("doc_id").collect()
    )


# Among the edge-case texts, only doc_id 106 meets the base rule's ten-word minimum.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(1, random_text(1, 50))] * 2,
    (2, random_text(1, 51)),
    (3, random_text(3, 40_000)),
    (None, random_text(4, 50)),
]


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [([], []), (EDGE_CASE_ROWS, [1, 3, 106, None])],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed_ids):
    docs = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    docs = with_conflicting_columns(docs, "score", "kept", "row", "text_key", "length")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1, 0), (1, None, None), (None, 0, 1)] if rows else []
    labels = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert_same_rows(first_pieces_df.select("doc_id").collect(), zip(packed_ids))

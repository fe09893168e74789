"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, sha2

from titlemart.functions.base import alias_columns
from titlemart.llm.bpe import encode_and_decode
from titlemart.llm.language import fit_languages, identify_languages
from titlemart.llm.licenses import scan_licenses
from titlemart.llm.near_duplicates import group_near_duplicates
from titlemart.llm.packing import split_documents, pack_pieces
from titlemart.llm.quality import apply_cutoffs, add_text_signals, select_cutoffs
from titlemart.llm.tokenizing import tokenizer_path
from titlemart.llm.top_k import quantize, top_inner_products
from titlemart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from titlemart.llm.url_filter import SiteRule, classify_urls
from titlemart.llm.warc_reader import extract_pages, assemble_captures, read_records
from titlemart.llm.warc_writer import write_archives
from titlemart.operators.joins import semi_join_parent
from titlemart.sources.tables import require_tables, table_path
from titlemart.storage.scratch import materialize, new_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    require_tables(spark, data_dir, [table_name])
    return spark.read.parquet(table_path(data_dir, table_name))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes its language's certified cutoffs."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    signals = materialize(add_text_signals(docs).drop("text"), "text-signals")
    cutoffs = select_cutoffs(signals, read_corpus_table(spark, data_dir, "labels"))
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = ("base_failed", "kept", "failed_rules")
    return apply_cutoffs(signals, cutoffs).select("doc_id", *signal_cols, *result_cols)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The ``held_out`` quarter is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        *alias_columns(
            held_out=_in_toxicity_holdout(), score="score", predicted=predicted
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule or terms."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    output_cols = (
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
    )
    return classify_urls(pages, SITE_RULES).select(*output_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` third is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the extracted pages."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return extract_pages(
        assemble_captures(read_records(spark, archive_dir, with_payloads=False))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th id, excluding self-matches."""
    vector = quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % QUERY_SPACING == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER_FILE)
    digests = alias_columns(
        ids_sha256=sha2("ids", 256), decoded_sha256=sha2("decoded", 256)
    )
    return encode_and_decode(docs, tokenizer_file).select(
        "doc_id", "n_tokens", *digests
    )


QUERIES = (
    document_licenses,
    packed_sequences,
    quality_verdicts,
    near_duplicate_classes,
    toxicity_scores,
    url_verdicts,
    document_languages,
    archive_round_trip,
    nearest_embeddings,
    token_round_trip,
)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    pieces = split_documents(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all but the held-out quarter, using negative labels only to estimate the prior."""
    train_docs = docs.where(~_in_toxicity_holdout())
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    (prior,) = (
        semi_join_parent(doc_labels, train_docs, ["doc_id"])
        .select(avg("toxic"))
        .first()
    )
    return fit_toxicity(train_docs, doc_labels.where("toxic = 1"), prior or 0.0)


def _in_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

import zlib
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from tallyhouse.crosscheck import build_expected_sql
from tallyhouse.llm import queries
from tallyhouse.llm.frames import store
from tallyhouse.llm.html_text import INLINE_TAGS
from tallyhouse.llm.tables import SCHEMAS, read_table
from tallyhouse.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from tallyhouse.session import create_literal_df
from tallyhouse.sources.datasets import input_path
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    make_reference_encoder,
    prose,
)

QUERIES_WITH_REFERENCE_SQL = [
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.repeated_passage_removals,
    queries.archived_pages,
]
EDGE_CASE_TEXTS = [None, "", "word " * 5000, "É b", "É B", "é\vb", *[prose(1, 40)] * 3]


class VisibleTextParser(HTMLParser):
    """Extract a page's visible text lines using the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html)
        self.lines = [
            line.strip(" \t\r") for line in self.text.split("\n") if line.strip(" \t\r")
        ]

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.text += "" if tag in INLINE_TAGS else "\n"

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def write_corpus(spark, output_dir, texts):
    """Write the texts as the documents and pages tables, with null metadata and no labels."""
    rows_by_table = {
        "documents": [(n, text, None, None, None) for n, text in enumerate(texts)],
        "pages": [(n, None, text) for n, text in enumerate(texts)],
    }
    for table_name, schema in SCHEMAS.items():
        df = create_literal_df(
            spark,
            rows_by_table.get(table_name, []),
            dict(map(str.split, schema.split(", "))),
        )
        pq.write_table(df.toArrow(), input_path(str(output_dir), table_name))
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(input_path(data_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(build_expected_sql(query.__name__))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_token_counts_and_packed_pieces_match_reference_tokenizer(spark, small_dir):
    encode = make_reference_encoder(Vocabulary.load(queries.TOKENIZER_FILE))
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_dir, "documents").collect()
    }
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], TOKEN_DTYPE)
        for doc_id, text in texts.items()
    }
    expected_counts = [
        (n, len(texts[n].encode()), len(tokens) - 1, len(tokens) > 1025)
        for n, tokens in tokens_by_doc.items()
    ]
    assert_rows(queries.document_token_counts(spark, small_dir), expected_counts)
    pieces = queries.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) * 2048 < total_tokens * 1.02


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    docs_df = read_table(spark, medium_dir, "documents")
    assert (
        fraction_matching(predictions_df.join(docs_df, "doc_id"), "lang_pred = lang")
        > 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_quality(spark, medium_dir).filter("held_out")
    labelled_df = store(
        predictions_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    assert fraction_matching(labelled_df.filter("quality = 1"), "predicted = 1") > 0.97
    assert fraction_matching(labelled_df.filter("quality = 0"), "predicted = 0") > 0.8


def test_site_wide_boilerplate_removal_matches_brute_force(spark, large_dir):
    pages = [
        (page_id, urlsplit(url).hostname, VisibleTextParser(html).lines)
        for page_id, url, html in read_table(spark, large_dir, "pages").collect()
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count > max(2, pages_per_host[key[0]] / 10)
    }
    expected = [
        (page_id, "\n".join(line for line in lines if (host, line) not in boilerplate))
        for page_id, host, lines in pages
    ]
    result_df = queries.pages_without_boilerplate(spark, large_dir)
    assert boilerplate
    assert_rows(result_df.select("page_id", "kept_text"), expected)


def test_each_stage_removes_only_its_target_documents(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    positive_labels_df = read_table(spark, small_dir, "labels").filter("quality = 1")
    sample_rows = (
        docs_df.join(positive_labels_df, "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
        .take(3)
    )
    # Reversing the word order preserves a text's quality without duplicating any other document.
    clean_text, leak_base, spam_base = (
        " ".join(row.text.split()[::-1]) for row in sample_rows
    )
    item_text = read_table(spark, small_dir, "benchmark").first().text
    injected_texts = [
        clean_text,
        spam_base.replace(" ", "$$$ "),
        clean_text,
        replace_words(clean_text, [50]),
        f"{leak_base} {item_text}",
    ]
    rows = [
        (1000 + n, text, "en", "test", len(text))
        for n, text in enumerate(injected_texts)
    ]
    docs_df = store(
        docs_df.union(spark.createDataFrame(rows, docs_df.schema)).coalesce(2)
    )
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = store(stage(spark, docs_df, small_dir))
        assert (
            filtered_df.schema == docs_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        remaining_indices = {
            row.doc_id - 1000 for row in filtered_df.filter("source = 'test'").collect()
        }
        assert remaining_indices == {0, *range(stage_number + 1, len(injected_texts))}
        docs_df = filtered_df
    pieces_df = corpus_pipeline.pack(spark, docs_df, small_dir)
    assert_rows(
        pieces_df.select("doc_id").distinct(), docs_df.select("doc_id").collect()
    )


def test_stages_handle_edge_case_rows_and_extra_columns(spark, odd_dir):
    df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "É b")] * 2
    )
    for _, stage in corpus_pipeline.STAGES:
        df = store(stage(spark, df, odd_dir))
    assert_rows(
        df.filter("start = 0").select("doc_id"), [(n,) for n in (0, 2, 3, 5, 6, None)]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()

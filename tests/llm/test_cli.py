"""Tests for the CLI commands, using synthetic documents and web pages."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import main
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.warc import read_archive
from tests.comparing import assert_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    replace_words,
    prose,
    table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on a DataFrame and return its output path."""

    def run_command(command, df, *options):
        input_path = str(tmp_path / f"for-{command}")
        output_path = str(tmp_path / command)
        df.coalesce(1).write.mode("ignore").parquet(input_path)
        main([command, input_path, output_path, *options])
        return output_path

    return run_command


def test_filter_commands_can_be_chained(spark, run, tmp_path):
    text = prose(1, 100)
    item_text = prose(2, 20)
    side_input_path = str(tmp_path / "side")
    schema = {
        "item_id": "bigint",
        "text": "string",
        "doc_id": "bigint",
        "quality": "int",
    }
    table(spark, [(1, item_text, 0, 1)], schema).write.parquet(side_input_path)
    docs_df = create_documents_df(
        spark,
        enumerate([text, text.upper(), replace_words(text, [9]), f"so {item_text}"]),
    )
    for command, *options, expected_count in [
        ("quality", "--labels", side_input_path, "--min-score", "0", 4),
        ("exact-dedup", "--fold", 3),
        ("near-dedup", 2),
        ("decontaminate", "--benchmark", side_input_path, 1),
    ]:
        docs_df = spark.read.parquet(run(command, docs_df, *options))
        assert docs_df.count() == expected_count
    assert_rows(docs_df, [(0, text, *COLLIDING_COLUMN_NAMES)])


def test_languages_substring_dedup_token_counts_and_pack_commands(spark, run, tmp_path):
    rows = [
        (1, "the old house", "en"),
        (2, "das alte Haus", "de"),
        (3, "the old door", None),
    ]
    docs_df = table(
        spark, rows, {"doc_id": "bigint", "text": "string", "lang": "string"}
    )
    read_parquet = spark.read.parquet
    tokenizer_args = ["--tokenizer", TOKENIZER_FILE]
    assert (
        read_parquet(run("languages", docs_df)).filter("doc_id = 3").first().lang_pred
        == "en"
    )
    deduped_df = read_parquet(run("substring-dedup", docs_df, "--window", "2"))
    assert deduped_df.filter("doc_id = 3").first().kept_text == "door"
    counts_df = read_parquet(
        run(
            "token-counts", docs_df, *tokenizer_args, "--cache", str(tmp_path / "cache")
        )
    )
    (sequence,) = read_parquet(
        run("pack", docs_df, *tokenizer_args, "--end-id", "1")
    ).collect()
    assert sequence.n_tokens == sum(row.n_tokens + 1 for row in counts_df.collect())


def test_cleans_and_archives_pages_without_overwriting_output(spark, run):
    rows = [
        (n, f"https://example.org/{n}", f"<p>Menu</p><p>Story {n}</p>")
        for n in range(3)
    ]
    pages_df = table(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    cleaned_df = spark.read.parquet(run("line-dedup", pages_df))
    assert_rows(
        cleaned_df.select("page_id", "kept_text"), [(n, f"Story {n}") for n in range(3)]
    )
    assert read_archive(spark, run("archive", pages_df)).count() == 3
    with pytest.raises(AnalysisException, match="already exists"):
        run("archive", pages_df)

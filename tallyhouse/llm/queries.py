"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from tallyhouse.llm.decontamination import find_benchmark_overlaps
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.frames import store
from tallyhouse.llm.html_text import extract_page_texts
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import remove_boilerplate
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tables import held_out, read_table
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.llm.warc import read_archive, resolve_revisits, write_archive
from tallyhouse.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 1024
MIN_QUALITY_SCORE = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, words_per_shingle=3, threshold=0.85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a new cache, and flag those over the token limit."""
    cache = TokenCountCache(
        spark, create_scratch_folder(spark, "counts"), Vocabulary.load(TOKENIZER_FILE)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and spans. Training excludes the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove lines repeated across its site."""
    return remove_boilerplate(extract_page_texts(read_table(spark, data_dir, "pages")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps with the benchmark."""
    docs = read_table(spark, data_dir, "documents")
    return find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document for matching a 13-word window in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. Training excludes the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    path = create_scratch_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    payload_columns = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = store(
        read_archive(spark, path).withColumns(payload_columns).drop("url", "payload")
    )
    return resolve_revisits(records, list(payload_columns)).select(
        "page_id",
        *payload_columns,
        "record_type",
        col("response_page_id").alias("refers_to")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the corpus tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, Vocabulary.load(TOKENIZER_FILE), end_id=END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All but the last preserve the input schema, including extra columns. Only ``doc_id`` and ``text``
are read, and text is never truncated. Null text is treated as empty, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.frames import store
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality, train_quality_model
from tallyhouse.llm.queries import MIN_QUALITY_SCORE, pack_with_checksums
from tallyhouse.llm.tables import held_out, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents.

    Each row is scored on its text alone, including empty and duplicate rows. If there are no
    labels, all rows are kept.
    """
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return drop_low_quality(docs, model, min_score=MIN_QUALITY_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id.

    Duplicate rows and empty texts are also deduplicated. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, 80% similarity).

    Rows with no words or a null id are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its text alone. Empty texts are kept, as are all rows if there is no
    benchmark data.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their ids, into 2,048-token sequences.

    Every row is packed, including duplicates and null ids. Empty text yields a single EOS token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

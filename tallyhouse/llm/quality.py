"""Score and filter documents with a byte-level quality classifier trained on labelled examples."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from tallyhouse.llm.convnet import ByteConvNet
from tallyhouse.llm.frames import select_id_and_content, store, to_utf8_bytes
from tallyhouse.llm.tasks import limit_arrow_batch_size


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8192,
    sample_bytes: int = 64 << 20,
    updates: int = 400,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteConvNet:
    """Train the classifier on a deterministic sample of documents labelled 0 or 1 in ``labels``.

    The sample is capped at ``sample_rows`` documents and ``sample_bytes`` of text, so training cost
    doesn't grow with the corpus. Null ids and any other labels, including null, are ignored. Labels
    are deduplicated by id, keeping the lowest. With no training examples, the model predicts 0.5.
    """
    texts = select_id_and_content(docs, id_column, text_column)
    valid_labels = (
        labels.select(col(id_column).alias("doc_id"), col(label_column).alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(matched_labels.orderBy(*sample_order).limit(sample_rows))
    # The broadcast and the unpartitioned window below both handle at most sample_rows small rows.
    grouped_texts = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    examples = store(grouped_texts.agg(F.min("content").alias("content")))
    cumulative_bytes = F.sum(octet_length("content")).over(
        Window.orderBy(*sample_order)
    )
    budget_flags = examples.select(
        "doc_id", (cumulative_bytes <= sample_bytes).alias("fits")
    )
    sample = examples.join(broadcast(budget_flags.filter("fits")), "doc_id").toArrow()
    sorted_sample = sample.sort_by("doc_id")
    return ByteConvNet.fit(
        sorted_sample["content"].to_pylist(),
        sorted_sample["label"].to_pylist(),
        updates,
        seed,
    )


def quality_score(model: ByteConvNet, text: Column) -> Column:
    """Return the probability that the full text has label 1. Null is scored as empty text."""

    @arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [model.probability(value.as_py()) for value in texts], pa.float64()
            )

    return probability(to_utf8_bytes(text))


def score_quality(
    docs: DataFrame,
    model: ByteConvNet,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row, without a shuffle.

    Ids are passed through, so null ids and duplicate rows are scored normally. Empty input returns
    an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    score = quality_score(model, col(text_column))
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"), score.alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, *, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model, col(text_column)) >= min_score)

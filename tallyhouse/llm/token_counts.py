"""Cached token counting, so that each distinct text is encoded only once per tokenizer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, unhex, xxhash64

from tallyhouse.llm.frames import Normaliser, select_id_and_content, store, unchanged
from tallyhouse.llm.tasks import Rows, chunk_rows, map_rows, cache_per_worker
from tallyhouse.llm.tokenizing import Encoder, Vocabulary
from tallyhouse.sources.folders import Folder

_COUNT_SCHEMA = "digest binary, n_tokens bigint"
_BYTES_PER_BATCH = 4 << 20


class TokenCountCache:
    """An append-only Parquet table of counts by content digest, partitioned by tokenizer version.

    Concurrent jobs may append the same count, so readers deduplicate by digest.
    """

    def __init__(self, spark: SparkSession, path: str, vocabulary: Vocabulary):
        self.spark, self.vocabulary = spark, vocabulary
        self._partition = f"{path}/tokenizer_version={vocabulary.version}"
        Folder(spark.sparkContext, self._partition).create()

    def read(self) -> DataFrame:
        """Read the cached ``digest`` and ``n_tokens`` rows for this tokenizer version."""
        return self.spark.read.schema(_COUNT_SCHEMA).parquet(self._partition)

    def append(self, counts: DataFrame) -> None:
        """Append token counts to the cache."""
        counts.write.mode("append").parquet(self._partition)


def count_tokens(
    docs: DataFrame,
    cache: TokenCountCache,
    *,
    normalise: Normaliser = unchanged,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its normalised text.

    Each distinct text missing from the cache is encoded once, and its count is appended. If there
    are no cache misses, the texts are scanned once and only their digests are shuffled.

    Null and empty texts have zero bytes and zero tokens. Ids are passed through, so null ids and
    duplicate rows are counted normally. Empty input returns an empty result.
    """
    texts = select_id_and_content(docs, id_column, text_column, normalise).withColumns(
        {"digest": unhex(sha2("content", 256)), "copy": xxhash64("doc_id")}
    )
    n_bytes = octet_length("content").cast("bigint").alias("n_bytes")
    digests = store(texts.select("doc_id", n_bytes, "digest", "copy"))
    unique_digests = digests.groupBy("digest").agg(F.min("copy").alias("copy"))
    cache_misses = store(unique_digests.join(cache.read(), "digest", "left_anti"))
    if not cache_misses.isEmpty():
        uncached_texts = texts.join(cache_misses, ["digest", "copy"]).dropDuplicates(
            ["digest", "copy"]
        )
        count_fn = partial(
            _count_partition_tokens,
            cache_per_worker(cache.spark, cache.vocabulary.encoder),
        )
        cache.append(
            map_rows(
                uncached_texts.select("digest", "content"), count_fn, _COUNT_SCHEMA
            )
        )
    cached_counts = (
        cache.read()
        .join(unique_digests, "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    return digests.join(store(cached_counts), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _count_partition_tokens(get_encoder: Callable[[], Encoder], rows: Rows) -> Rows:
    for chunk in chunk_rows(rows, _BYTES_PER_BATCH):
        digests, texts = zip(*chunk, strict=True)
        yield from zip(digests, map(len, get_encoder()(texts)), strict=True)

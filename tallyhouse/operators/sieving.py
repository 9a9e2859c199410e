"""Prefilter rows with a Bloom filter so that only possible matches need to be shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
)

# The filter stores one row of 64-bit words per non-empty page, for a bitset of at most 16 MB.
PAGES = 1 << 17
_WORDS_PER_PAGE = 16


def sieve(
    df: DataFrame, fingerprint: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``lookup_df``.

    A fingerprint is a non-null 64-bit hash; ``lookup_df`` has a single column of them. Each row
    appears in exactly one output, and ``df`` is not shuffled. The first output contains every match
    plus false positives, which increase as the filter fills, so follow it with an exact check.
    """
    page, word_index, mask = _place(col(lookup_df.columns[0]))
    words = [
        bit_or(when(word_index == n, mask).otherwise(0)) for n in range(_WORDS_PER_PAGE)
    ]
    bloom_filter = lookup_df.groupBy(page.alias("_page")).agg(
        array(*words).alias("_words")
    )
    page, word_index, mask = _place(fingerprint)
    probed = df.join(broadcast(bloom_filter), page == col("_page"), "left")
    might_match = get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def _place(fingerprint: Column) -> tuple[Column, Column, Column]:
    """Derive the page, word index and three-bit mask from disjoint bit ranges of a fingerprint."""

    def extract_bits(shift: int, modulus: int) -> Column:
        return pmod(shiftright(fingerprint, shift), lit(modulus)).cast("int")

    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, extract_bits(n, 64)) for n in (0, 6, 12)
    )
    return (
        extract_bits(32, PAGES),
        extract_bits(18, _WORDS_PER_PAGE),
        bit1.bitwiseOR(bit2).bitwiseOR(bit3),
    )

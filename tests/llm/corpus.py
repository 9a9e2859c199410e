"""Helpers for building small synthetic corpora and computing reference results."""

import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.session import create_literal_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "content key row group root payload score kept position page pool digest bundle".split()


def prose(seed, words, vocabulary=5000):
    """Generate random text that shares no long word sequence with text from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def replace_words(text, positions, prefix="x"):
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(spark, rows, schema, partitions=3):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    padded_rows = [(*row, *COLLIDING_COLUMN_NAMES) for row in rows]
    df = create_literal_df(
        spark, padded_rows, schema | dict.fromkeys(COLLIDING_COLUMN_NAMES, "string")
    )
    return df.coalesce(partitions)


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, {"doc_id": "bigint", "text": "string"}, partitions)


def make_reference_encoder(vocabulary):
    """Return a function that encodes a whole text in one call to the tokenizer library."""
    if vocabulary.suffix == ".model":
        return SentencePieceProcessor(model_proto=vocabulary.content).encode
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

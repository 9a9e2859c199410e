import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.frames import fold_case_and_space
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.session import create_literal_df
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, make_reference_encoder, prose

BYTE_LEVEL_VOCABULARY = Vocabulary.load("byte_bpe_50k.json")
WHITESPACE = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000", "  ", "\n\n"]
TEXT_FRAGMENTS = [*WHITESPACE, *".,!'<é中7a", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoders():
    return BYTE_LEVEL_VOCABULARY.encoder(), make_reference_encoder(
        BYTE_LEVEL_VOCABULARY
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encode_by_word, encode_full_text = encoders
    token_ids = encode_by_word([text.encode() for text in texts])
    assert [ids.tolist() for ids in token_ids] == list(map(encode_full_text, texts))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    vocabulary = Vocabulary.load(name)
    rows = [
        (1, None),
        (2, ""),
        (None, "Größe <|endoftext|> </s>"),
        (3, "a b"),
        (3, "a b"),
    ]
    rows += [(4, "a b"), (5, prose(1, 50_000))]
    cache = TokenCountCache(spark, str(tmp_path), vocabulary)
    encode = make_reference_encoder(vocabulary)
    expected = [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]
    assert_rows(count_tokens(create_documents_df(spark, rows), cache), expected)
    assert cache.read().count() == 4


def test_encodes_only_cache_misses_and_isolates_cache_per_tokenizer(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), BYTE_LEVEL_VOCABULARY)
    # Seed the cache with a deliberately wrong count to distinguish a cache hit from a recount.
    cached_rows = [(hashlib.sha256(b"one two").digest(), 99)] * 2
    cache.append(
        create_literal_df(
            spark, cached_rows, {"digest": "binary", "n_tokens": "bigint"}
        )
    )
    docs_df = create_documents_df(spark, [(1, "One  two"), (2, "one")])
    for _ in range(2):
        result_df = count_tokens(docs_df, cache, normalise=fold_case_and_space)
        assert_rows(result_df, [(1, 7, 99), (2, 3, 1)])
        assert cache.read().count() == 3
    other_cache = TokenCountCache(
        spark, str(tmp_path), Vocabulary.load("piece_bpe_32k.model")
    )
    assert other_cache.read().isEmpty()


def test_handles_empty_input(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), BYTE_LEVEL_VOCABULARY)
    assert count_tokens(create_documents_df(spark, []), cache).isEmpty()

import numpy as np
import pytest

from tallyhouse.llm.convnet import STRIDE, WIDTH, ByteConvNet, chunk_text_bytes
from tallyhouse.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.comparing import assert_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, create_documents_df, prose, table

LABEL_LAYOUT = {"doc_id": "bigint", "quality": "int"}


def spam(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (spam, prose)[n % 2](n, 20 + n)) for n in range(60)] + [
        (None, "x"),
        (60, None),
    ]
    labels = [(n, n % 2) for n in range(60)] + [(0, 1), (None, 1), (60, None), (99, 1)]
    return train_quality_model(
        create_documents_df(spark, rows), table(spark, labels, LABEL_LAYOUT), updates=80
    )


@pytest.mark.parametrize(
    "length", [0, 1, STRIDE + WIDTH - 3, STRIDE + WIDTH, 5 * STRIDE + 17]
)
def test_every_byte_window_is_contained_in_a_chunk(length):
    content = np.random.default_rng(0).bytes(length)
    chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in chunk_text_bytes(content)]
    assert all(
        any(content[n : n + WIDTH] in chunk for chunk in chunks)
        for n in range(length + 1)
    )


def test_repeated_text_encodes_to_one_symbol_regardless_of_content():
    spam_chunk, lorem_chunk = (
        chunk_text_bytes(phrase * 200)[1] for phrase in (b"spam ", b"lorem ipsum ")
    )
    assert len({*spam_chunk, *lorem_chunk}) == 1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [layer.shape for layer in ByteConvNet.untrained(rng)]
    net = ByteConvNet(*(rng.normal(0, 0.1, shape) for shape in shapes))
    text = rng.bytes(700)
    for layer, gradient in zip(
        net, net.gradients([chunk_text_bytes(text)], [1]), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, layer.shape)
        loss_before = -np.log(net.probability(text))
        layer += perturbation
        loss_delta = -np.log(net.probability(text)) - loss_before
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_classifies_unseen_documents(spark, model):
    clean_rows = [(n, prose(n, 80)) for n in range(100, 110)]
    spam_rows = [(n, spam(n, 80)) for n in range(9)]
    filtered_df = drop_low_quality(
        create_documents_df(spark, clean_rows + spam_rows), model, min_score=0.5
    )
    assert_rows(filtered_df, [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows])


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = prose(1, 100_000)
    rows = [(1, None), (2, ""), (None, "é"), (3, "é"), (3, "é")]
    rows += [(4, long_text), (5, long_text + spam(2, 900))]
    result_rows = score_quality(create_documents_df(spark, rows), model).collect()
    scores = dict(result_rows)
    assert len(result_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[1] == scores[2] and scores[None] == scores[3] and scores[5] < scores[4]
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(ByteConvNet, "fit", lambda texts, *_: texts)
    docs_df = create_documents_df(spark, [(n, "ten bytes.") for n in range(50)])
    labels_df = table(spark, [(n, 1) for n in range(50)], LABEL_LAYOUT)
    assert len(train_quality_model(docs_df, labels_df, sample_rows=7)) == 7
    assert len(train_quality_model(docs_df, labels_df, sample_bytes=45)) == 4


def test_handles_empty_input_or_training_data(spark):
    empty_model = train_quality_model(
        create_documents_df(spark, []), table(spark, [], LABEL_LAYOUT)
    )
    assert score_quality(create_documents_df(spark, []), empty_model).isEmpty()
    assert empty_model.probability(b"anything") == 0.5

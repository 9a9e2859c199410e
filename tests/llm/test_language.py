from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.language import identify_languages, train_language_model, viterbi
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, table

EXAMPLE_LAYOUT = {"lang": "string", "text": "string"}
ENGLISH = "the weather was nothing that they thought worth watching through the window"
GERMAN = (
    "die Straßenbahn fährt pünktlich zwischen den schönen Häusern zur nächsten Brücke"
)
RUSSIAN = "сегодня хорошая погода и мы идём гулять"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        (None, GERMAN),
        ("en", None),
    ]
    return train_language_model(table(spark, rows, EXAMPLE_LAYOUT))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 6, 6, 7, 11])
    scores = rng.normal(0, 2, (11, 3))
    priors = rng.normal(0, 1, 3)
    scores[3, 0] = -np.inf

    def score_path(offset, labels):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            priors[labels[0]]
            + sum(scores[n, x] for n, x in enumerate(labels, offset))
            - switches
        )

    paths = viterbi(scores, bounds, priors, penalty=1)
    for (offset, end), runs in zip(pairwise(bounds), paths, strict=True):
        predicted_labels = [
            label for start, stop, label in runs for _ in range(start, stop)
        ]
        assert len(predicted_labels) == end - offset
        if predicted_labels:
            best_score = max(
                score_path(offset, labels)
                for labels in product(range(3), repeat=len(predicted_labels))
            )
            assert score_path(offset, predicted_labels) == pytest.approx(best_score)


def test_mixed_language_text_is_segmented_into_spans(spark, model):
    segments = [
        "they thought the weather was worth nothing",
        "zwischen schönen Häusern",
        "жук",
    ]
    text = "😀 {}. {}, {}!".format(*segments)
    result = identify_languages(create_documents_df(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in result.spans] == segments
    assert [span.lang for span in result.spans] == ["en", "de", "ru"]
    assert (result.lang_pred, result.score) == ("en", pytest.approx(36 / 61, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \N{COMBINING ACUTE ACCENT} ?!"),
        (None, GERMAN.upper()),
    ]
    rows += [
        (4, RUSSIAN),
        (4, RUSSIAN),
        (5, f"{GERMAN} " * 900 + f"{ENGLISH} " * 2000),
        (6, "中文"),
    ]
    result_df = identify_languages(create_documents_df(spark, rows), model)
    assert_rows(
        result_df.selectExpr(
            "doc_id", "lang_pred", "score > 0 AND score <= 1", "size(spans)"
        ),
        [(n, "und", False, 0) for n in (1, 2, 3)]
        + [(None, "de", True, 1), *[(4, "ru", True, 1)] * 2]
        + [(5, "en", True, 2), (6, "en", True, 1)],
    )


def test_handles_empty_input_or_training_data(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    empty_model = train_language_model(table(spark, [], EXAMPLE_LAYOUT))
    assert_rows(
        identify_languages(create_documents_df(spark, [(1, ENGLISH)]), empty_model),
        [(1, "und", 0.0, [])],
    )

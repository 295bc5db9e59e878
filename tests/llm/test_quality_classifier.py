from itertools import pairwise, product

import numpy as np
import pytest

from basketry.llm.crf import LinearChainCRF, negative_log_likelihood
from basketry.llm.quality_classifier import fit_quality_model, score_quality
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_low_quality_text, make_prose

OFFSETS = np.array([0, 1, 6, 8])


def line(seed: int, length: int = 20) -> str:
    return make_prose(seed, length).replace("\n", " ")


def make_page(n: int) -> str:
    """Build a synthetic page. Every fifth has a low-quality body; two in three get a clean header and footer."""
    body = (
        make_prose(n, 40 + n % 200)
        if n % 5
        else "\n".join(make_low_quality_text(n + 4 * k, 30 + n % 50) for k in range(3))
    )
    return f"{line(n + 1)}\n{body}\n{line(n + 2)}" if n % 3 else body


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return (
        LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))),
        rng.normal(size=(8, 3)),
        rng.integers(0, 2, 8),
    )


@pytest.fixture(scope="module")
def labels(spark):
    return lambda input_rows: spark.createDataFrame(
        input_rows, "doc_id LONG, label INT"
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    docs = corpus((n, make_page(n)) for n in range(400))
    return fit_quality_model(docs, labels([(n, int(n % 5 > 0)) for n in range(400)]))


def test_crf_marginals_and_likelihood_match_brute_force(chains):
    crf, features, observed_labels = chains

    def compute_path_weight(start: int, path) -> float:
        transition_score = sum(crf.transitions[pair] for pair in pairwise(path))
        return np.exp(
            features[start : start + len(path)] @ crf.weights @ path + transition_score
        )

    marginals, loss = [], 0
    for start, end in pairwise(OFFSETS):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.array([compute_path_weight(start, path) for path in paths])
        marginals += list(weights @ paths / weights.sum())
        loss -= np.log(
            compute_path_weight(start, observed_labels[start:end]) / weights.sum()
        )
    assert crf.marginals(features, OFFSETS) == pytest.approx(marginals)
    assert negative_log_likelihood(crf, features, observed_labels, OFFSETS)[
        0
    ] == pytest.approx(loss)


def test_gradient_matches_finite_differences(chains):
    crf, features, observed_labels = chains
    loss, gradient = negative_log_likelihood(crf, features, observed_labels, OFFSETS)
    for step, derivative in zip(1e-6 * np.eye(7), gradient):
        perturbed_crf = LinearChainCRF(
            crf.weights + step[:3], crf.transitions + step[3:].reshape(2, 2)
        )
        perturbed_loss, _ = negative_log_likelihood(
            perturbed_crf, features, observed_labels, OFFSETS
        )
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_classifies_held_out_pages_accurately(corpus, model):
    scores = rows(
        score_quality(corpus((n, make_page(n)) for n in range(1000, 1300)), model),
        "doc_id",
        "score",
    )
    assert np.mean([(score >= 0.5) == (n % 5 > 0) for n, score in scores]) >= 0.99


def test_lines_are_classified_and_weighted_by_length(corpus, model):
    lines = [
        line(1, 60),
        line(2, 60),
        "",
        make_low_quality_text(0, 40),
        make_low_quality_text(4, 40),
        line(3, 200),
    ]
    ((_, score, line_probs),) = rows(
        score_quality(corpus([(1, "\n".join(lines))]), model)
    )
    assert [None if prob is None else prob > 0.5 for prob in line_probs] == [
        True,
        True,
        None,
        False,
        False,
        True,
    ]
    assert score == pytest.approx(
        np.average([prob or 0 for prob in line_probs], weights=list(map(len, lines))),
        abs=0.01,
    )


def test_scores_for_edge_case_and_duplicate_rows_depend_only_on_text(corpus, model):
    texts = [*EDGE_CASE_TEXTS, make_prose(0, 150_000), "Fine.\n" * 3000]
    scores = rows(
        score_quality(corpus([(None, "x"), *list(enumerate(texts)) * 2]), model),
        "doc_id",
        "score",
    )
    assert len(scores) == 2 * len(texts) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[1::2] == scores[2::2]
    assert [score for _, score in scores[1:9]] == [0] * 8 and scores[-3][1] > 0.9


def test_training_sample_respects_limits_and_skips_invalid_rows(corpus, labels, caplog):
    docs = corpus(
        [
            (None, "a"),
            (50, None),
            (51, "a\n" * 99),
            *[(n, "a\nb") for n in range(30)] * 2,
        ]
    )
    labels_df = labels(
        [
            (None, 1),
            (50, 1),
            (51, 1),
            (52, 1),
            (0, 0),
            (0, None),
            *((n, 1) for n in range(30)),
        ]
    )
    with caplog.at_level("INFO", "basketry"):
        for limits in ({"max_lines": 98}, {"max_lines": 9}, {"max_documents": 1}):
            fit_quality_model(docs, labels_df, **limits)
    sample_sizes = [
        record.args for record in caplog.records if record.msg.startswith("Training")
    ]
    assert (
        sample_sizes[0] == (30, 29)
        and sample_sizes[1][0] == 4
        and sample_sizes[2][0] <= 1
    )


def test_empty_labels_produce_neutral_score(corpus, labels, caplog):
    docs = corpus([(1, "Some text.")])
    assert rows(score_quality(docs, fit_quality_model(docs, labels([]))), "score") == [
        (0.5,)
    ]
    assert "cannot tell them apart" in caplog.text

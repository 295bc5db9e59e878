"""Tests for language identification, using synthetic languages built from small sets of syllables."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import kneser_ney
from basketry.llm.blocks import TextBlock
from basketry.llm.kneser_ney import build_levels, iter_ngrams, surprisal, symbol_table
from basketry.llm.language import fit_language_model, identify_languages
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

SYLLABLES = {
    "hill": "ba ke li mo nu ra se ti".split(),
    "lake": "ba ke li mo un ar es it".split(),
    "wood": "жи ло ма ну ре ti".split(),
}
UNKNOWN_SYLLABLES = "ab ek il om qu zy".split()


def make_labeled_documents(start_id: int, count: int, min_length: int) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (
            n,
            make_prose(n, min_length + n % 50, SYLLABLES[languages[n % 3]]),
            languages[n % 3],
        )
        for n in range(start_id, start_id + count)
    ]


def grams(*texts: str) -> np.ndarray:
    return np.concatenate(
        [
            batch
            for batch, _ in iter_ngrams(TextBlock.of(pa.array(texts)), symbol_table())
        ]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(
        corpus(
            [
                *make_labeled_documents(0, 1500, 10),
                (None, None, "hill"),
                (1, make_prose(0, 999, UNKNOWN_SYLLABLES), None),
            ]
        )
    )


def test_probabilities_match_reference_kneser_ney():
    train_text = " ".join(make_prose(0, 300).lower().replace(".", "").split())
    test_text = "bake limo q zuzuzu"
    counts = {4: Counter(f"__ {train_text}"[i : i + 4] for i in range(len(train_text)))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        level = counts[len(ngram)]
        successor_counts = [n for other, n in level.items() if other[:-1] == ngram[:-1]]
        count_of_counts = Counter(level.values())
        discount = (count_of_counts[1] + 3) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 4
        )
        lower_order_prob = reference_probability(ngram[1:])
        if not successor_counts:
            return lower_order_prob
        return (
            max(level[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    (bits,) = surprisal(
        [build_levels(*np.unique(grams(train_text), return_counts=True))],
        grams(test_text),
    )
    assert np.exp2(-bits) == pytest.approx(
        [
            reference_probability(f"__ {test_text}"[i : i + 4])
            for i in range(len(test_text))
        ]
    )


@pytest.mark.parametrize("context", ["bak", "qqb", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    levels = build_levels(*np.unique(grams(make_prose(0, 500)), return_counts=True))
    (bits,) = surprisal(
        [levels], grams(context)[-1] >> 16 | np.arange(2**16, dtype=np.uint64) << 48
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_ngrams_are_independent_of_adjacent_texts_and_batch_boundaries(monkeypatch):
    texts = ["Bake,  LIMO! ", "a", "é\U00020000 nu"]
    expected = np.concatenate([grams(text) for text in texts])
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 3)
    assert grams(texts[0], "", "12", *texts[1:]).tolist() == expected.tolist()


def test_identifies_known_languages_and_rejects_unknown_language(corpus, model):
    known_docs = make_labeled_documents(5000, 600, 10)
    unknown_docs = [(n, make_prose(n, 30, UNKNOWN_SYLLABLES)) for n in range(50)]
    predictions = rows(
        identify_languages(corpus(unknown_docs + known_docs), model),
        "doc_id",
        "closest",
        "language",
    )
    assert all(
        closest in SYLLABLES and language == "und"
        for _, closest, language in predictions[:50]
    )
    assert [closest for _, closest, _ in predictions[50:]] == [
        lang for _, _, lang in known_docs
    ]
    assert np.mean([language == "und" for _, _, language in predictions[50:]]) < 0.03


def test_closest_language_is_undetermined_only_for_texts_without_letters(corpus, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        make_prose(0, 100, SYLLABLES["hill"])
        + make_prose(1, 400_000, SYLLABLES["lake"]),
    ]
    input_rows = [(None, "bake"), (0, None), *enumerate(texts)]
    predictions = rows(
        identify_languages(corpus(input_rows), model),
        "doc_id",
        "closest",
        "probability",
    )
    for (_, text), (_, closest, probability) in zip(
        input_rows, predictions, strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert closest in SYLLABLES and 1 / 3 <= probability <= 1
        else:
            assert (closest, probability) == ("und", 0)
    assert predictions[-1][1] == "lake"


def test_split_model_respects_broadcast_limit_and_matches_broadcast_model(corpus):
    train_df = corpus(
        [*make_labeled_documents(0, 300, 50), (300, "한국어 \U00020000語 " * 9, "far")]
    )
    models = split_model, broadcast_model = fit_language_model(
        train_df, max_broadcast_grams=600
    ), fit_language_model(train_df)
    (arrays,) = split_model.models.costs.args
    assert (
        split_model.models.tables
        and not broadcast_model.models.tables
        and 400 < len(arrays[0].hashes) <= 600
    )
    assert (split_model.usual_bits, split_model.max_excess) == (
        broadcast_model.usual_bits,
        broadcast_model.max_excess,
    )

    known_docs = make_labeled_documents(5000, 60, 30)
    edge_cases = [*EDGE_CASE_TEXTS, "국어 한국", make_prose(0, 30, UNKNOWN_SYLLABLES)]
    docs = corpus([(None, "bake qu"), *list(enumerate(edge_cases)) * 2, *known_docs])
    actual_df, expected_df = (
        identify_languages(docs, model).fillna({"doc_id": -1, "bits_per_char": -1})
        for model in models
    )
    assert rows(actual_df, "doc_id", "closest")[-60:] == [
        (n, lang) for n, _, lang in known_docs
    ]
    label_columns = ("doc_id", "closest", "language")
    score_columns = ("doc_id", "bits_per_char", "probability")
    assert rows(actual_df, *label_columns) == rows(expected_df, *label_columns)
    assert np.array(rows(actual_df, *score_columns)) == pytest.approx(
        np.array(rows(expected_df, *score_columns)), rel=1e-4
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(corpus):
    docs = corpus([(1, "same", "b"), (2, "same", "a")])
    assert (
        rows(
            identify_languages(docs, fit_language_model(docs)), "closest", "probability"
        )
        == [("a", 0.5)] * 2
    )
    assert (
        rows(identify_languages(docs, fit_language_model(corpus([]))), "closest")
        == [("und",)] * 2
    )

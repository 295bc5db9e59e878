import random
import re

import pytest

from basketry.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)
from tests.expected import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_low_quality_text,
    make_prose,
    count_repeated_trigram_words,
    words,
)


def test_text_signals_match_python_reference(corpus):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 100_000),
        *(make_low_quality_text(n, 90) for n in range(4)),
    ]
    texts += [
        "".join(rng.choices("aAb#|.  \n\r", k=rng.randrange(60))) for _ in range(300)
    ]

    def compute_expected_signals(text: str) -> tuple:
        text_words = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        n_symbols, n_letterless_words = len(re.findall("[#*$%&|<>]", text)), sum(
            not any(map(str.isalpha, w)) for w in text_words
        )
        return (
            len(text_words),
            sum(map(len, text_words)),
            n_symbols,
            len(lines) - len(set(lines)),
            count_repeated_trigram_words(text),
            n_letterless_words,
        )

    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letterless_words",
    )
    signals_df = compute_text_signals(corpus(enumerate(texts)).select("doc_id", "text"))
    assert rows(signals_df, "doc_id", *columns) == [
        (n, *compute_expected_signals(text or "")) for n, text in enumerate(texts)
    ]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies_on_good = (0.98, 0.9, 0.95, 0.7, 0.85)
    accuracies_on_bad = (0.6, 0.9, 0.8, 0.75, 0.4)

    def simulate_votes(is_good: bool) -> list:
        accuracies = accuracies_on_good if is_good else accuracies_on_bad
        return [
            None if rng.random() < 0.2 else is_good == (rng.random() < accuracy)
            for accuracy in accuracies
        ]

    votes_df = spark.createDataFrame(
        [(simulate_votes(n % 10 < 7),) for n in range(20_000)], "votes ARRAY<BOOLEAN>"
    )
    model = fit_label_model(votes_df, rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (*model.right_on_good, *model.right_on_bad) == pytest.approx(
        (*accuracies_on_good, *accuracies_on_bad), abs=0.03
    )


def test_rejects_low_quality_text_and_keeps_prose_that_fails_one_rule(corpus):
    texts = [make_prose(n, 60 + n) for n in range(280)] + [
        make_prose(n, 90).replace(".", "") for n in range(20)
    ]
    texts += [make_low_quality_text(n, 60 + n) for n in range(60)] + [
        make_prose(0, 49),
        *EDGE_CASE_TEXTS,
    ]
    verdicts = rows(
        evaluate_quality(corpus(enumerate(texts))),
        "doc_id",
        "kept",
        "votes",
        "base_failed",
    )
    assert [n for n, kept, _, _ in verdicts if kept] == list(range(300))
    assert all(False in votes for _, _, votes, _ in verdicts[280:300])
    assert sum(not base_failed for _, _, _, base_failed in verdicts[300:]) == 45


def test_heavily_duplicated_text_does_not_bias_label_model(corpus):
    texts = [
        *(make_prose(n, 60) for n in range(40)),
        *(make_low_quality_text(n, 60) for n in range(8)),
    ]
    baseline, with_duplicates = (
        rows(evaluate_quality(corpus(enumerate(texts + texts[-1:] * copies))))
        for copies in (0, 500)
    )
    assert with_duplicates[: len(texts)] == baseline


def test_keeps_all_clean_rows_and_filters_by_text_without_python_udfs(corpus, capsys):
    clean_rows = [
        (None, make_prose(0, 70)),
        (1, make_prose(1, 51)),
        *((n, make_prose(n, 50 + n)) for n in range(1, 100)),
    ]
    docs = corpus([*clean_rows, (None, "too short"), (1, None)])
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "text") == clean_rows

    for df in (filtered_df, compute_text_signals(docs.select("text"))):
        df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)

import random

import numpy as np
import pyarrow as pa

from basketry.llm import substrings
from basketry.llm.blocks import TextBlock
from basketry.llm.substrings import (
    CHUNK_WORDS,
    MATCH_WORDS,
    find_chunk_ends,
    gear_hashes,
    remove_repeated_passages,
)
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, windows, words


def cuts(text: str) -> np.ndarray:
    block = TextBlock.of(pa.array([text]))
    return find_chunk_ends(block, block.words(), CHUNK_WORDS)


def test_gear_hashes_match_bytewise_rolling_hash():
    data = make_prose(0, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 4) + int(substrings._GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunk_lengths_vary_and_insertion_affects_only_nearby_boundaries():
    text = make_prose(0, 1000)
    before = cuts(text)
    after = cuts(f"three new words {text}") - 3
    assert set(np.diff(before)) == set(range(1, CHUNK_WORDS + 1))
    assert before[before > 15].tolist() == after[after > 15].tolist()


def test_detects_all_duplicate_passages_over_50_words_without_false_positives(corpus):
    rng, texts = random.Random(0), []
    for n in range(150):
        passage = (
            make_prose(n, 51)
            if n % 2
            else " ".join(rng.choices("abcdefghijklmnopqrstuvwxyé", k=51))
        )
        for _ in range(2):
            padding = [
                make_prose(rng.randrange(10**9), rng.choice([0, 1, 9, 40]))
                for _ in range(2)
            ]
            texts.append(f"{padding[0]}\n{passage} {padding[1]}".strip())
    footer = make_prose(999, MATCH_WORDS - 1)
    texts += [f"{make_prose(1000 + n, 80)} end{n}\n{footer}" for n in range(20)]

    for doc_id, cleaned_text, removed_bytes, spans in rows(
        remove_repeated_passages(corpus(enumerate(texts)))
    ):
        text_bytes = texts[doc_id].encode()
        assert bool(spans) == (doc_id < 300 and doc_id % 2 == 1)
        for start, end in reversed(spans):
            removed_windows = windows(
                words(text_bytes[start:end].decode()), MATCH_WORDS
            )
            assert removed_windows and set(removed_windows) <= set(
                windows(words(texts[doc_id - 1]), MATCH_WORDS)
            )
            text_bytes = text_bytes[:start] + text_bytes[end:]
        assert (cleaned_text, removed_bytes) == (
            text_bytes.decode(),
            len(texts[doc_id].encode()) - len(text_bytes),
        )


def test_keeps_duplicate_text_only_in_document_with_lowest_id(corpus, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    text = make_prose(0, 200)
    actual = rows(
        remove_repeated_passages(corpus((n, text) for n in reversed(range(100)))),
        "doc_id",
        "text",
    )
    assert actual == [(0, text), *((n, "") for n in range(1, 100))]


def test_deduplicates_passage_repeated_within_document(corpus):
    passage = make_prose(0, 100)
    ((cleaned_text, removed_bytes),) = rows(
        remove_repeated_passages(corpus([(1, f"{passage} {passage}")])),
        "text",
        "removed_bytes",
    )
    assert cleaned_text.startswith(passage) and removed_bytes > 0.7 * len(passage)


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(corpus):
    text = make_prose(0, 80)
    other_text = make_prose(1, 80)
    long_text = make_prose(2, 120_000)
    edge_case_rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], 10))
    docs = corpus([*[(1, text)] * 7, (1, other_text), (None, text), *edge_case_rows])
    expected = [
        (None, ""),
        *sorted([*[(1, text)] * 7, (1, other_text)]),
        *((n, text or "") for n, text in edge_case_rows),
    ]
    assert rows(remove_repeated_passages(docs), "doc_id", "text") == expected

"""Tests for token counting, encoding and decoding, using the `tokenizers` library as the reference."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from basketry.llm.blocks import TextBlock
from basketry.llm.bpe import BpeEncoder, decode, encode, encode_and_decode
from basketry.llm.token_counts import count_tokens
from basketry.llm.vocabulary import NO_TOKEN, load_vocabulary
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_low_quality_text, make_prose

PIECES = [
    *"'''   \n\t\xa0\x85\x1cstmdlvreS1²!.é日\U0001f36b<|",
    "ll",
    "<|endoftext|>",
    "the",
    "=" * 40,
    "ab" * 40,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_low_quality_text(n, 100) for n in range(4)),
    make_prose(0, 400_000),
    make_prose(1, 3000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary)


@pytest.fixture
def quirky(tmp_path):
    """Return a synthetic tokenizer and vocabulary that contain the token `abc` but encode it as `a` + `bc`."""
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("aa", "a"),
        ("aa", "aa"),
        ("c", "ab"),
        ("bc", "bc"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "quirky.json"))
    return tokenizer, load_vocabulary(str(tmp_path / "quirky.json"))


def expected_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(encoder, tokenizer, texts):
    assert encoder.encode(TextBlock.of(pa.array(texts))).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_encoding_matches_reference_across_unicode_planes(encoder, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s {chr(code_point)}"
            for code_point in code_points[offset::200]
        )
        for offset in range(200)
    ]
    assert encoder.encode(TextBlock.of(pa.array(texts))).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_verify_accepts_correct_proposals_and_rejects_incorrect_ones(
    encoder, vocabulary
):
    words, _, _ = vocabulary.pre_tokenizer.distinct(
        TextBlock.of(pa.array([make_prose(0, 5000)]))
    )
    proposed_ids = encoder.propose(words)
    merged_ids = np.full(len(words.data), NO_TOKEN)
    vocabulary.merge(words, np.arange(len(words)), merged_ids)
    is_correct = np.logical_and.reduceat(proposed_ids == merged_ids, words.offsets[:-1])
    assert 0.1 < is_correct.mean() < 0.9
    assert encoder.verify(words, proposed_ids).tolist() == is_correct.tolist()


def test_unreachable_token_skips_whole_word_fast_path(corpus, quirky):
    tokenizer, vocabulary = quirky
    assert vocabulary.spellings.filter(~vocabulary.is_whole).to_pylist() == [b"abc"]
    rng = random.Random(0)
    texts = [
        "abc",
        *(
            "".join(rng.choices("aabc", k=rng.choice([3, 5, 9, 80])))
            for _ in range(2000)
        ),
    ]
    expected = expected_ids(tokenizer, texts)
    assert (
        BpeEncoder(vocabulary).encode(TextBlock.of(pa.array(texts))).to_pylist()
        == expected
    )
    counts = rows(
        count_tokens(corpus(enumerate(texts)), vocabulary), "doc_id", "n_tokens"
    )
    assert counts == list(enumerate(map(len, expected)))


def test_edge_case_rows_round_trip_with_correct_token_counts(
    corpus, vocabulary, tokenizer
):
    input_rows = [(None, "no id"), (0, TEXTS[0]), *enumerate(TEXTS)]
    ids = expected_ids(tokenizer, [text for _, text in input_rows])
    expected = [
        (doc_id, tokens, text or "") for (doc_id, text), tokens in zip(input_rows, ids)
    ]
    assert rows(encode_and_decode(corpus(input_rows), vocabulary)) == expected
    expected_counts = [
        (doc_id, len(text.encode()), len(tokens)) for doc_id, tokens, text in expected
    ]
    assert rows(count_tokens(corpus(input_rows), vocabulary)) == expected_counts


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT CAST(x'61ff62' AS STRING) AS text")
    assert rows(
        invalid_utf8_df.select(decode(encode("text", vocabulary), vocabulary))
    ) == [("a\ufffdb",)]


def test_decoding_matches_reference_for_arbitrary_ids(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(60_000), 50_256])
            for _ in range(n)
        ]
        for n in range(60)
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 64]]), "n INT, ids ARRAY<INT>"
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert rows(df.select("n", decode("ids", vocabulary))) == list(enumerate(expected))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not plain byte-level BPE"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.arrays import IntMap
from basketry.llm.blocks import TextBlock, iter_text_blocks
from tests.llm.texts import lowered, words

TEXTS = st.lists(
    st.text("aZ@[é日\U0001f36b\x00\x08\x0e \t\n\r\xa0", max_size=30),
    min_size=1,
    max_size=6,
)


def split_by_offsets(values, offsets) -> list[list]:
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_text_block_processes_each_text_independently(texts):
    block = TextBlock.of(pa.array(["before", *texts])[1:])
    assert [bytes(text).decode() for text in block.lowered()] == list(
        map(lowered, texts)
    )
    assert split_by_offsets(*block.code_points()) == [
        list(map(ord, text)) for text in texts
    ]

    lines, offsets = block.lines()
    lines = [bytes(line).decode().removesuffix("\n") for line in lines]
    assert split_by_offsets(lines, offsets) == [text.split("\n") for text in texts]

    word_spans = block.words()
    decoded_words = [
        block.data[start:end].tobytes().decode()
        for start, end in zip(word_spans.starts, word_spans.ends)
    ]
    assert split_by_offsets(decoded_words, word_spans.offsets) == list(
        map(words, texts)
    )
    hashes = block.word_hashes(word_spans)
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )


def test_iter_text_blocks_yields_each_row_once_and_isolates_oversized_rows():
    texts = pa.array(["ab", "", "cd", "x" * 50, "", "ef"])
    blocks = [
        [bytes(text) for text in block]
        for (block,) in iter_text_blocks(texts, block_bytes=4)
    ]
    assert blocks == [[b"ab", b"", b"cd"], [b"x" * 50], [b"", b"ef"]]


def test_int_map_matches_dict_lookup():
    keys = np.random.default_rng(0).integers(0, 2**62, 20_000)
    entries = {key: value for value, key in enumerate(keys[::2].tolist())}
    assert IntMap(entries, -1)[keys].tolist() == [
        entries.get(key, -1) for key in keys.tolist()
    ]
    assert set(IntMap({}, 7)[keys]) == {7}

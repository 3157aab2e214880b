"""Test vectorized TextBlock operations against Python string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import textblocks
from moodwire.llm.textblocks import ALPHANUMERIC, NON_SPACE, TextBlock, iter_text_blocks
from tests.llm.corpora import plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aAbé😷\x00 ,\n", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    block = TextBlock.of(pa.array(texts, pa.string())).lowered()
    for char_class, tokenize in (
        (NON_SPACE, spaced_words),
        (ALPHANUMERIC, plain_words),
    ):
        words, expected = block.words(char_class), [
            word for text in texts for word in tokenize(text)
        ]
        assert [word.decode() for word in words.strings().to_pylist()] == expected
        assert words.counts().tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(words.hashes(), expected)))
            == len(set(words.hashes()))
            == len(set(expected))
        )


@given(TEXTS)
@settings(deadline=None)
def test_windows_do_not_cross_text_boundaries(texts):
    characters = TextBlock.of(pa.array(texts, pa.string())).characters()
    _, hashes = characters.windows(characters.hashes(), 3)
    expected = [text[i : i + 3] for text in texts if text for i in range(len(text) - 2)]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_texts_are_not_split_across_blocks(monkeypatch):
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", 4)
    texts = pa.array(["skipped", "ab", None, "a long text", "", "c"])[1:]
    actual = [
        (texts[row_slice].to_pylist(), block.data)
        for row_slice, block in iter_text_blocks(texts)
    ]
    assert actual == [
        (["ab", None, "a long text"], b"aba long text"),
        (["", "c"], b"c"),
    ]
    assert not list(iter_text_blocks(texts[:0]))

"""Test vectorized text operations against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshotlake.llm.texts import Texts, window_hashes
from snapshotlake.llm.word_cache import WordCache
from tests.llm.corpora import lowered, split_words

TEXTS = st.lists(st.text("aZÉ\x00 \n\v\x1c日", max_size=90), max_size=6)


def view(texts):
    return Texts.of(pa.array(["cut off", *texts], pa.string())[1:])


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_respects_text_boundaries(texts):
    words = view(texts).lowered().words()
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert actual == [word for text in texts for word in split_words(lowered(text))]
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (size - i) for size in range(90) for i in range(size + 1)
    ]
    assert len(set(view(words).words().hashes())) == len(words)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 200))
def test_chunks_contain_each_text_exactly_once(texts, chunk_size):
    assert [
        text.decode() for chunk in view(texts).chunks(chunk_size) for text in chunk
    ] == texts


def test_equal_windows_have_equal_hashes():
    hashes = window_hashes(np.frombuffer(b"abcxabcy", np.uint8), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 7


def test_cache_returns_correct_values_when_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, capacity_bytes=64)
    for text in ("a bb a", "bb cccc a", "cccc"):
        assert cache.lookup(view([text]).words()).to_pylist() == [
            *map(len, text.split())
        ]
    assert sorted(computed_words) == ["", "a", "bb", "cccc", "cccc"]

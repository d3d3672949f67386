"""Tokenising and batching inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm.batches import slice_batches_by_text_size
from deedworks.llm.words import ALPHANUMERIC, WORDS_AND_MARKS, split_words
from tests.llm import brute_force


def word_lists(texts: pa.Array, *classes: bytes) -> list[list[str]]:
    words = split_words(texts, *classes)
    return pa.LargeListArray.from_arrays(words.offsets, words.values).to_pylist()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab1 \n\t\x0b\x00-_é 😀", max_size=12), min_size=1, max_size=5))
def test_words_are_those_of_the_patterns_even_in_a_slice(texts):
    sliced = pa.array(texts, pa.string())[1:]
    assert word_lists(sliced) == [brute_force.words(text) for text in texts[1:]]
    assert word_lists(sliced, ALPHANUMERIC) == [
        list(brute_force.normalized_words(t)) for t in texts[1:]
    ]


def test_runs_of_marks_can_be_words_of_their_own():
    assert word_lists(pa.array(["Oh,no!! é"]), WORDS_AND_MARKS) == [
        ["Oh", ",", "no", "!!", "é"]
    ]


def test_normalised_hashes_ignore_case_and_composition():
    words = split_words(pa.array(["École éCOLE ecole"]))
    assert len(set(words.hashes())) == 3
    assert np.diff(words.hashes(normalise=True)).astype(bool).tolist() == [False, True]


def test_slices_are_bounded_and_cut_no_text():
    batch = pa.record_batch({"text": ["aaa", "", "bb", "c" * 50, "d", "e"]})
    slices = [
        piece["text"].to_pylist() for piece in slice_batches_by_text_size([batch], 5)
    ]
    assert slices == [["aaa", "", "bb"], ["c" * 50], ["d", "e"]]

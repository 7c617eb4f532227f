from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from samewise.llm.arrays import as_varints, from_varints, sizes_to_offsets
from samewise.llm.batches import slice_by_bytes
from samewise.llm.words import Words, word_hashes
from tests.llm.helpers import words_of

TEXTS_STRATEGY = st.lists(
    st.text("aaaab\x00é \t\n\x0b\x1c\u00a0", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_codes_and_hashes_uniquely_identify_words(texts):
    batch = pa.array(["not part of the slice", *texts], pa.string())[1:]
    words, (hashes, offsets) = Words.of(batch), word_hashes(batch)
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded_words[start:end] for start, end in pairwise(words.offsets)] == [
        words_of(text) for text in texts
    ]
    assert offsets.tolist() == words.offsets.tolist()
    assert (
        len(set(zip(decoded_words, hashes)))
        == len(set(decoded_words))
        == len(set(hashes))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for batch_slice in slice_by_bytes(pa.array(texts, pa.string()), 20)
        for text in texts[batch_slice]
    ] == texts


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
@settings(deadline=None)
def test_varints_round_trip(int_lists):
    values = np.array([value for int_list in int_lists for value in int_list], np.int64)
    encoded = as_varints(values, sizes_to_offsets(list(map(len, int_lists))))
    assert [from_varints(data).tolist() for data in encoded.to_pylist()] == int_lists

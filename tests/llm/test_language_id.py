"""N-gram cells of texts."""

import time

import numpy as np

from mapledger.llm import language_id


def test_only_letters_make_ngrams():
    want = language_id.cells_of(b"to be")
    for text in ("to be", "To  BE", "12to_½ be!", "to\n𝟘²\tbe", "__to--be__"):
        assert np.array_equal(language_id.cells_of(text.encode()), want)
    assert not len(language_id.cells_of("½ _ 12 𝟘".encode()))


def test_a_megabyte_is_cut_within_a_fraction_of_a_second():
    text = ("Die Katze sitzt auf der Matte. " * 33_000).encode()
    times = []
    for _ in range(3):
        start = time.process_time()
        language_id.cells_of(text)
        times.append(time.process_time() - start)
    assert min(times) < 0.6

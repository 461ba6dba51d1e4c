"""Hashes of stretches of text."""

import numpy as np
import pyarrow as pa

from larder.llm.texts import Texts, span_hashes


def whole_hashes(texts):
    found = Texts.of(pa.array(texts))
    return span_hashes(found.prefix_hashes(), found.bounds[:-1], found.bounds[1:])


def test_regular_texts_differ():
    # These two have equal polynomial sums modulo any power of two up to 2**64.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    first, second, again = whole_hashes([one, other, one])
    assert first == again != second


def test_equal_stretches_have_equal_hashes_anywhere():
    text = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8).tobytes().decode()
    found = Texts.of(pa.array([text, "x" + text]))
    starts = np.arange(len(text) - 8)
    sums = found.prefix_hashes()
    first = span_hashes(sums, starts, starts + 8)
    assert (first == span_hashes(sums, starts + len(text) + 1, starts + len(text) + 9)).all()
    assert len(np.unique(first)) == len({text[i : i + 8] for i in starts})

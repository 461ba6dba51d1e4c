"""Word and subword scores against plain versions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm.language_model import score_documents
from larder.llm.subword_lattice import Lattice, read_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def segmentations(word: bytes, pieces: dict[bytes, float]) -> float:
    """The probability of a word, summed over every way to cut it."""
    if not word:
        return 1.0
    cuts = [i for i in range(1, len(word) + 1) if word[:i] in pieces]
    return sum(pieces[word[:i]] * segmentations(word[i:], pieces) for i in cuts)


def test_lattice_sums_over_all_segmentations():
    names = [b" ", b" a", b"a", b"b", b"ab", b"ba", b"aba", b" abab", bytes([195]), bytes([169]), "é".encode()]
    weights = np.arange(1, len(names) + 1) / 100
    pieces = dict(zip(names, weights))
    words = ["abab", "a", "bé", "ababababab", "éaé"]
    lattice = Lattice(names)
    found = np.exp(lattice.log_probabilities(pa.array(words), np.log(weights)))
    assert found == pytest.approx([segmentations(b" " + w.encode(), pieces) for w in words])
    # The expected pieces spell as many bytes as the words have.
    times = np.array([3, 1, 2, 1, 5])
    counts = lattice.expected_counts(pa.array(words), times, np.log(weights))
    n_bytes = sum(t * (1 + len(w.encode())) for t, w in zip(times, words))
    assert counts @ [len(n) for n in names] == pytest.approx(n_bytes)


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_word_scores_equal_a_plain_version(docs, frequent):
    training = F.col("doc_id") % 3 != 0
    found = score_documents(docs, training, MODEL, rounds=1, frequent=frequent).collect()
    rows = docs.collect()
    learned = Counter(t for r in rows if r.doc_id is not None and r.doc_id % 3 for t in tokens(r.text))
    whole = sum(learned.values()) + len(learned) + 1
    expected = []
    for row in rows:
        own = tokens(row.text)
        base = sum(math.log10((learned[t] + 1) / whole) for t in own)
        expected.append((row.doc_id, len(own), sum(learned[t] > 0 for t in own), round(base, 6)))
    got = [(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found]
    assert Counter(got) == Counter(expected)
    assert {r.train_tokens for r in found} == {sum(learned.values())}
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_scores_do_not_depend_on_what_is_sent_to_the_tasks(docs):
    few, many = (
        sorted((r.n_tokens, round(r.score, 6)) for r in score_documents(docs, F.lit(True), MODEL, 1, n).collect())
        for n in (20, 1 << 18)
    )
    assert few == many


def test_learning_makes_new_texts_likelier(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    totals = [
        score_documents(docs, ~held_out, MODEL, rounds).where("not training").agg(F.sum("score")).first()[0]
        for rounds in (0, 1, 2)
    ]
    assert totals[0] < totals[1] < totals[2]


def test_empty_table_and_no_training_rows(docs, empty):
    assert score_documents(empty, F.lit(True), MODEL).count() == 0
    found = score_documents(docs, F.lit(None).cast("boolean"), MODEL).collect()
    assert len(found) == docs.count() and {r.n_known for r in found} == {0}


def test_pieces_cover_every_byte():
    names, weights = read_pieces(MODEL)
    assert {bytes([b]) for b in range(256)} <= set(names)
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)

"""The counts behind the quality rules, against a plain version."""

import re
from collections import Counter

from larder.llm.boosted_rules import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_equal_a_plain_version(spark, docs):
    # Repeated lines and windows, made up for the test.
    more = [(900, "a b c d e f a b c d e g\nx\nx\n \n \nX\n", None, None, None, None), (901, "w " * 30 + "é # é", None, None, None, None)]
    rows = docs.union(spark.createDataFrame(more, docs.schema))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality_verdicts(rows, labels).collect()
    got = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found
    )
    assert got == Counter((r.doc_id, *plain_counts(r.text)) for r in rows.collect())
    assert not any(r.kept for r in found if r.base_failed)

import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, score string, id_key string"

# Made-up syllables, so that texts look like prose without being any.
PARTS = ["ba", "co", "din", "er", "fu", "gal", "ho", "in", "ju", "ko", "lum", "mi", "no", "or", "pe", "é"]


def prose(seed: int, n_words: int = 60) -> str:
    """Words made up for the tests; the same seed gives the same text."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(PARTS, k=draw.randint(1, 4))) for _ in range(n_words)]
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, tied, repeated, long."""
    base = prose(1)
    words = base.split(" ")
    near = " ".join([*words[:-1], "changed"])
    return [
        None, "", " \n\t ", "one", "two words", base, base, near, prose(2) + "\n" + base, prose(3),
        "ab" * 400, "same same " * 60, "menu line that every page of this site repeats at its top\n" + prose(4),
        prose(5, 4000), "É!! | ### *** 123 <b>", "!!! ... ???",
    ]


@pytest.fixture(scope="session")
def docs(spark: SparkSession):
    """Odd documents, with repeated rows, missing ids and columns whose names
    operators use themselves."""
    texts = odd_texts()
    rows = [(i, t, "xx" if i % 2 else None, ["a", "b", None][i % 3], "s", "k") for i, t in enumerate(texts)]
    menu = "Menu line that every page of this site repeats at its top"
    rows += [(100 + i, f"{menu}\n{prose(50 + i)}", "xx", "a", "s", "k") for i in range(6)]
    rows += [rows[5], (None, texts[5], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark: SparkSession):
    return spark.createDataFrame([], SCHEMA)

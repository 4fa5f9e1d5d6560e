from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n long, band string, rank int, copies int"


def made_up_texts() -> dict[int, str | None]:
    """Random words made up for the tests: copies, edited copies, shared passages, repeats, junk and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiourstlnmdpé") for _ in range(rng.randint(1, 9))) for _ in range(700)]
    prose = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(rng.randint(4, 16))) for _ in range(n))
    texts: dict[int, str | None] = {i: prose(rng.randint(1, 14)) for i in range(100)}
    for i in range(100, 125):
        texts[i] = texts[i - 100]
    for i in range(125, 160):
        found = texts[i % 7 + 20].split(" ")
        for _ in range(rng.randint(0, 6)):
            found[rng.randrange(len(found))] = rng.choice(vocabulary)
        texts[i] = " ".join(found)
    passage = prose(4)
    for i in range(160, 175):
        texts[i] = f"{prose(3)}\n{passage}\n{prose(2)}"
    odd = [None, None, "", "", " \t\n ", "a", "A", "one two", "ONE\x0btwo", "x" * 700, "ab" * 400, "#|$ " * 40, "same line of words\n" * 30,
           prose(900), "\x1c \x85   é", " a  b \n c ", "🙂 " * 130, "the end\n"]
    return texts | {200 + i: text for i, text in enumerate(odd)}


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators use inside."""
    rows = [(d, t, [None, "xx", "yy"][d % 3], [None, "s1", "s2", "s3"][d % 4], 1, "b", 2, 3) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

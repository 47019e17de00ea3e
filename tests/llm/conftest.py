"""Small tables of texts, made up for the tests."""

import random

import pytest
from pyspark.sql import Row

LONG = "word " * 30_000


def text_rows(seed: int = 5, count: int = 60) -> list[tuple[int, str | None]]:
    """Invented texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = make(20), []
    for i in range(count):
        words = make(rng.randrange(5, 80))
        if i % 5 == 1 and texts[-1]:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
        if i % 7 == 0:
            words[3:3] = passage
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "One two", texts[3], texts[3], "a b\x1cc  d", LONG, passage and " ".join(passage[:13])]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def rows():
    return text_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([Row(doc_id=i, text=t, block=i, label="x", component=None, spans="s") for i, t in rows],
                                 "doc_id long, text string, block long, label string, component string, spans string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")

import random
import string

import pytest


def sentence(seed: int, words: int = 30) -> str:
    """Invented words, the same for each seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(string.ascii_lowercase, k=pick.randint(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", "   ", "word", "Ünïcödé ▁ text  with   spaces\n\ttabs", "a\0b", "x " * 5000, "😀 😀", sentence(1, 40), sentence(1, 40)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, null ids and columns whose names operators use themselves."""
    rows = [(i, t, 0.5, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "word", 0.5, "x"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, passages string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

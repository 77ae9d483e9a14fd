"""Made-up documents with the odd rows that every corpus job has to handle."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, shard string"
LATIN = "la le lu ra re ru ma me mu na ne nu sa se su ta te tu".split()


def prose(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(LATIN, k=draw.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """By id: prose, exact and near copies, shared passages, repeats, white space, empty and null texts."""
    passage = prose(1000, 60)
    out = {i: prose(i, 30 + 7 * i) for i in range(40)}
    out |= {40 + i: out[i] for i in range(5)}
    out |= {50 + i: f"{out[20 + i]} {prose(500 + i, 3)}" for i in range(5)}
    out |= {60 + i: f"{prose(600 + i, 25)}\n{passage}\n{prose(700 + i, 25)}" for i in range(5)}
    out |= {70: "", 71: None, 72: " \t\n", 73: "one two three", 74: "ONE two\x0bthree", 75: "été 中文 1 2 3",
            76: " ".join(["again"] * 50), 77: "\n".join(["the same line"] * 12), 78: prose(78, 30_000), 79: "#$%& | <>" * 9}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 7 else None, "big" if i % 3 else (None if i % 2 else f"s{i % 5}"), "clash")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)

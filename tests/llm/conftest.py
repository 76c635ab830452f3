"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, fingerprint string, key int"


def sentence(seed: int, n_words: int) -> str:
    """Invented prose: words of two to four syllables, a full stop now and then."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(["ba", "ri", "to", "ne", "lu", "ska", "mé"], k=draw.randint(1, 4))) for _ in range(n_words)]
    return " ".join(word + "." * (draw.random() < 0.1) for word in words)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank and very long texts, copies, near copies, shared passages and repeated lines."""
    passage = sentence(99, 60)
    long = sentence(7, 30_000)
    return [
        None, "", " \n\t ", "one", "two words", passage, passage, f"{sentence(1, 50)} {passage}\n{sentence(2, 40)}",
        sentence(3, 200), sentence(3, 200).replace("ba", "bo", 1), long, "x" * 5000, "same line here\nsame line here\n\nsame line here",
        f"{sentence(4, 40)}\n{sentence(4, 40)}", "Señor 𝄞 日本語 it's\x1c <|endoftext|>\r\nend  ", *(sentence(i, 80) for i in range(20, 40)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with nulls elsewhere and columns whose names the operators use, too."""
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", None, None, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]

"""Small document tables; all texts in these tests are made up."""

from __future__ import annotations

import random

import pytest

#: Columns that operators use themselves; they must not get in their way.
CLASHING = "key string, n_words string, line_key string, removed_key string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", None, None, *["x"] * 5) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}").repartition(3)

    return make


@pytest.fixture(scope="session")
def corpus():
    """Texts with copies, near copies, shared passages and odd cases among them."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    texts += [f"{t}\n{passage}" for t in texts[:15]]
    for text in texts[15:40]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    base = " ".join(rng.choices(words, k=90)).split(" ")
    for i in range(25):  # a large group of near copies
        texts.append(" ".join([*base[:i], f"w{i}", *base[i + 1 :]]))
    texts += [texts[0], texts[3], texts[3].upper(), "", None, " \n\t ", "one", "one", "a b", "=" * 3000, "x y " * 900]
    return texts

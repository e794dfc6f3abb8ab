"""Small invented corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(seed: int, n: int, words: int) -> list[str]:
    """Texts made up for the tests: few distinct words, shared passages, repeated lines, copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "日本", "a,b", "#x"]
    passages = [[rng.choice(vocabulary) for _ in range(words)] for _ in range(4)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(vocabulary) for _ in range(rng.randrange(words))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts += passage[cut:] + [rng.choice(vocabulary)]
        texts.append("".join(word + rng.choice([" ", " ", "  ", "\n", "\t"]) for word in parts))
    texts += [texts[1], texts[1], "", " \n ", "one", texts[2] + " extra"]
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a documents table of texts, in shuffled order, with odd rows added."""
    def make(texts: list[str | None], odd: bool = True):
        rows = [(i * 3, t, "en", None if i % 7 == 3 else f"s{i % 3}", len(t or ""))
                for i, t in enumerate(texts)]
        if odd:
            rows += [(None, texts[0], "en", "s1", 1), (len(rows) * 3, None, None, None, None),
                     rows[len(rows) // 2], (rows[-1][0], "same id but another text", "en", "s0", 24)]
        random.Random(1).shuffle(rows)
        return spark.createDataFrame(rows, DOCS).repartition(3)
    return make

"""Quality rules as a short-circuit cascade.

A document is kept if it breaks no rule, so the order of the rules changes the
cost only.  Each rule is timed on a sample of the corpus, together with the share
of documents it rejects; those that reject most for their cost go first, and a
rejected document skips the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tuneflow.llm.documents import add_columns
from tuneflow.llm.hashing import window_hashes, words_of

SAMPLE_ROWS = 500  # documents on which the rules are timed
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
BULLETS = ("-", "*", "\u2022", "\u2023", "\u25aa", "\u25cf")  # hyphen, star, dots and triangle
ELLIPSES = ("...", "\u2026")
IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


class TextFacts:
    """Counts over one text, each worked out when first asked for.  A null text has no words."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(self.text.count(c) for c in " \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[str]:
        """Lines with a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @property
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip(" \t").startswith(BULLETS) for line in self.lines)

    @property
    def n_open_lines(self) -> int:
        """Lines that break off with an ellipsis."""
        return sum(line.rstrip(" \t\r").endswith(ELLIPSES) for line in self.lines)

    @property
    def n_letter_words(self) -> int:
        """Words with a letter in them; bytes beyond ASCII count as letters."""
        if not self.words:
            return 0
        letters = IS_LETTER[np.frombuffer(b"".join(self.words), np.uint8)]
        ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, self.n_words))
        return int(np.logical_or.reduceat(letters, np.append(0, ends[:-1])).sum())

    @cached_property
    def word_ids(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)

    @property
    def n_stutters(self) -> int:
        """Words that equal the word before them."""
        return int((self.word_ids[1:] == self.word_ids[:-1]).sum())

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of eight words that the text has twice or more."""
        windows = window_hashes(self.word_ids, REPEAT_WINDOW)
        order = np.argsort(windows)
        equal = windows[order[1:]] == windows[order[:-1]]
        if not equal.any():
            return 0
        again = np.zeros(len(windows), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[:len(windows)] += again
        edges[REPEAT_WINDOW:REPEAT_WINDOW + len(windows)] -= again
        return int((np.cumsum(edges) > 0).sum())


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule if ``broken`` is true of its facts."""

    name: str
    broken: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 20),
    Rule("repetitive", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
STYLE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutter", lambda t: 5 * t.n_stutters > t.n_words),
    Rule("few_letters", lambda t: 5 * t.n_letter_words < 4 * t.n_words),
    Rule("bullet_lines", lambda t: 10 * t.n_bullet_lines > 9 * len(t.lines)),
    Rule("open_lines", lambda t: 10 * t.n_open_lines > 3 * len(t.lines)),
)


def cascade_order(texts: Sequence[str | None], rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` by the documents they reject per second on ``texts``, most first."""
    gains = {}
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for text in texts:
            rejected += rule.broken(TextFacts(text))
        gains[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def judge(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
          facts: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``rejected_by``: the first rule broken in the cascade, null if kept.

    The rule named may differ between runs, as costs do; whether there is one
    does not.  A null text counts as an empty one, an empty table stays empty, and
    every row is judged by itself, repeated or not.  ``facts`` names counts of
    ``TextFacts`` to add as columns, which then are worked out for rejected
    documents as well.
    """
    sample = [row.text for row in docs.select("text").take(SAMPLE_ROWS)]
    ordered = cascade_order(sample, rules)

    def first_broken(text: str | None) -> tuple:
        known = TextFacts(text)
        broken = next((rule.name for rule in ordered if rule.broken(known)), None)
        return (broken, *[getattr(known, fact) for fact in facts])

    return add_columns(docs, ["text"], first_broken,
                       ", ".join(["rejected_by string", *[f"{fact} long" for fact in facts]]))

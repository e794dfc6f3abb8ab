"""Token ids of whole documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import os
import sys
import types
import zlib

import numpy as np
from pyspark.sql import DataFrame

from tuneflow.llm.documents import map_documents

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
KNOWN_WORDS = 1 << 20  # encoded words that a worker process remembers
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = ',.!?-:;()"'  # tokens of their own when they stand alone
WORD_END = "</w>"
LEAD = "é".encode()[0]  # begins every letter beyond ASCII in LETTERS, so it ends none
NONE = 255


class Latin:
    """Numbers below 128 for the bytes of Latin text, apart for those that end a word.

    In a vocabulary with word ends the last byte of a word is another symbol than
    the same byte inside.  With a number for each, written as ASCII characters, a
    byte-level encoder can work on such a vocabulary.  Capitals share the numbers
    of small letters.
    """

    letters = sorted({byte for c in LETTERS for byte in c.encode()})
    last = [*letters, *MARKS.encode()]
    last.remove(LEAD)
    inside, ending = np.full(256, NONE, np.uint8), np.full(256, NONE, np.uint8)
    inside[letters] = np.arange(len(letters))
    gap = len(letters)
    ending[last] = np.arange(gap + 1, gap + 1 + len(last))
    for _table in (inside, ending):
        _table[ord("A"):ord("Z") + 1] = _table[ord("a"):ord("z") + 1]
        _table[0x80:0x9F] = _table[0xA0:0xBF]  # second bytes of À to Þ and à to þ
    is_letter = inside != NONE
    is_space = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
    is_mark = np.isin(np.arange(256), list(MARKS.encode()))
    pattern = f"[\\x00-\\x{gap - 1:02x}]*[\\x{gap + 1:02x}-\\x{gap + len(last):02x}]"


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins words.

    Its vocabulary must number tokens in the order of their merges.  Words of
    Latin letters and single punctuation marks, the bulk of most corpora, go to a
    faster encoder with the same vocabulary.  The tokenizer itself encodes all
    other words, each once: they are remembered.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.latin = tiktoken.Encoding("latin", pat_str=Latin.pattern, special_tokens={},
                                       mergeable_ranks=self._latin_ranks())

    def _latin_ranks(self) -> dict[bytes, int]:
        """The tokens that consist of Latin letters and marks, in the numbers of ``Latin``."""
        symbols = {}  # how the tokenizer writes a byte
        for c in LETTERS + MARKS:
            (shown, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)
            symbols.update(zip(shown, c.encode()))
        ranks = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix(WORD_END)
            if stem and all(symbol in symbols for symbol in stem):
                data = [symbols[symbol] for symbol in stem]
                final = Latin.ending if stem != token else Latin.inside
                ranks[bytes([*Latin.inside[data[:-1]], final[data[-1]]])] = number
        return {token: number for token, number in ranks.items() if NONE not in token}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, as little-endian unsigned 32-bit numbers."""
        raw = (text or "").encode() + b" "
        data = np.frombuffer(raw, np.uint8)
        letter, mark, space = Latin.is_letter[data], Latin.is_mark[data], Latin.is_space[data]
        ends = mark.copy()
        ends[:-1] |= letter[:-1] & ~letter[1:]
        coded = np.where(ends, Latin.ending[data], Latin.inside[data])
        coded[space] = Latin.gap
        odd = coded == NONE
        odd[1:] |= mark[1:] & mark[:-1]
        odd[1:] |= (data[:-1] == LEAD) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # × and ÷
        if not odd.any():
            return self._encode_latin(coded)
        gaps = np.flatnonzero(space)
        which = np.unique(np.searchsorted(gaps, np.flatnonzero(odd)))
        stops = gaps[which].tolist()
        starts = np.where(which > 0, gaps[which - 1] + 1, 0).tolist()
        words = [raw[start:stop] for start, stop in zip(starts, stops)]
        self._learn(words)
        parts, at = [], 0
        for start, stop, word in zip(starts, stops, words):
            if start > at + 1:
                parts.append(self._encode_latin(coded[at:start]))
            parts.append(self.known[word])
            at = stop
        return b"".join([*parts, self._encode_latin(coded[at:])])

    def _encode_latin(self, coded: np.ndarray) -> bytes:
        return _packed(self.latin.encode_ordinary(coded.tobytes().decode("ascii")))

    def _learn(self, words: list[bytes]) -> None:
        new = {word for word in words if word not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set(words)
        listed = list(new)
        coded = self.tokenizer.encode_batch_fast([word.decode() for word in listed],
                                                 add_special_tokens=False)
        self.known.update((word, _packed(c.ids)) for word, c in zip(listed, coded))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process; it outlives tasks in a module of its own."""
    state = sys.modules.setdefault("tuneflow_word_encoders", types.ModuleType("encoders"))
    if definition not in vars(state):
        vars(state)[definition] = WordEncoder(definition)
    return vars(state)[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``(doc_id, piece, start, length, ids_crc32)``.

    A document's ids are those of its text without special tokens, then
    ``end_id``; a null or empty text has just that one.  Only documents longer
    than ``capacity`` are cut.  ``ids_crc32`` is the checksum of the piece's ids
    as little-endian unsigned 32-bit numbers.  The tokenizer file is read here
    and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(doc_id: int | None, text: str | None) -> tuple:
        ids = _encoder(definition.value).encode(text) + end
        starts = range(0, len(ids), 4 * capacity)
        cut = [ids[s:s + 4 * capacity] for s in starts]
        return ([doc_id] * len(cut), range(len(cut)), [s // 4 for s in starts],
                [len(c) // 4 for c in cut], [zlib.crc32(c) for c in cut])

    return map_documents(docs.select("doc_id", "text"), pieces, PIECES)

"""Token counts of whole texts with a whole-token shortcut.

Most words of a text are vocabulary entries of the tokenizer.  ``whole_tokens``
proves once, before any text is read, which entries encode alone as one token;
a word found there counts one without running any merges.  Only the remaining
words go through the tokenizer, and their counts are remembered per worker.

This is exact when a text can be cut before every run of spaces: no piece of
the vocabulary holds a space mark after another character.  ``whole_tokens``
checks that, and a vocabulary that fails the check is counted text by text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from trawl.llm.texts import per_text

SPACE_MARK = "▁"  # how sentencepiece writes a space
REMEMBERED = 400_000  # words whose count a worker keeps, about 60 MB


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def whole_tokens(model: bytes) -> frozenset[str] | None:
    """Words (without their leading space) that encode as exactly one token.

    None when texts of this vocabulary cannot be cut before spaces or line
    breaks, so that counting by words would not be exact.
    """
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces) or processor.encode(" a", out_type=str)[0] != SPACE_MARK:
        return None
    words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and p.strip(SPACE_MARK)]
    return frozenset(w for w, ids in zip(words, processor.encode(words)) if len(ids) == 1)


class _WordCounts(dict):
    """Tokens of a word after a space, or of a word that starts with a line break."""

    def __init__(self, model: bytes, whole: frozenset[str]) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.encode = _processor(model).encode
        self.limit = len(self) + REMEMBERED

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word)) or 1  # an empty word is a lone space
        if word.startswith("\n"):
            n -= 1  # the space that the tokenizer put before it
        if len(self) < self.limit:
            self[word] = n
        return n


@lru_cache(maxsize=2)
def _counter(model: bytes, whole: frozenset[str] | None) -> Callable[[str], int]:
    if whole is None:
        encode = _processor(model).encode
        return lambda text: len(encode(text))
    counts = _WordCounts(model, whole)
    count, runs = counts.__getitem__, re.compile(" +[^ ]*")

    def tokens(text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE_MARK, " ")
        words = text.replace("\n", " \n")
        if words[0] != " " and words[-1] != " " and "  " not in words:
            return sum(map(count, words.split(" ")))
        # runs of spaces stay with the word after them, since they may merge
        return sum(1 + count(run[1:]) if run.startswith(" \n") else count(run[1:]) for run in runs.findall(" " + text))

    return tokens


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each text under a sentencepiece model, without begin or end tokens.

    The model is read here, once, and travels with the job.  A null or empty
    text has no tokens; texts are never cut, whatever their length.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    whole = whole_tokens(model)
    return per_text(lambda: _counter(model, whole), "long", pa.int64())(text)

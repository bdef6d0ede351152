"""Token ids of whole texts under a byte-level BPE tokenizer file, as packed bytes.

Ids are what the ``tokenizers`` library gives.  Since its merges never cross
the pre-tokens of a text, a worker remembers the ids of each word and joins
them.  Texts for which cutting at blanks is not exact (doubled blanks, letters
or signs outside Latin script, special tokens) are encoded whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

REMEMBERED = 300_000  # words whose ids a worker keeps, about 60 MB
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNUSUAL = re.compile("[^\n -~¡-©«-±´-¸»¿-ɏ‐-‧€]")
DOUBLED = re.compile("[\n ][\n ]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Vocabulary as bytes if ids rank its merges and its texts are split by SPLIT, else None."""
    vocab, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
    pre = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        return None
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    ids = [vocab.get(m, -1) for m in joined]
    if ids != list(range(256, 256 + len(ids))):
        return None
    letters = _byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in special}


def _packed(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class WordIds(dict):
    """Packed ids of a word after a space, or of a word that starts with a line break."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = _packed(self.encode(word if word[:1] == "\n" else " " + word))
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian unsigned 32-bit numbers."""
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    whole = Tokenizer.from_str(tokenizer_json)
    whole.no_truncation()
    whole.no_padding()
    ranks = _merge_ranks(spec)
    if ranks is None:
        return lambda text: _packed(whole.encode(text, add_special_tokens=False).ids)
    plain = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    word_ids = WordIds(plain.encode_ordinary).__getitem__
    special = [t["content"] for t in spec["added_tokens"]]

    def encode(text: str) -> bytes:
        if UNUSUAL.search(text) or any(s in text for s in special):
            return _packed(whole.encode(text, add_special_tokens=False).ids)
        if DOUBLED.search(text):
            return _packed(plain.encode_ordinary(text))
        first, *words = text.replace("\n", " \n").split(" ")
        return _packed(plain.encode_ordinary(first)) + b"".join(map(word_ids, words))

    return encode


@lru_cache(maxsize=2)
def plain_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Function from a text to its ids, where the strings of special tokens are ordinary text."""
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    whole.no_truncation()
    whole.no_padding()
    whole.encode_special_tokens = True
    ranks = _merge_ranks(json.loads(tokenizer_json))
    if ranks is None:
        return lambda text: whole.encode(text, add_special_tokens=False).ids
    ordinary = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: whole.encode(text, add_special_tokens=False).ids if UNUSUAL.search(text) else ordinary(text)


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary; empty for special tokens."""
    spec, letters = json.loads(tokenizer_json), _byte_letters()
    vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    found = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
    for piece, i in vocab.items():
        if piece not in special:
            found[i] = bytes(letters[c] for c in piece)
    return found

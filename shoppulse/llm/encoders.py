"""Encode whole texts with a tokenizer file of the tokenizers library, faster than the library does.

Two common kinds of byte-pair tokenizers are recognized from their settings and run by
tiktoken, which merges the same pairs in the same order at a fraction of the time. Any
other file, and any text that holds a special token, is left to the library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import regex

from shoppulse.llm.memo import Memo

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_BYTE_PATTERN = _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The splits of a tokenizer that drops white space, marks word ends and lower-cases.
_WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NOT_LETTERS = regex.compile(_CONTRACTIONS + r"|\p{N}|[^\s\p{L}\p{N}]+")
_ASCII_NOT_LETTERS = regex.compile(_CONTRACTIONS + r"|[0-9]|[^\sa-z0-9]+")
# Marks that end a token before them if a letter or digit stands there.
_MARKS = ".,;:!?#$%&*|"
# Python takes these for white space, the library doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


@cache
def _young() -> re.Pattern:
    """Characters that came after Unicode 3.2: libraries may know them by tables of different age."""
    old = unicodedata.ucd_3_2_0.category
    codes = np.array([old(chr(c)) == "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(codes, prepend=False, append=False)).tolist()
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2])) + "]")


def _byte_of() -> dict[str, int]:
    """Byte-level tokenizers write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(model: dict, end: str = "") -> dict[bytes, int] | None:
    """Ids by token bytes, with a space for the word end; None if merges don't go by id."""
    vocab, byte = model["vocab"], _byte_of()
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != list(range(len(vocab) - len(merged), len(vocab))):
        return None
    cut = -len(end) or None
    return {bytes(byte[c] for c in (t[:cut] if end and t.endswith(end) else t)) + b" " * bool(end and t.endswith(end)): i
            for t, i in vocab.items()}


def _spaced(word: str) -> str:
    """A word normalized and cut where tokens must end, with a space behind each part."""
    if word.isascii():
        return _ASCII_NOT_LETTERS.sub(r" \g<0> ", word.lower()) + " "
    # Letters are lowered one by one: a sigma has no other form at the end of a word.
    word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
    return _NOT_LETTERS.sub(r" \g<0> ", word) + " "


@lru_cache(maxsize=2)
def text_encoder(settings: str) -> Callable[[str], np.ndarray]:
    """A function from a whole text to its ids, given the content of a tokenizer file.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer, parts = Tokenizer.from_str(settings), json.loads(settings)
    special = [t["content"] for t in parts["added_tokens"]]
    model = {k: v for k, v in parts["model"].items() if k not in ("vocab", "merges")}
    plain = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
             "fuse_unk": False, "byte_fallback": False, "ignore_merges": False}
    bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    kind = (parts["normalizer"], parts["pre_tokenizer"], model)
    whole_bytes = (None, bytes_only | {"use_regex": True}, plain | {"end_of_word_suffix": None})
    lower_words = (
        {"type": "Sequence", "normalizers": [
            {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
            bytes_only | {"use_regex": False}]},
        plain | {"end_of_word_suffix": "</w>"})

    def library(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    suffix = "</w>" if kind == lower_words else ""
    ranks = _ranks(parts["model"], suffix) if kind in (whole_bytes, lower_words) else None
    if ranks is None:
        return lambda text: np.frombuffer(library(text), np.uint32)
    pattern = "[^ ]+ " if suffix else _BYTE_PATTERN
    fast = tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def word_ids(word: str) -> bytes:
        if not word.isascii() and _young().search(word):
            return library(word)
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isascii() and stem[-1:].isalnum():
            return words[stem] + words[word[len(stem):]]
        if word.isascii() and not word.islower() and word != word.lower():
            return words[word.lower()]
        return array("I", fast.encode_ordinary(_spaced(word))).tobytes()

    words = Memo(word_ids)  # white space only parts words here, so each is encoded once and remembered

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special) or suffix and any(s in text for s in _SEPARATORS):
            ids = library(text)
        elif suffix:
            ids = b"".join(map(words.__getitem__, text.split()))
        else:
            ids = array("I", fast.encode_ordinary(text))
        return np.frombuffer(ids, np.uint32)

    return encode

"""A byte-pair vocabulary with word ends: pre-tokenisation and batched merging.

Reads the JSON file of a public tokenizer whose text model is: special strings
first, then NFC, lower case, words, single digits and runs of symbols, and
byte-level merges where the last byte of a word carries an end mark.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import regex

#: The same words on plain ASCII text, where a simpler pattern is twice as fast.
_ASCII_WORDS = re.compile(r"[a-z]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ \t-\ra-z0-9]+")
_WORDS = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")
_ID_BITS = np.uint64(32)
_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Vocabulary and merge table of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        symbols = byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols], np.uint64)
        self._last = np.array([vocab[s + end] for s in symbols], np.uint64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.uint64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.uint64)

    def words(self, text: str) -> list[str]:
        """The pre-tokens of a text in order; special strings stay whole."""
        if "<" not in text or not self._split.search(text):
            return self._plain(text)
        out: list[str] = []
        for part in self._split.split(text):
            out += [part] if part in self.special else self._plain(part)
        return out

    @staticmethod
    def _plain(text: str) -> list[str]:
        if text.isascii():
            return _ASCII_WORDS.findall(text.lower())
        # Each capital sigma becomes a medial one: lower case goes by character, not by word.
        return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Byte symbols of ordinary words in one flat array, and where each word starts."""
        raw = [w.encode("utf-8") for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        flat = self._inner[data]
        flat[ends - 1] = self._last[data[ends - 1]]
        return flat, ends - np.fromiter(map(len, raw), np.int64, len(raw))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols, by binary search over the sorted pair keys."""
        pairs = left << _ID_BITS | right
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        return np.where(self._keys[at] == pairs, self._ranks[at], _NO_RANK)

    def merged(self, ranks: np.ndarray) -> np.ndarray:
        """The symbols that pairs of these ranks become."""
        return self._merged[ranks]


@functools.lru_cache(maxsize=4)
def load(path: str) -> WordBpe:
    """The vocabulary of a file, read once per Python worker."""
    return WordBpe(path)


def leftmost(hit: np.ndarray) -> np.ndarray:
    """Of overlapping pairs (runs of marked neighbours) keep every second, from the left."""
    if not (hit[1:] & hit[:-1]).any():
        return hit
    at = np.flatnonzero(hit)
    fresh = np.diff(at, prepend=-2) > 1
    run = np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    out = np.zeros_like(hit)
    out[at[run % 2 == 0]] = True
    return out


def merge_words(bpe: WordBpe, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Merge ordinary words to their final symbols, all words at once.

    Each round replaces, in every word, all pairs of the word's lowest rank.
    That equals merging pair by pair: a pair that a new symbol takes part in
    always has a higher rank than the pair the symbol came from.  Returns the
    symbols of all words in one array and the number of symbols of each word.
    """
    flat, starts = bpe.symbols(words)
    lengths = np.diff(np.append(starts, len(flat)))
    word = np.arange(len(words))
    ranks = np.append(bpe.pair_ranks(flat[:-1], flat[1:]), _NO_RANK)[:len(flat)]
    ranks[starts[1:] - 1] = _NO_RANK
    done_symbols, done_words = [], []
    while len(word):
        lowest = np.minimum.reduceat(ranks, starts)
        open_word = lowest < _NO_RANK
        open_symbol = np.repeat(open_word, lengths)
        done_symbols.append(flat[~open_symbol])
        done_words.append(np.repeat(word[~open_word], lengths[~open_word]))
        hit = leftmost(open_symbol & (ranks == np.repeat(lowest, lengths)))
        flat[hit] = bpe.merged(ranks[hit])
        last = np.zeros(len(flat), bool)
        last[starts + lengths - 1] = True
        last[:-1] |= hit[:-1] & last[1:]
        keep = open_symbol.copy()
        keep[1:] &= ~hit[:-1]
        lengths = (lengths - np.add.reduceat(hit, starts, dtype=np.int64))[open_word]
        starts = np.cumsum(lengths) - lengths
        flat, ranks, hit, last, word = flat[keep], ranks[keep], hit[keep], last[keep], word[open_word]
        stale = hit.copy()
        stale[:-1] |= hit[1:]
        ranks[last] = _NO_RANK
        stale = np.flatnonzero(stale & ~last)
        ranks[stale] = bpe.pair_ranks(flat[stale], flat[stale + 1])
    of_word = np.concatenate([np.zeros(0, np.int64), *done_words])
    symbols = np.concatenate([np.zeros(0, np.uint64), *done_symbols])
    return symbols[np.argsort(of_word, kind="stable")], np.bincount(of_word, minlength=len(words))

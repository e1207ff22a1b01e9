"""Vectorised pre-tokenisation for byte-level BPE tokenizers.

Texts are cut into pre-tokens with array operations over code points. Every
distinct pre-token is encoded by the tokenizer once and remembered, so the work
per text is a lookup. Character classes are asked of the tokenizer itself, so
the cuts follow its own Unicode version.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

LETTER, NUMBER, OTHER, SPACE, MARK = range(5)
#: Code points from here on mark the end of a text, then the special tokens in order.
END = 0x110000
#: Pre-tokens longer than this are looked up by their characters, not by a hash.
LONG = 64
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


class PretokenVocabulary:
    """Cuts texts as one tokenizer does and remembers the ids of each distinct pre-token.

    ``tokenizer_file`` is a byte-level BPE of the ``tokenizers`` library. Special
    strings inside texts become their special ids, as the library does by
    default. ``end_ids`` are put after every text. At most ``capacity``
    pre-tokens are remembered; beyond that the memory starts anew.
    """

    def __init__(self, tokenizer_file: str, end_ids: Sequence[int] = (), capacity: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        kind = json.loads(self._tokenizer.to_str())
        pre = kind["pre_tokenizer"] or {}
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex") or kind["normalizer"]:
            raise ValueError("a byte-level BPE without normalizer and prefix space is needed")
        special = {t.content: i for i, t in sorted(self._tokenizer.get_added_tokens_decoder().items())}
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self._special_code = {s: END + 1 + k for k, s in enumerate(special)}
        self._fixed_ids = [list(end_ids), *([i] for i in special.values())]
        self._classes = np.full(END + 1 + len(special), 255, np.uint8)
        self._classes[END:] = MARK
        self._encode = _piece_encoder(kind["model"]) or (
            lambda piece: self._tokenizer.encode(piece, add_special_tokens=False).ids
        )
        self._capacity = capacity
        rng = np.random.default_rng(7)
        self._base = np.uint64(int(rng.integers(1 << 62)) * 2 + 1)
        self._inverse = np.uint64(pow(int(self._base), -1, 1 << 64))
        self._powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        marks = len(self._fixed_ids)
        self._keys = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int64)
        self._long: dict[str, int] = {}
        self._ids = np.array([i for ids in self._fixed_ids for i in ids], np.uint32)
        self._n_ids = np.array([len(ids) for ids in self._fixed_ids], np.int64)
        self._entries = marks

    def _class_of(self, codes: np.ndarray) -> np.ndarray:
        found = self._classes[codes]
        if (found == 255).any():
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[found == 255]).tolist():
                c = chr(code)
                kind = next((k for k, lead in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(lead + c)) == 1), SPACE)
                self._classes[code] = kind
            found = self._classes[codes]
        return found

    def _codes(self, texts: Sequence[str]) -> np.ndarray:
        """Code points of all texts, each followed by its end mark."""
        joined, marks, at = [], [], 0
        for text in texts:
            last = 0
            for m in self._special.finditer(text):
                joined.append(text[last : m.start()])
                at += m.start() - last
                marks.append((at, self._special_code[m[0]]))
                at, last = at + 1, m.end()
            joined.append(text[last:] if last else text)
            at += len(text) - last
            marks.append((at, END))
            at += 1
        codes = np.frombuffer(("\0".join(joined) + "\0").encode("utf-32-le"), np.uint32).copy()
        where = np.array(marks, np.int64)
        codes[where[:, 0]] = where[:, 1]
        return codes

    def _starts(self, codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Where pre-tokens start."""
        start = np.ones(len(codes), bool)
        start[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == MARK)
        inked = kinds < SPACE
        # The last white space before ink starts anew; a plain space joins what follows.
        last = np.flatnonzero((kinds[:-1] == SPACE) & inked[1:])
        start[last] = True
        start[last[codes[last] == 32] + 1] = False
        quote = np.flatnonzero((codes == 39) & start)
        if len(quote):
            padded = np.concatenate([codes, np.full(3, END, np.uint32)])
            for tail in CONTRACTIONS:
                here = quote[np.all([padded[quote + 1 + k] == ord(c) for k, c in enumerate(tail)], axis=0)]
                start[here + 1] = False
                start[here + 1 + len(tail)] = True
        return np.flatnonzero(start)

    def _hashes(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(codes)
        if len(self._powers[0]) < n:
            with np.errstate(over="ignore"):
                self._powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (self._base, self._inverse))
        power, inverse = self._powers
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
        return (sums[ends] - sums[starts]) * inverse[starts]

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encodes new pre-tokens and returns their slots."""
        ids = [self._encode(p) for p in pieces]
        slots = np.arange(self._entries, self._entries + len(pieces))
        self._ids = np.concatenate([self._ids, np.array([i for x in ids for i in x], np.uint32)])
        self._n_ids = np.concatenate([self._n_ids, np.array([len(x) for x in ids], np.int64)])
        self._entries += len(pieces)
        return slots

    def slots(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every pre-token of the texts, and where each text's end mark stands among them."""
        if self._entries > self._capacity:
            self._forget()
        codes = self._codes(texts)
        kinds = self._class_of(codes)
        starts = self._starts(codes, kinds)
        ends = np.append(starts[1:], len(codes))
        marks = kinds[starts] == MARK
        out = np.empty(len(starts), np.int64)
        out[marks] = codes[starts[marks]] - END
        size = ends - starts
        spelled = lambda k: codes[starts[k] : ends[k]].tobytes().decode("utf-32-le")
        long = np.flatnonzero(~marks & (size > LONG))
        for k in long.tolist():
            piece = spelled(k)
            if piece not in self._long:
                self._long[piece] = int(self._learn([piece])[0])
            out[k] = self._long[piece]
        short = np.flatnonzero(~marks & (size <= LONG))
        keys, first, inverse = np.unique(self._hashes(codes, starts[short], ends[short]), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        slots = np.empty(len(keys), np.int64)
        slots[known] = self._slots[at[known]]
        if not known.all():
            slots[~known] = self._learn([spelled(k) for k in short[first[~known]].tolist()])
            self._keys = np.insert(self._keys, at[~known], keys[~known])
            self._slots = np.insert(self._slots, at[~known], slots[~known])
        out[short] = slots[inverse]
        return out, np.flatnonzero(marks & (codes[starts] == END))

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text: its pre-token frequencies joined with the counts per pre-token, no ids made."""
        if not texts:
            return np.empty(0, np.int64)
        slots, ends = self.slots(texts)
        sums = np.cumsum(self._n_ids[slots])[ends]
        return np.diff(sums, prepend=0)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text (unsigned 32-bit), ``end_ids`` included."""
        if not texts:
            return []
        slots, ends = self.slots(texts)
        first = np.cumsum(self._n_ids) - self._n_ids
        n = self._n_ids[slots]
        until = np.cumsum(n)
        flat = self._ids[np.repeat(first[slots] - (until - n), n) + np.arange(until[-1])]
        return np.split(flat, until[ends][:-1])


def _piece_encoder(model: dict) -> Callable[[str], list[int]] | None:
    """A faster encoder of single pre-tokens, if the model's merges are in the order of their ids."""
    import tiktoken

    vocab, merges = model["vocab"], model["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if made != sorted(made) or model.get("ignore_merges") or len({*made}) != len(made):
        return None
    # The vocabulary file spells bytes that don't print as the characters from U+0100 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printed}))}
    if not byte.keys() <= vocab.keys():
        return None
    made = {*made, *(vocab[c] for c in byte)}
    ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if i in made}
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece


@lru_cache(maxsize=2)
def vocabulary(tokenizer_file: str, end_ids: tuple[int, ...] = ()) -> PretokenVocabulary:
    """The vocabulary of this process, so that later tasks of a worker know what earlier ones have met."""
    return PretokenVocabulary(tokenizer_file, end_ids)


def blocks(texts: Sequence[str], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together have about ``chars`` characters."""
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield first, k
            first, size = k, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)

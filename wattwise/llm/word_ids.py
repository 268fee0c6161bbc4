"""Token ids of whole texts, put together from the ids of their words.

Tokens of the vocabularies used here never cross white space, so the ids of a
text are those of its words in order.  Words repeat far more often than texts
do: each Python worker keeps the ids of the words it has seen, and merges only
new words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

#: Words kept by a worker, and the longest word worth keeping, in bytes.
WORDS = 500_000
LONGEST = 64
#: Stands for the end of a word while it is merged; texts that hold it go to the library.
_END = "\x01"


class KnownWords(dict):
    """What ``encode`` gives for words.  The new words of a batch are encoded together.

    ``kept`` words are known from the start and never forgotten.
    """

    def __init__(self, encode: Callable[[list], Iterable], kept: dict | None = None):
        super().__init__(kept or {})
        self.encode, self.kept = encode, kept or {}

    def of(self, texts: list[list]) -> list[list]:
        """What each word of each text stands for."""
        if len(self) > WORDS:
            self.clear()
            self.update(self.kept)
        found = [list(map(self.get, words)) for words in texts]
        new = {w for words, own in zip(texts, found, strict=True) if None in own for w, x in zip(words, own, strict=True) if x is None}
        if not new:
            return found
        fresh = dict(zip(new, self.encode(list(new)), strict=True))
        self.update((word, x) for word, x in fresh.items() if len(word) <= LONGEST)
        return [
            [fresh[w] if x is None else x for w, x in zip(words, own, strict=True)] if None in own else own
            for words, own in zip(texts, found, strict=True)
        ]


def _bytes_of_letters() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _merger(path: str) -> Callable[[list[bytes]], Iterable[bytes]]:
    """A function from words to their packed ids, by the merges of a vocabulary with word ends.

    Ids rise in the order of the merges.  An end mark behind each part of a
    word joins its last byte before any other merge does.  The words are
    merged as one text; the id of the blank between them shows where each ends.
    """
    import regex
    import tiktoken

    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    letters, suffix = _bytes_of_letters(), held["model"]["end_of_word_suffix"]
    ranks = {}
    for token, rank in held["model"]["vocab"].items():
        ended = token.endswith(suffix) and token != suffix
        body = bytes(letters[c] for c in (token[: -len(suffix)] if ended else token))
        ranks[body + _END.encode() if ended else body] = rank
    merges = tiktoken.Encoding("words", pat_str=f" |[^{_END} ]+{_END}", mergeable_ranks=ranks, special_tokens={})
    pattern = next(p["pattern"]["Regex"] for p in held["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    mark = regex.compile(pattern).sub
    blank = ranks[b" "]

    def merged(words: list[bytes]) -> Iterable[bytes]:
        text = unicodedata.normalize("NFC", b" ".join(words).decode()).lower()
        parts = " ".join(mark(rf"\g<0>{_END}", text).split())
        ids = np.array(merges.encode_ordinary(parts), "<u4")
        return cut(ids, np.flatnonzero(ids == blank), 1)

    return merged


def cut(ids: np.ndarray, at: np.ndarray, skip: int = 0) -> Iterable[bytes]:
    """The packed ids between the given places, without the first ``skip`` of each later part."""
    size, raw = ids.itemsize, ids.tobytes()
    starts, ends = [0, *((at + skip) * size).tolist()], [*(at * size).tolist(), len(raw)]
    return [raw[a:b] for a, b in zip(starts, ends, strict=True)]


@lru_cache(maxsize=2)
def word_ids(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as little-endian unsigned 32-bit numbers.

    For vocabularies that drop white space and case and mark the ends of words.
    The library encodes a text whole if it may hold a special token, which is
    matched before lower-casing.  It also encodes words with a character that
    the merges treat otherwise: the end mark, white space beyond ASCII, or a
    capital sigma, whose small form depends on its place.
    """
    import regex

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library, merged = Tokenizer.from_file(path), _merger(path)
    rare = regex.compile(rf"[{_END}\x1c-\x1fΣ]|[^\S\x20\x09-\x0D]").search
    whole = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encoded(words: list[bytes]) -> list[bytes]:
        if not rare(b" ".join(words).decode()):
            return merged(words)
        odd = {i: whole(text) for i, text in enumerate(w.decode() for w in words) if rare(text)}
        rest = iter(merged([w for i, w in enumerate(words) if i not in odd]))
        return [odd[i] if i in odd else next(rest) for i in range(len(words))]

    known = KnownWords(encoded)

    def encode(texts: list[str]) -> list[bytes]:
        raw = [text.encode() for text in texts]
        special = [b"<|" in r for r in raw]
        ids = known.of([[] if s else r.lower().split() for r, s in zip(raw, special, strict=True)])
        return [whole(t) if s else b"".join(x) for t, s, x in zip(texts, special, ids, strict=True)]

    return encode

"""A word-end BPE vocabulary read from a tokenizers JSON file, and the words it splits texts into."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import regex

PIECE_CHARS = 1 << 16
_LATIN = {r"\p{L}": "a-zA-ZªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\\t-\\r \\x85\\xa0"}
_ALL = {r"\s": "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"}
_GAP = re.compile(rf"[{_ALL[chr(92) + 's']}]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _replaced(pattern: str, classes: dict[str, str]) -> str:
    for name, members in classes.items():
        pattern = pattern.replace(name, members)
    return pattern


class Vocabulary:
    """Pieces, merges and word pattern of a byte-level BPE tokenizer whose last piece of a word is marked.

    The file must normalise with NFC and lower case, keep what its pattern matches, and have an
    end-of-word suffix; any other kind is refused.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or spec["decoder"]:
            raise ValueError(f"{path} is not a lower-case word-end BPE tokenizer")
        self.ids: dict[str, int] = model["vocab"]
        self.merges: list[tuple[str, str]] = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: p for p, i in [*self.ids.items(), *self.special.items()]}
        letters = byte_letters()
        self.inner = [self.ids[c] for c in letters]
        self.final = [self.ids[c + self.suffix] for c in letters]
        pattern = splits[0]["pattern"]["Regex"]
        self._latin = re.compile(_replaced(pattern, _LATIN))
        self._any = regex.compile(_replaced(pattern, _ALL))
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _lower_words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would make a word's last one ς
        text = text.lower()
        return (self._latin if text.isascii() or max(text) <= "ɏ" else self._any).findall(text)

    def word_runs(self, text: str) -> Iterator[list[str]]:
        """The text's words in runs of bounded length; a special token is a run of its own."""
        at = 0
        while at < len(text):
            stop = at + PIECE_CHARS
            gap = _GAP.search(text, stop) if stop < len(text) else None
            stop = gap.start() if gap else len(text)
            part = text[at:stop]
            at = stop
            if self._special and self._special.search(part):
                for i, piece in enumerate(self._special.split(part)):
                    yield [piece] if i % 2 else self._lower_words(piece)
            else:
                yield self._lower_words(part)

    def symbols(self, word: str) -> list[int]:
        """Ids of the word's bytes, the last one in its word-end form."""
        raw = word.encode("utf-8", "surrogatepass")
        return [*map(self.inner.__getitem__, raw[:-1]), self.final[raw[-1]]]


class Memo(dict):
    """Results by word, computed when first asked for; emptied when it holds ``limit`` words."""

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(word)
        if len(word) <= 64:
            self[word] = value
        return value

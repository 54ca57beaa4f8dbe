"""Language of documents by interpolated Kneser-Ney character models, one for each language.

Texts are letters in lower case with single spaces between words. A model of order four gives each
character a probability after the three before it; the language with the lowest cross-entropy per
character wins. The n-grams of all languages lie in arrays sorted by hash, with one column of log
probabilities for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.samples import fold, labelled_sample
from panelkit.llm.words import mix, string_slices

ORDER = 4
ROWS_PER_LANGUAGE = 2000
DISCOUNT = 0.75
UNKNOWN = "und"
_SPACE = 32


def _letter_table() -> np.ndarray:
    """For each UTF-16 code unit its lower-case letter, or a space; surrogates stay, as only letters keep theirs."""
    table = np.full(1 << 16, _SPACE, np.uint16)
    for code in range(1 << 16):
        if 0xD800 <= code < 0xE000:
            table[code] = code
        elif (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_LETTER = _letter_table()
_FAR = re.compile("[\U00010000-\U0010ffff]")  # characters that UTF-16 writes as surrogates


def _far_letters(text: str) -> str:
    """The text with spaces in place of far characters, such as emoji, that are no letters."""
    return _FAR.sub(lambda c: c[0] if c[0].isalpha() else " ", text)


def text_grams(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-character grams of consecutive texts, and the text of each.

    There is one gram for each letter and each space after a word; a text begins after a space.
    """
    raw = data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(text_at[:-1], text_at[1:])]
    if len(data) and data.max() >= 0xF0:  # first byte of a far character
        texts = map(_far_letters, texts)
    parts = [text.encode("utf-16-le", "surrogatepass") for text in texts]
    edge = " ".encode("utf-16-le")
    char = _LETTER[np.frombuffer(edge + edge.join(parts) + edge, np.uint16)]
    text = np.repeat(np.arange(len(parts)), [len(p) // 2 + 1 for p in parts])
    keep = (char[1:] != _SPACE) | (char[:-1] != _SPACE)
    char, text = np.concatenate([[_SPACE] * (ORDER - 1), char[1:][keep]]).astype(np.uint64), text[keep]
    gram = np.zeros(len(text), np.uint64)
    for i in range(ORDER):
        gram = (gram << np.uint64(16)) | char[i : i + len(text)]
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    for i in range(ORDER - 1):  # nothing before a text but spaces
        at = firsts + i
        at = at[(at < len(text)) & (text[np.minimum(at, len(text) - 1)] == text[firsts])]
        known = np.uint64((1 << (16 * (i + 1))) - 1)
        blank = sum(_SPACE << (16 * j) for j in range(i + 1, ORDER))
        gram[at] = (gram[at] & known) | np.uint64(blank)
    return gram, text


def _tail(gram: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of each gram."""
    return gram & np.uint64((1 << (16 * n)) - 1)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return np.where(keys[at] == wanted, values[at], 0) if len(keys) else np.zeros(len(wanted))


class KneserNey:
    """Counts of one language's grams at each order and the interpolated probabilities they give."""

    def __init__(self, gram: np.ndarray, count: np.ndarray, alphabet: int):
        self.levels, self.alphabet = [], alphabet
        for n in range(ORDER, 0, -1):
            context, place = np.unique(gram >> np.uint64(16), return_inverse=True)
            total = np.bincount(place, count, len(context))
            kinds = np.bincount(place, minlength=len(context))
            self.levels.append((gram, count, context, total, kinds))
            gram, count = np.unique(_tail(gram, n - 1), return_counts=True)

    def chance(self, gram: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Probability of each gram's last character after the ones before it."""
        if not n:
            return np.full(len(gram), 1 / self.alphabet)
        keys, count, context, total, kinds = self.levels[ORDER - n]
        before = gram >> np.uint64(16)
        all_, types = _find(context, total, before), _find(context, kinds, before)
        own = np.maximum(_find(keys, count, gram) - DISCOUNT, 0)
        lower = self.chance(_tail(gram, n - 1), n - 1)
        return np.where(all_ > 0, (own + DISCOUNT * types * lower) / np.maximum(all_, 1), lower)


@dataclass
class LanguageModel:
    """Grams in order of their hashes, where each hash prefix begins, and log probabilities by language.

    ``limit`` is the highest cross-entropy at which a text still looks like its language.
    """

    languages: list[str]
    hashes: np.ndarray
    begins: np.ndarray
    cost: np.ndarray
    models: list[KneserNey]
    limit: np.ndarray
    sharpness: float = 1.0

    def costs(self, data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text under each language, and the number of characters."""
        gram, text = text_grams(data, text_at)
        wanted = mix(gram)
        at = self.begins[(wanted >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)]
        last = len(self.hashes) - 1
        open_ = np.flatnonzero(self.hashes[at] < wanted)
        while len(open_):
            at[open_] += 1
            open_ = open_[(at[open_] <= last)]
            open_ = open_[self.hashes[at[open_]] < wanted[open_]]
        at = np.minimum(at, last)
        new = np.flatnonzero(self.hashes[at] != wanted)
        texts = len(text_at) - 1
        fresh = np.stack([-np.log(m.chance(gram[new])) for m in self.models], axis=1)
        out = np.empty((texts, len(self.languages)))
        length = np.bincount(text, minlength=texts)
        for i in range(len(self.languages)):
            each = self.cost[i][at]
            each[new] = fresh[:, i]
            out[:, i] = np.bincount(text, each, texts) / np.maximum(length, 1)
        return out, length

    def predict(self, data: np.ndarray, text_at: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its posterior chance, and whether the text looks like none of the languages."""
        if not self.languages:
            return [UNKNOWN] * (len(text_at) - 1), np.zeros(len(text_at) - 1), np.ones(len(text_at) - 1, bool)
        cost, length = self.costs(data, text_at)
        best = cost.argmin(axis=1)
        lowest = cost[np.arange(len(cost)), best]
        weight = np.exp(-self.sharpness * np.sqrt(length)[:, None] * (cost - lowest[:, None]))
        wordless = length == 0
        score = np.where(wordless, 0, 1 / weight.sum(axis=1))
        odd = wordless | (lowest > self.limit[best] + 3 / np.sqrt(np.maximum(length, 1)))
        return [UNKNOWN if w else self.languages[b] for b, w in zip(best, wordless)], score, odd


PREFIX_BITS = 20


def fit_languages(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Fit on labelled texts: nine tenths give the counts, the rest the calibration."""
    languages = sorted(set(labels))
    code = np.array([languages.index(x) for x in labels], np.int64)
    tune = np.arange(len(labels)) % 10 == 9
    grams: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in languages]
    counts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in languages]
    for row, data, at in string_slices(texts):
        gram, text = text_grams(data, at)
        for i in range(len(languages)):
            found = np.unique(gram[((code == i) & ~tune)[row + text]], return_counts=True)
            grams[i].append(found[0])
            counts[i].append(found[1])
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for own in grams for g in own)]))
    alphabet = len(np.unique(_tail(every, 1))) + 1

    def summed(parts: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        gram, place = np.unique(np.concatenate(parts), return_inverse=True)
        return gram, np.bincount(place, np.concatenate(numbers), len(gram))

    models = [KneserNey(*summed(g, n), alphabet) for g, n in zip(grams, counts)]
    order = np.argsort(mix(every))
    every = every[order]
    hashes = mix(every)
    begins = np.searchsorted(hashes, np.arange(1 << PREFIX_BITS, dtype=np.uint64) << np.uint64(64 - PREFIX_BITS))
    cost = np.stack([-np.log(m.chance(every)).astype(np.float32) for m in models]) if models else np.zeros((0, 0))
    model = LanguageModel(languages, hashes, np.minimum(begins, max(len(hashes) - 1, 0)), cost, models, np.full(len(languages), np.inf))
    held = np.flatnonzero(tune)
    if len(held) and len(hashes):
        parts = [model.costs(data, at) for _, data, at in string_slices(texts.take(pa.array(held)))]
        found, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        own = found[np.arange(len(held)), code[held]]
        for i in range(len(languages)):
            mine = own[(code[held] == i) & (length > 0)]
            if len(mine):
                model.limit[i] = np.quantile(mine, 0.99)
        gap = np.sqrt(length)[:, None] * (found - own[:, None])
        trials = np.geomspace(0.1, 30, 40)
        model.sharpness = float(trials[np.argmin([np.log(np.exp(-np.clip(t * gap, -50, 50)).sum(axis=1)).mean() for t in trials])])
    return model


def identify_languages(
    documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE,
) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for each row of ``documents``.

    The models learn from at most ``rows_per_language`` texts of each language in ``labelled``, which
    has the id, text and language columns; nulls there teach nothing. ``lang_pred`` is a language of
    ``labelled``, or ``und`` for a text that is null or has no letter; ``score`` is its chance among the
    languages. ``rejected`` marks texts that fit their language worse than nearly all known ones do.
    Ids may repeat or be null; other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("label"))
    texts = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(texts, known, rows_per_language).select("id", "text", "label").toArrow().sort_by("id")
    shared = documents.sparkSession.sparkContext.broadcast(fit_languages(sample["text"].combine_chunks(), sample["label"].to_pylist()))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in string_slices(batch.column(1)):
                language, score, odd = shared.value.predict(data, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(language)), pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(odd, pa.bool_())],
                    names=["id", "lang_pred", "score", "rejected"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(identified, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from four of five folds of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return identify_languages(documents, documents.where(fold("doc_id", 5) != 0)).select("doc_id", held_out, "lang_pred", "score", "rejected")

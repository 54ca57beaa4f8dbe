"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Whether a piece of a word is final depends on a limited number of symbols after it. That number is
computed from the merge list, so pieces leave the transducer as soon as they are stable and a word of
any length needs the same memory. Ids leave as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.vocabulary import Memo, Vocabulary, byte_letters
from panelkit.llm.words import string_slices

_NONE = 1 << 40
_WIDE = 1 << 20


class Encoder:
    """Turns texts into token ids.

    ``lookahead`` is the number of symbols after a piece that can still change it. A merge of ``u`` and
    ``v`` is at risk from an earlier merge of ``v`` with some ``y`` to its right, which in turn depends on
    what lies right of ``y``. Earlier merges are known first, so one pass over the list finds the reach.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = vocabulary.ids
        self.rank: dict[int, int] = {}
        self.made: list[int] = []
        size = {p: 1 for p in [*vocabulary.inner, *vocabulary.final]}
        reach: dict[int, int] = {}
        right: dict[int, int] = {}
        for u, v in vocabulary.merges:
            a, b, c = ids[u], ids[v], ids[u + v]
            self.rank[a * _WIDE + b] = len(self.made)
            self.made.append(c)
            size[c] = size[a] + size[b]
            reach[c] = max(reach.get(c, 0), reach.get(a, 0) - size[b], reach.get(b, 0), right.get(b, 0))
            right[a] = max(right.get(a, 0), size[b] + reach[c])
        self.size = size
        self.lookahead = max([1, *reach.values(), *right.values()])
        self.window = 4 * self.lookahead + 256
        self.memo = Memo(self._word)

    def _merged(self, symbols: list[int]) -> list[int]:
        """Apply merges in the order of the list, the leftmost first."""
        get, made = self.rank.get, self.made
        ranks = [get(a * _WIDE + b, _NONE) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == _NONE:
                break
            i = ranks.index(best)
            symbols[i] = made[best]
            del symbols[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get(symbols[i] * _WIDE + symbols[i + 1], _NONE)
            if i:
                ranks[i - 1] = get(symbols[i - 1] * _WIDE + symbols[i], _NONE)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Final pieces of one word, each as soon as no further symbol can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= self.window:
                done, limit = 0, len(held) - self.lookahead
                for piece in self._merged(held.copy()):
                    if done + self.size[piece] > limit:
                        break
                    done += self.size[piece]
                    yield piece
                del held[:done]
        yield from self._merged(held)

    def _word(self, word: str) -> bytes:
        special = self.vocabulary.special.get(word)
        if special is not None:
            return special.to_bytes(4, "little")
        symbols = self.vocabulary.symbols(word)
        pieces = self._merged(symbols) if len(symbols) < self.window else self.stream(symbols)
        return b"".join([p.to_bytes(4, "little") for p in pieces])

    def encode(self, text: str) -> bytes:
        """The text's ids."""
        return b"".join([b"".join(map(self.memo.__getitem__, words)) for words in self.vocabulary.word_runs(text)])


class Decoder:
    """Turns ids back into text, holding back bytes until they complete a character.

    With ``readable``, pieces are joined to words and words parted by spaces. Otherwise the pieces are
    spelled as in the vocabulary file and parted by spaces, which is how a tokenizer without a decoder
    of its own shows them.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        value = {c: b for b, c in enumerate(byte_letters())}
        self.spelled: dict[int, bytes] = {}
        for i, piece in vocabulary.pieces.items():
            if not readable:
                self.spelled[i] = (" " + piece).encode()
            elif piece in vocabulary.special:
                self.spelled[i] = piece.encode() + b" "
            else:
                word = piece.removesuffix(vocabulary.suffix)
                self.spelled[i] = bytes(value[c] for c in word) + b" " * (word != piece)
        self.readable = readable

    def stream(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of consecutive parts of an id stream; a part may end inside a character."""
        machine, first = codecs.getincrementaldecoder("utf-8")("replace"), True
        for part in parts:
            raw = b"".join(map(self.spelled.__getitem__, array("I", part)))
            if first and raw and not self.readable:
                raw, first = raw[1:], False
            yield machine.decode(raw)
        yield machine.decode(b"", True)

    def decode(self, ids: bytes, part: int = 1 << 16) -> str:
        text = "".join(self.stream(ids[i : i + part] for i in range(0, len(ids), part)))
        return text.removesuffix(" ") if self.readable else text


def encode_documents(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", readable: bool = False
) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row: token ids as packed 32-bit integers, and their text.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can read. Null texts are
    empty; an empty text has no ids. Ids of rows may repeat or be null; other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary, readable)
        for batch in batches:
            for row, data, at in string_slices(batch.column(1), 1 << 21):
                raw = data.tobytes()
                ids = [encoder.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ids)), pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())],
                    names=["id", "ids", "decoded"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encoded, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of their decoded text.

    ``tokenizer`` defaults to the 49,000-piece word-end vocabulary in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

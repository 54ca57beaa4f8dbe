"""Number of longest-match word pieces in each text, counted without building the pieces.

The vocabulary is a trie. When a word leaves the trie, a failure link says where matching goes on and
how many whole pieces lie behind, both computed in advance. Each symbol is read once, so counting
takes time in proportion to the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.vocabulary import Memo, Vocabulary, byte_letters
from panelkit.llm.words import string_slices

_SYMBOLS = 512


class PieceCounter:
    """Longest-match automaton over bytes; a word's last byte is a symbol of its own."""

    def __init__(self, vocabulary: Vocabulary):
        value = {c: b for b, c in enumerate(byte_letters())}
        self.child: dict[int, int] = {}
        whole, order = {0: False}, []
        for piece in vocabulary.ids:
            word = piece.removesuffix(vocabulary.suffix)
            symbols = [value[c] for c in word]
            if word != piece:
                symbols[-1] += 256
            node = 0
            for s in symbols:
                step = node * _SYMBOLS + s
                if step not in self.child:
                    self.child[step] = len(whole)
                    whole[len(whole)] = False
                node = self.child[step]
            whole[node] = True
        self.fail, self.popped = [0] * len(whole), [0] * len(whole)
        below: dict[int, list[tuple[int, int]]] = {}
        for step, node in self.child.items():
            below.setdefault(step // _SYMBOLS, []).append((step % _SYMBOLS, node))
        order = [0]
        for parent in order:  # nearer to the root first
            for symbol, node in below.get(parent, []):
                order.append(node)
                if whole[node]:
                    self.popped[node] = 1
                    continue
                count, at = self.popped[parent], self.fail[parent]
                while at * _SYMBOLS + symbol not in self.child:
                    count, at = count + self.popped[at], self.fail[at]
                self.fail[node], self.popped[node] = self.child[at * _SYMBOLS + symbol], count
        self.special = vocabulary.special
        self.memo = Memo(self.count)

    def count(self, word: str) -> int:
        """Pieces of one word; every byte is a piece, so a match always goes on."""
        if word in self.special:
            return 1
        raw = word.encode("utf-8", "surrogatepass")
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for i, symbol in enumerate(raw, 1 - len(raw)):
            if not i:
                symbol += 256
            while (after := child.get(node * _SYMBOLS + symbol)) is None:
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            total += popped[node]
            node = fail[node]
        return total


def count_pieces(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_pieces)`` for each row.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can read. Null and empty
    texts have no words and no pieces. Ids may repeat or be null; other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer)
        pieces_of = PieceCounter(vocabulary).memo.__getitem__
        for batch in batches:
            words, pieces = [], []
            for _, data, at in string_slices(batch.column(1)):
                raw = data.tobytes()
                for a, b in zip(at[:-1], at[1:]):
                    n = total = 0
                    for run in vocabulary.word_runs(raw[a:b].decode("utf-8", "replace")):
                        n += len(run)
                        total += sum(map(pieces_of, run))
                    words.append(n)
                    pieces.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], names=["id", "n_words", "n_pieces"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {kind}, n_words long, n_pieces long").withColumnRenamed("id", id_column)


def document_piece_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Words and longest-match pieces of every document, with the vocabulary of ``document_tokens`` by default."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)

"""BPE ids, decoding and piece counts against the tokenizers library and plain longest matching."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm.bpe import Decoder, Encoder, encode_documents
from panelkit.llm.piece_counts import PieceCounter, count_pieces
from panelkit.llm.vocabulary import Vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(PATH)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def odd_texts() -> list[str]:
    """Texts made up for the test: mixed scripts, marks, controls, special tokens and very long words."""
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    pools = [letters + " ", "aeiouéèñçßÜŒ ,.", "'strevmld 0129²½", "αΣσς Ωабв日本語 한국", "\x00\x1c\x1f\x85 ​ \t\n", "👍🏽🇺🇸éİıſ "]
    texts = ["", " ", "It's THE end.<|endoftext|> <|STARTOFTEXT|>we'll", "a" * 5000, "".join(draw.choices(letters, k=20000)), "haha" * 3000 + " x"]
    texts += ["".join(draw.choices(draw.choice(pools), k=draw.randint(1, 80))) for _ in range(1500)]
    texts += ["".join(draw.choices("".join(pools), k=60)) for _ in range(500)]
    return texts + ["word " * 30000]


def test_ids_and_text_match_the_library(vocabulary, reference):
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
    for text in odd_texts():
        want = reference.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert decoder.decode(ids) == reference.decode(want, skip_special_tokens=False)


def test_streaming_in_small_windows_equals_whole_words(vocabulary):
    encoder = Encoder(vocabulary)
    encoder.window = encoder.lookahead + 2
    draw = random.Random(5)
    for _ in range(200):
        word = "".join(draw.choices("abdehinorst", k=draw.randint(1, 600)))
        assert list(encoder.stream(vocabulary.symbols(word))) == encoder._merged(vocabulary.symbols(word))


def test_decoding_holds_back_incomplete_characters(vocabulary):
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary, readable=True)
    ids = encoder.encode("日本 naïve 👍🏽 end")
    assert "".join(decoder.stream(ids[i : i + 4] for i in range(0, len(ids), 4))) == "日本 naïve 👍🏽 end "


def test_piece_counts_equal_longest_matching(vocabulary):
    counter, inner = PieceCounter(vocabulary), vocabulary.pieces

    def plain(word: str) -> int:
        symbols = [inner[s] for s in vocabulary.symbols(word)]
        count = at = 0
        while at < len(symbols):
            stop = next(e for e in range(min(len(symbols), at + 40), at, -1) if "".join(symbols[at:e]) in vocabulary.ids)
            count, at = count + 1, stop
        return count

    for text in odd_texts()[:1200]:
        for run in vocabulary.word_runs(text):
            for word in run:
                if word not in vocabulary.special:
                    assert counter.count(word) == plain(word), word[:80]


def test_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, 7), (1, "", 7), (None, "the end", 7), (2, "the end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in encode_documents(docs, PATH).collect())
    assert got == [(0, 8, "the</w> end</w>"), (1, 0, ""), (1, 0, ""), (2, 8, "the</w> end</w>")]
    assert sorted(r.n_pieces for r in count_pieces(docs, PATH).collect()) == [0, 0, 2, 2]
    assert count_pieces(docs.limit(0), PATH).count() == encode_documents(docs.limit(0), PATH).count() == 0

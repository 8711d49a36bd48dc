"""Token counts against tokenising each text as a whole."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cargolens.llm.tokens import count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_counts_equal_whole_texts(spark, documents, empty_table):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    odd = ["<|endoftext|> a<|startoftext|>b", "it's we're 'S x y z", "é ́ a\x1cb\x85c", "12 345", "ΣΑΣ İ ǅ", "日本語 テスト　漢字", "Don.'t rock'n.'s ÉTÉ!! été?! ²x. x². ", "<|ENDOFTEXT|> Ab", "K Å Ω. e\u0301. E\u0301! a\xa0b", "😀👍🏽", "J\u030c J\u030c.", "Σ ALİ. İ."]
    rng = random.Random(1)
    parts = ["J\u030c", "\u030c", "\u0301", "É", "é", "İ", "ALİ", "ß", "Σ", "ς", "ab", "ZZ", " ", "  ", ".", "!?", "'s", "'", "<|endoftext|>", "12", "T\u0308", "W\u030a", "\n"]
    odd += ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(1500)]  # random strings, not real text
    rows = [r[:2] for r in documents] + [(1000 + i, t) for i, t in enumerate(odd)] + [(7, "again"), (None, "again")]
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(empty_table, vocabulary).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_uncommon_pieces_are_joined(spark, documents, document_table, monkeypatch):
    monkeypatch.setattr("cargolens.llm.tokens.COMMON_PIECES", 5)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        got = {r.doc_id: r.n_tokens for r in count_tokens(document_table, file.read()).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t, _ in documents}

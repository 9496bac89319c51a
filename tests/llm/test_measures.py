"""Jobs that judge each document by itself, against plain Python over its text."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fareline.llm.licenses import scan_licenses
from fareline.llm.pieces import decode_pieces, encode_pieces
from fareline.llm.quality import BASE, RULES, STRICT, Policy, ablation, passes, quality_ledger
from fareline.llm.tokens import TokenCounter, count_tokens

from .rows import documents, sentence, table

ROWS = documents()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_policies(spark):
    rows = [*ROWS, (None, "## $5 & 10% <b> | é*"), (1, "\n".join(["word again"] * 30))]
    ledger = quality_ledger(table(spark, rows, n_words="clash", failed_rules=1)).cache()
    found = ledger.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(tuple(r) for r in found) == Counter((i, text, *quality(text)) for i, text in rows)
    kept = {r.text for r in ledger.filter(passes(BASE)).collect()}
    measured = {text: quality(text) for _, text in rows}
    assert kept == {t for t, m in measured.items() if not (m[0] < 20 or 100 * m[4] > 30 * m[0])}


def test_ablation_counts_what_a_rule_costs(spark):
    ledger = quality_ledger(table(spark, ROWS)).cache()
    n_kept = {r: ledger.filter(passes(Policy("less", tuple(x for x in STRICT.rules if x != r)))).count() for r in RULES}
    rows = {r.rule: r for r in ablation(ledger, STRICT).collect()}
    assert {r: row.n_kept_without for r, row in rows.items()} == n_kept
    assert all(row.n_failed == ledger.filter(~passes(Policy("one", (r,)))).count() for r, row in rows.items())
    assert {r.n_failed for r in ablation(ledger.limit(0), STRICT).collect()} == {0}


PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def licences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_licence_phrases_and_notices(spark):
    wrapped = "words before " * 9 + "Permission is hereby granted, free of charge,\n to any person obtaining a copy of this software and\nassociated " \
        "documentation files (the Software), to deal in the Software without restriction" + " words behind" * 9
    rows = [*ROWS, (900, "MIT license, mit-License; the GNU general public\nlicense"), (901, wrapped), (902, "Licensed under CC BY-NC 4.0."),
            (903, "Licensed under the river"), (None, "license")]
    found = scan_licenses(table(spark, rows, labels="clash")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == \
        Counter((i, *licences(text)) for i, text in rows)
    labels = {r.doc_id: (r.base_labels, r.labels, r.score) for r in found}
    assert labels[901][:2] == ("", "mit") and labels[901][2] > 0.85
    assert labels[902] == ("", "cc-by-nc", 1.0) and labels[903] == ("", "", 0.0)
    assert all(set(filter(None, base.split(","))) <= set(full.split(",")) for base, full, _ in labels.values())
    assert scan_licenses(table(spark, rows).limit(0)).count() == 0


def test_pieces_are_the_librarys_and_decode_back(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [*ROWS, (801, " a▁b ▁ <s> </s>\x00 漢字 😀  "), (802, "▁"), (803, " \n "), (804, "tail ")]
    for row in decode_pieces(encode_pieces(table(spark, rows, piece_ids="clash"))).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_token_counts_are_the_librarys(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*ROWS, (801, "a<|endoftext|>b <|endof  text|>"), (802, "漢字 😀 \x85 x"), (803, sentence(__import__("random").Random(1), 30_000))]
    for row in count_tokens(table(spark, rows, n_bytes="clash")).collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 512)


@pytest.mark.parametrize("seed", range(3))
def test_spliced_chunks_count_as_the_whole(seed):
    rng = __import__("random").Random(seed)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    chunked, whole = TokenCounter(file, chunk=50, overlap=6), TokenCounter(file, chunk=10**9)
    bits = [" ", "  ", "a", "the", " word", " of", "\n", "é", "漢", "1", "<|endoftext|>", "'s", "wordswithoutanyblank" * 9]
    for _ in range(300):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 200)))
        assert chunked.count(text) == whole.count(text)

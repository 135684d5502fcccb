"""Token alignment against a plain version that compares all byte ranges of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txrisk.llm import bpe, token_alignment

TEXTS = [None, "", " ", "  two  spaces ", "The rain, falls; over hills.", "naïve ﬁn 漢字🙂 café", "▁ has a mark", "<|endoftext|> <s> </s>",
         "tab\tand\n\nlines", "The rain, falls; over hills.", "a\0b", "x" * 3000, "wordword " * 400]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[:n])) for n in range(len(tokens) + 1)]
    return list(zip(ends, ends[1:]))


def plain(texts: list[str | None], byte_file: str, piece_file: str) -> list[tuple]:
    library, pieces = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    library.encode_special_tokens = True
    with open(byte_file, encoding="utf-8") as f:
        token = bpe.Vocabulary(f.read()).token
    found = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        bytes_a = [token[i] for i in a]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append(([], [], [], ""))
            continue
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            inside = lambda ids, at: ",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
            groups.append(f"{inside(a, at_a)}|{inside(b, at_b)}")
            start = end
        found.append((a, b, links, ";".join(groups)))
    count = Counter(pair for *_, links, _ in found for pair in links)
    most = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    return [(len(a), len(b), groups.count("|"), len(links), sum(count[p] == most[p[1]] for p in links),
             sum(count[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if a else "")
            for a, b, links, groups in found]


@pytest.mark.parametrize("head_pairs", [1 << 20, 60, 0])
def test_alignment_equals_the_plain_version(docs, tokenizer, head_pairs):
    piece_file = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    draw, letters = random.Random(5), "ab the  in\n'srélo-=.09"
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(150)]
    got = token_alignment.alignment_scores(docs(enumerate(texts)).repartition(3), tokenizer, piece_file,
                                           head_pairs=head_pairs)
    rows = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert [rows[n] for n in range(len(texts))] == plain(texts, tokenizer, piece_file)


def test_an_empty_table_has_no_rows(docs, tokenizer):
    piece_file = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    assert token_alignment.alignment_scores(docs([]), tokenizer, piece_file).count() == 0

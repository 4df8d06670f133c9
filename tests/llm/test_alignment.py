"""Tokenizer alignment against a plain statement of it, token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm import alignment


def spelled(texts: dict, folder: str) -> dict:
    """Per text the ids and bytes of its tokens on both sides; nothing where a side does not spell it."""
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    # Visible bytes are written as themselves, the others in order as the further characters of the alphabet.
    letters = sorted(ByteLevel.alphabet())
    shown = {c: ord(c) for c in letters if ord(c) < 256}
    shown |= dict(zip([c for c in letters if ord(c) > 255], sorted({*range(256)} - {*shown.values()})))
    out = {}
    for k, text in texts.items():
        text = text or ""
        one = [(i, bytes(shown[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        two = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        right = all(b"".join(t for _, t in side) == f" {text}".encode() for side in (one, two))
        out[k] = (one, two) if text and right else ([], [])
    return out


def aligned(texts: dict, folder: str) -> dict:
    links, told = {}, {}
    for k, sides in spelled(texts, folder).items():
        spans = []
        for side in sides:
            at, own = 0, []
            for i, t in side:
                own.append((i, at, at := at + len(t)))
            spans.append(own)
        links[k] = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
        both = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in s if start < e <= end) for s in spans) for start, end in zip([0, *both], both)]
        told[k] = (*map(len, spans), len(both), groups)
    count = Counter(x for pairs in links.values() for x in pairs)
    best = {j: max(n for (_, o), n in count.items() if o == j) for _, j in count}
    return {
        k: (a, b, n, len(links[k]), sum(count[x] == best[x[1]] for x in links[k]), sum(count[x] for x in links[k]), hashlib.sha256(";".join(g).encode()).hexdigest() if a else "")
        for k, (a, b, n, g) in told.items()
    }


@pytest.mark.parametrize("block", [50, 4_000_000])
def test_alignment_equals_its_definition(spark, block):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    # Made-up texts with white space, marks of both tokenizers, rare letters and control characters.
    pieces = ["the", "ing", "Über", "naïve", " ", "  ", "\n", "\t", "日本", "🙂", "<|endoftext|>", "</s>", "<0x0A>", "▁", " ", "12", "...", "\x00", "\r\n", "ﬁ"]
    texts = {i: " ".join(rng.choices(pieces, k=rng.randint(1, 15))) for i in range(60)} | {60: None, 61: "", 62: " ", 63: "same words", 64: "same words", 2**60 + 1: "far"}
    df = spark.createDataFrame([(k, t, "x", "x") for k, t in texts.items()], "doc_id bigint, text string, pair string, block string").repartition(2)
    folder = os.environ["TOKENIZER_DIR"]
    run = lambda d: alignment.align_tokenizers(d, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", block_links=block).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in run(df)} == aligned(texts, folder)
    assert run(df.where("false")) == []
    odd = df.limit(0).unionByName(spark.createDataFrame([(None, "a b", "", ""), (1, "a b", "", ""), (1, "a b", "", "")], df.schema))
    assert sorted((r["doc_id"] is None, r["n_best"]) for r in run(odd)) == [(False, 2), (False, 2), (True, 2)]


def test_words_have_the_pieces_of_the_whole_text():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(5)
    # Made-up texts of white space, marks and letters that the model lacks.
    pieces = [" ", "  ", "   ", "\n", "\n\n", "\t", "foo", "Bar", ".", "'s", "é", "日", "12", "▁", "<s>", "<0x0A>", "\x00", "🙂", "the "]
    texts = ["", " ", "  ", *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000))]
    encoder, whole = alignment.PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert encoder.by_word
    assert [list(x) for at in range(0, len(texts), 1000) for x in encoder.encode(texts[at : at + 1000])] == whole.encode(texts)

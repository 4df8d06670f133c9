"""The corpus operators on made-up rows: nulls, empty and very long texts, copies, ties, odd columns, empty tables."""

from __future__ import annotations

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import chat, decontaminate, jobs, language, line_dedup, mixing, quality, simhash, suffix_tree, token_store, winnowing
from airshed.llm.neighbours import with_next
from airshed.session import checkpoint_root
from tests.llm import brute

#: Made-up syllables of three invented languages.
SYLLABLES = {"xa": "ka lo mi ren tus vor".split(), "xb": "sch zu ber tün gel hof".split(), "xc": "ña ción ez par las qui".split()}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def items() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    return [(i, sentence(rng, "xa", 30)) for i in range(6)] + [(6, "Zwiebel kuchen"), (7, None), (8, ""), (9, "... --")]


@pytest.fixture(scope="module")
def texts(items) -> dict[int, str | None]:
    rng = random.Random(4)
    common = "  The same long line stands in MANY documents, again and again.\t"
    out = {i: "\n".join(sentence(rng, rng.choice("xa xb xc".split()), rng.randint(1, 25)) for _ in range(rng.randint(1, 6))) for i in range(60)}
    for i in range(0, 60, 5):
        out[i] += f"\n{common if i % 2 else common.lower()}\nshort line\n{common}"
    for i in range(60, 66):
        out[i] = out[7]  # exact copies
    for i in range(66, 72):
        out[i] = out[8] + f" end{i}"  # near copies
    out[72], out[73] = f"{sentence(rng, 'xb', 40)} {items[1][1].upper()} {sentence(rng, 'xb', 9)}", items[2][1][: len(items[2][1]) // 2]
    out |= {74: None, 75: "", 76: " \n\t", 77: "12345 ### 678", 78: "Word", 79: "zwiebel, KUCHEN!", 80: sentence(rng, "xa", 30_000), 81: "É é     x\x1cy"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint").repartition(3)
    names = "row pos term item word block slot part seq ids n start score fingerprint component_id hi lo shard filter salt _key _label _n".split()
    return df.withColumns({c: F.lit("x") for c in names})


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_key(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_repeated_lines(docs, texts, none):
    assert by_key(line_dedup.drop_repeated_lines(docs)) == brute.kept_lines(texts)
    assert line_dedup.drop_repeated_lines(none).collect() == []


def test_line_index_forgets_deleted_documents(spark, docs, texts):
    first, later = docs.where("doc_id < 40"), docs.where("doc_id >= 40")
    index = line_dedup.LineIndex.empty(spark).insert(first)
    grown = index.insert(later)
    assert by_key(grown.clean(docs)) == brute.kept_lines(texts)
    back = grown.delete(later)
    state = lambda i: sorted(map(tuple, i.counts.select("hi", "lo", "n_docs", "last").collect()))
    assert state(back) == state(index)
    assert by_key(back.clean(first)) == brute.kept_lines({k: t for k, t in texts.items() if k < 40})


def test_cuckoo_filter():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    kept = line_dedup.CuckooFilter.of(hashes[:4000])
    assert kept.contains(hashes[:4000]).all() and kept.contains(hashes[4000:]).mean() < 0.01
    kept.delete(hashes[:2000])
    assert kept.contains(hashes[2000:4000]).all() and kept.contains(hashes[:2000]).mean() < 0.01


def test_cuckoo_filter_of_one_shard_stays_small():
    one_shard = np.random.default_rng(2).integers(-(2**55), 2**55, 20_000) * 256 + 7
    kept = line_dedup.CuckooFilter.of(one_shard)
    assert kept.contains(one_shard).all() and kept.table.size <= 4 * len(one_shard)


def test_quality_model_learns_and_scores_everything(spark, docs, texts, none):
    noisy = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "!! ")).otherwise(F.col("text")).alias("text"), "n_chars")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(61, None)], "doc_id bigint, quality int")
    model = quality.fit_quality_model(noisy, labels.where("doc_id % 5 <> 0"), metadata=["n_chars"])
    scores = by_key(quality.score_quality(noisy, model))
    assert scores.keys() == texts.keys() and all(0 <= s <= 1 for s, _ in scores.values())
    held = [k for k in range(0, 60, 5) if " " in texts[k]]
    assert sum(scores[k][1] == k % 2 for k in held) >= 0.9 * len(held)
    idx, x = quality.features("a b a c !", [3.0])
    pairs = sum(model.factors[i] @ model.factors[j] * a * b for n, (i, a) in enumerate(zip(idx, x)) for j, b in list(zip(idx, x))[:n])
    assert model.score(idx, x) == pytest.approx(1 / (1 + np.exp(-(model.linear[idx] @ x + pairs))), rel=1e-4)
    assert quality.score_quality(none, quality.fit_quality_model(none, labels)).collect() == []


def test_corpus_scores(docs, texts, none):
    got = by_key(suffix_tree.score_corpus(docs, F.col("doc_id") % 3 != 0))
    want = brute.word_count_scores(texts, {k for k in texts if k % 3})
    for k, (held_out, tokens, known, total, base, score) in got.items():
        assert (held_out, tokens, known, total) == (k % 3 == 0, *want[k][:3]) and base == pytest.approx(want[k][3]) and score < 0
    assert got.keys() == texts.keys()
    assert suffix_tree.score_corpus(none, F.lit(True)).collect() == []


def test_suffix_tree_equals_its_definition_and_learns_from_context(spark):
    rng = random.Random(2)
    nouns = {"the": "cat dog cow hen".split(), "der": "hund fisch vogel baum".split()}  # made-up texts in two languages
    texts = {i: " ".join(f"{a} {rng.choice(nouns[a])} {rng.choice('a b c'.split())}" for a in [rng.choice(["the", "der"])] * rng.randint(1, 30)) for i in range(90)}
    texts |= {90: None, 91: "", 92: "the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    learn = {k for k in texts if k % 4}
    want, sums = brute.suffix_tree_scores(texts, learn, least_count=20, divergence=0.05)
    got = by_key(suffix_tree.score_corpus(docs, F.col("doc_id") % 4 != 0, least_count=20, divergence=0.05))
    assert {k: r[-1] for k, r in got.items()} == pytest.approx(want, rel=1e-5)
    assert len(sums) > 5 and sums == pytest.approx([1] * len(sums))
    held_out = [got[k] for k in texts if k not in learn]
    assert sum(r[-1] for r in held_out) > sum(r[-2] for r in held_out) * 0.8


def test_a_context_counts_however_large_the_corpus_is(spark):
    rows = [(i, "red fox") for i in range(100)] + [(i, " ".join(f"w{(i * 7 + j) % 997}" for j in range(1500))) for i in range(100, 200)]
    got = by_key(suffix_tree.score_corpus(spark.createDataFrame(rows, "doc_id bigint, text string"), F.lit(True)))
    assert got[0][-1] > got[0][-2] / 3  # "fox" always follows "red", which is less than one token in a thousand


def test_the_language_model_stores_less_than_the_texts(spark):
    rng = random.Random(3)  # made-up texts, in which nearly every run of three words is new
    words = [f"word{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(3000)], k=2000))) for i in range(100)]
    sizes = lambda: {f: f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet") if f.is_file()}
    before = sizes()
    assert len(suffix_tree.score_corpus(spark.createDataFrame(rows, "doc_id bigint, text string"), F.lit(True)).collect()) == 100
    assert 0 < sum(n for f, n in sizes().items() if f not in before) < sum(len(text) for _, text in rows)


def test_order_of_small_and_large_numbers():
    rng = np.random.default_rng(1)
    for top in (1, 7, 2**40):
        keys = rng.integers(0, top, (2, 500))
        assert (suffix_tree._order(*keys) == np.lexsort(keys)).all()


def test_winnowing_keeps_its_guarantee(docs, texts, none):
    rng = random.Random(3)
    for _ in range(30):
        shared = sentence(rng, "xb", 20)[: winnowing.GRAM + winnowing.WINDOW - 1]
        a, b = (winnowing.winnow(sentence(rng, lang, 30) + shared + sentence(rng, lang, 30)) for lang in ("xa", "xc"))
        assert set(a[0]) & set(b[0])
    text = "abcab" * 30  # many ties: the rightmost of equal hashes stays
    hashes = [winnowing.winnow(text[i : i + winnowing.GRAM])[0][0] for i in range(len(text) - winnowing.GRAM + 1)]
    kept = {i + max(j for j, h in enumerate(w) if h == min(w)) for i in range(len(hashes) - winnowing.WINDOW + 1) if (w := hashes[i : i + winnowing.WINDOW])}
    assert winnowing.winnow(text)[1].tolist() == sorted(kept)
    prints = by_key(winnowing.fingerprint(docs))
    assert prints.keys() == texts.keys() and prints[60] == prints[7] and prints[74][0] == prints[75][0] == ""
    assert winnowing.likeness(*(winnowing.winnow(texts[k])[0] for k in (66, 67))) > 0.5 and winnowing.fingerprint(none).collect() == []


def test_next_row_equals_that_of_a_sorted_list(spark):
    rng = random.Random(12)
    for keys in (rng.sample(range(-1000, 10**6), 300), [7] * 40 + [None] * 3 + list(range(60)), [5], []):
        rows = [(k, str(i)) for i, k in enumerate(keys)]
        order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
        want = [(*a, b[1]) for a, b in zip(order, order[1:] + order[:1])]
        found = with_next(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), "text").collect()
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_compared_texts_have_likeness_and_positions(spark):
    a = "a made-up text that is long enough for some windows of hashes, " * 2
    row = winnowing.compare_texts(spark.createDataFrame([(1, a, a, None)], "id int, text string, same string, none string"), ["id"], "text", ["same", "none"]).first()
    assert (row["same_likeness"], row["none_likeness"], row["none_fingerprint"], row["none_positions"]) == (1.0, 0.0, "", [])
    assert row["text_fingerprint"] == winnowing.as_text(winnowing.winnow(a)[0]) and row["text_positions"] == winnowing.winnow(a)[1].tolist()


def test_near_duplicates(docs, texts, none, monkeypatch):
    prints = {k: brute.simhash(t) for k, t in texts.items()}
    want = {k: (f"{prints[k]:016x}", c) for k, c in brute.components(prints).items()}
    assert by_key(simhash.near_duplicates(docs)) == want
    monkeypatch.setattr(simhash, "BUCKET_IN_ONE_TASK", 2)
    assert by_key(simhash.near_duplicates(docs)) == want
    assert simhash.near_duplicates(none).collect() == []


def test_large_buckets_are_linked_exactly(spark):
    rng = random.Random(6)
    seeds = [rng.getrandbits(63) for _ in range(4)]
    prints = {i: seeds[i % 4] ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for i in range(120)}
    df = spark.createDataFrame([(p,) for p in set(prints.values())], "fingerprint bigint")
    for radius in (3, 4):
        groups = by_key(simhash.connected_components(simhash._links_by_midpoint(df, radius)))
        want = brute.components({p: p for p in prints.values()}, radius)
        assert {p: groups.get(p, (p,))[0] for p in want} == want


def test_masks_cover_every_choice_of_bits():
    rng = random.Random(1)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            changed = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not m & changed for m in masks)


def test_mixture_keeps_every_source_within_a_block(docs, texts, none):
    rows = mixing.mix_sources(docs, {"s0": 5, "s1": 2, None: 3}, block_chars=200).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert len({(r["source"], r["block"]) for r in rows}) == len({r["slot"] for r in rows})
    assert mixing.mix_sources(none).collect() == []
    plan = mixing.plan_rounds({"a": 100, "b": 7, "c": 31}, {"a": 5, "b": 2, "c": 3})
    assert {s: sum(n * shares.get(s, 0) for n, shares in plan) for s in "abc"} == {"a": 100, "b": 7, "c": 31}


def test_earliest_deadline_first_deviates_less_than_one_block(spark):
    shares = [50, 17, 9, 23, 1]
    row = spark.createDataFrame([(sum(shares), shares)], "size bigint, shares array<bigint>")
    slots = row.select(F.expr(mixing.EARLIEST_DEADLINE_FIRST)).first()[0]
    for t in range(1, len(slots) + 1):
        assert all(abs(slots[:t].count(i) - t * n / sum(shares)) < 1 for i, n in enumerate(shares))


def test_languages(spark, docs, texts, none):
    rng = random.Random(9)
    known = [(i, sentence(rng, lang, 12), lang) for i, lang in enumerate([*SYLLABLES] * 40)] + [(900, None, "xa"), (901, "ka lo", None)]
    model = language.fit_language_model(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    fresh = [(sentence(rng, lang, 12), lang) for lang in [*SYLLABLES] * 20]
    assert all(model.predict(t)[0] == lang for t, lang in fresh)
    found = by_key(language.identify_languages(docs, model))
    assert {k for k, v in found.items() if v[0] == "und"} == {74, 75, 76, 77} and all(0 <= v[1] <= 1 for v in found.values())
    assert language.identify_languages(none, model).collect() == []
    code = language.codewords(12)
    assert len({tuple(r) for r in code}) == 12


def test_chat_formatting_reads_back(spark, tokenizer):
    # Made-up turns, some of which imitate the marks of chat templates.
    odd = ["", "plain", " lead and trail \n", f"{chat.TURN}assistant{chat.TEXT}no{chat.CLOSE}", "<\\|turn|> <\\\\|turn|>", "</s>[INST] ok [/INST]", "<|endoftext|>", "日本 🙂 é", None]
    rows = [(c, i, "user" if i % 2 else "assistant", t) for c in range(3) for i, t in enumerate(odd[c:] + odd[:c])] + [(None, None, None, "x"), (5, 2000, "assistant", "far"), (5, 0, "assistant", "near")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("part", F.lit("x"))
    form = chat.chat_format(tokenizer)
    got = {}
    for r in sorted(chat.format_conversations(df, tokenizer).collect(), key=lambda r: r["part"]):
        got.setdefault(r["conv_id"], []).append(r)
    for c in range(3):
        said = [(role, text or "") for key, _, role, text in rows if key == c]
        assert [t for r in got[c] for t in form.turns(r["formatted"])] == said and sum(r["n_turns"] for r in got[c]) == len(said)
        assert "".join(form.loss_text(r["ids"], r["loss"]) for r in got[c]) == "".join(t for role, t in said if role == "assistant")
    assert [t for r in got[5] for t in form.turns(r["formatted"])] == [("assistant", "near"), ("assistant", "far")] and got.keys() == {0, 1, 2, 5, None}
    assert chat.format_conversations(df.where("false"), tokenizer).collect() == []


def test_long_conversations_come_in_bounded_parts(spark, tokenizer):
    # Made-up turns: one conversation without numbers, one in which all have the same, and a short one without a key.
    rows = [(c, turn, "assistant", f"{i:04}") for c, turn in ((1, None), (2**60 + 1, 7)) for i in range(2500)] + [(None, 1, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    assert max(r["n_turns"] for r in chat.format_conversations(df, tokenizer).select("n_turns").collect()) <= chat.PART_TURNS
    got, loss = by_key(jobs.conversation_digests(df, tokenizer)), "".join(f"{i:04}" for i in range(2500))
    told = "".join(f"assistant\n{i:04}\n" for i in range(2500))
    assert got.keys() == {1, 2**60 + 1, None} and got[1] == got[2**60 + 1]
    assert got[1][:4] == (2500, brute.sha(told), 10_000, brute.sha(loss))


def test_benchmark_quotes(spark, docs, texts, items, none):
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want = brute.quotes(texts, items)
    got = by_key(decontaminate.contamination(docs, bench))
    assert {k: (v[0], v[1], v[3], v[4]) for k, v in got.items()} == want and want[72][3] and want[79][3]
    assert decontaminate.contamination(none, bench).collect() == []
    assert not any(r["contaminated"] for r in decontaminate.contamination(docs, bench.where("false")).collect())
    near = spark.createDataFrame([(1, " ".join(w if i % 9 else "other" for i, w in enumerate(items[0][1].split(), 1)))], "doc_id bigint, text string")
    index = decontaminate.build_index(near, bench)
    assert decontaminate.phrase_matches(index).isEmpty() and decontaminate.proximity_matches(index).count() == 1


def test_near_quotes_survive_any_changed_word_and_shifts(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen".split()
    near = [[*item[:i], "other", *item[i + 1 :]] for i in range(13)]  # every word is changed once and common elsewhere
    near += [[*item[:6], "put", "in", *item[6:]], [*item[:6], *item[7:]]]
    far = [item[:9], item[::-1], ["other"]]
    docs = spark.createDataFrame([(i, " ".join(["start", *w, "end"])) for i, w in enumerate(near + far)], "doc_id bigint, text string")
    bench = spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")
    found = decontaminate.contamination(docs, bench, near_share=0.8).collect()
    assert {r["doc_id"] for r in found if r["near_items"] == ["q"]} == set(range(len(near))) and len(found) == len(near + far)


@pytest.mark.parametrize("bits", [False, True])
def test_token_store_round_trip(spark, scratch, docs, texts, none, tokenizer, bits):
    form = Tokenizer.from_file(tokenizer)
    token_store.write_token_store(docs, f"{scratch}/tokens-{bits}", tokenizer, 2, bits=bits)
    got, start = by_key(token_store.read_token_store(spark.read.parquet(f"{scratch}/tokens-{bits}"))), 0
    for k in sorted(texts):
        ids = [*form.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert got[k] == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    token_store.write_token_store(none, f"{scratch}/no-tokens-{bits}", tokenizer, 2)
    assert token_store.token_checksums(spark.read.parquet(f"{scratch}/no-tokens-{bits}")).collect() == []
    assert token_store.text_encoder(tokenizer).encode(["　 a  b", "x"])[1].tolist() == form.encode("x").ids


def test_words_have_the_ids_of_the_whole_text(tokenizer):
    rng, whole = random.Random(8), Tokenizer.from_file(tokenizer)
    # Made-up texts of blank lines, odd spaces, marks and the tokenizer's own end mark.
    pieces = ["\n", "\n\n", " ", "  ", "\t", "\r\n", "\u00a0", "\u3000", "foo", "Bar", ".", "'s", "é", "日", "12", "<", "<b>", "<|endoftext|>"]
    texts = ["foo.\n\nBar", "a\n\n<|endoftext|>  b", *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000))]
    assert [x.tolist() for x in token_store.TextEncoder(tokenizer).encode(texts)] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_words_that_share_a_hash_keep_their_own_ids(tokenizer):
    # Made-up words: in this order of two letters, and with the letters swapped, polynomial hashes modulo 2**64 are equal.
    order = [i.bit_count() % 2 for i in range(1024)]
    one, two = ("".join(x[i] for i in order) for x in ("ab", "ba"))
    whole = Tokenizer.from_file(tokenizer)
    for texts in ([one, two], [two, one], [f"x {one} {two}"]):
        encoder = token_store.TextEncoder(tokenizer)
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_marks_can_be_ordinary_text(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    texts = ["a <|endoftext|> b", "<|endoftext|>", " x\n\n<|endoftext|>y"]
    assert [x.tolist() for x in token_store.TextEncoder(tokenizer, plain_marks=True).encode(texts)] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_null_and_repeated_keys(spark, tokenizer, scratch):
    rows = [(None, "ka lo mi"), (1, "ka lo mi"), (1, "ka lo mi"), (2**52 + 1, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    keys = lambda out: sorted((r["doc_id"] for r in out.select("doc_id").collect()), key=str)
    want = sorted((r[0] for r in rows), key=str)
    assert keys(winnowing.fingerprint(df)) == want
    assert keys(simhash.near_duplicates(df)) == want
    assert keys(suffix_tree.score_corpus(df, F.lit(True))) == want
    assert keys(line_dedup.drop_repeated_lines(df)) == want
    token_store.write_token_store(df, f"{scratch}/null-keys", tokenizer, 2)
    sizes = token_store.token_checksums(spark.read.parquet(f"{scratch}/null-keys"))
    assert keys(sizes) == want and sum(zlib.crc32(struct.pack("<I", 2)) == r["ids_crc32"] for r in sizes.collect()) == 1

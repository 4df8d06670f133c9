"""Packing: the plan against brute force, and whole documents read back from the sequences."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from airshed.llm import packing


def sequences_of(counts: dict[int, int], capacity: int) -> dict[int, list[int]]:
    """The lengths in each sequence; checks that every piece has one place and that places follow on each other."""
    found, numbers = {}, {n: [] for n in counts}
    for length, first, last, sequence, each, at in packing.plan_sequences(counts, capacity):
        for nth in range(first, last):
            numbers[length].append(nth)
            turn = nth - first
            found.setdefault(sequence + turn // each, []).append((at + turn % each * length, length))
    assert all(sorted(numbers[n]) == list(range(c)) for n, c in counts.items())
    for places in found.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= capacity
    return {k: [n for _, n in v] for k, v in found.items()}


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every choice."""
    best = len(lengths)

    def place(left: list[int], rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:i]:
                place(left[1:], [*rooms[:i], room - left[0], *rooms[i + 1 :]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_plan_places_every_piece_and_pairs_long_ones_best():
    rng = random.Random(1)
    for _ in range(300):
        lengths = [rng.randint(7, 20) for _ in range(rng.randint(0, 9))]  # all above a third
        counts = {n: lengths.count(n) for n in lengths}
        assert len(sequences_of(counts, 20)) == fewest(lengths, 20)
    for _ in range(300):
        lengths = [rng.choice([1, 2, 3, 5, 8, 13, 20]) for _ in range(rng.randint(0, 10))]
        counts = {n: lengths.count(n) for n in lengths}
        assert len(sequences_of(counts, 20)) <= fewest(lengths, 20) + 1


def test_plan_stays_small_and_tight():
    rng = random.Random(2)
    counts = {n: rng.randint(0, 300) for n in range(1, 1025)}
    found = sequences_of({n: c for n, c in counts.items() if c}, 1024)
    large = {n: c for n, c in counts.items() if 3 * n > 1024 and c}
    least = max(len(sequences_of(large, 1024)), sum(n * c for n, c in counts.items()) / 1024)  # no packing can do better
    assert least <= len(found) <= 1.01 * least
    assert len(packing.plan_sequences({n: 10**9 + n for n in range(1, 1025)}, 1024)) < 10_000


def test_documents_are_whole_in_their_sequences(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices("ka lo mi ren tus".split(), k=rng.choice([1, 5, 30, 200])))) for i in range(80)]
    texts += [(80, None), (81, ""), (82, "same"), (82, "same"), (None, "no key"), (2**60 + 1, "x y")]
    # Extra columns have names that the operator uses itself.
    df = spark.createDataFrame([(*t, "x", "x") for t in texts], "doc_id bigint, text string, piece string, sequence_id string").repartition(3)
    packed = packing.pack_documents(df, path, 2, capacity=64)
    rows = packing.read_pieces(packed).collect()
    places, form = {}, Tokenizer.from_file(path)
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in places.values():
        assert sorted(spans)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:])) and sum(n for _, n in spans) <= 64
    want = []
    for key, text in texts:
        ids = [*form.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 64 + 1
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 64)], range(first, len(ids) + 1, 64))):
            want.append((key, piece, a, b - a, struct.pack(f"<{b - a}I", *ids[a:b])))
    assert sorted(want, key=str) == sorted(((r["key"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows), key=str)
    assert packing.pack_documents(df.where("false"), path, 2).collect() == []

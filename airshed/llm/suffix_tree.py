"""Corpus language model: a probabilistic suffix tree over words.

The tree predicts the next word of a text from a variable number of words before
it. A context of one to ``DEPTH`` words is a candidate if it is frequent enough;
it stays if the words after it are distributed differently from those after the
context one word shorter. Each word is scored with the longest context that
stayed. Its distribution is smoothed with that of the shorter context, down to
the plain word counts, in which all words that training lacks are one symbol.

Documents are encoded once, in blocks. Contexts are then counted by length. A
block asks how often its words follow the contexts of one length, and the answers
tell which contexts one word longer are frequent enough to be asked for next. The
distinct pairs of a context and a word travel packed, many to a row, to the shard
that counts them. The tree is a table that is joined to the contexts of a block,
so it can grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

#: Most words in a context.
DEPTH = 3
#: No word contains it: it ends a document, counts as a token and is the context of the first word.
END = b"\n"
#: Tokens after which a task starts a new block of documents, to bound its memory.
BLOCK_TOKENS = 1_000_000
#: Taken off each count of a context, to leave room for words not yet seen after it.
DISCOUNT = 0.75
#: Training tokens for each shard that counts pairs of a context and a word.
SHARD_TOKENS = 2_000_000
#: Training tokens after which a context is counted in one more shard, so that frequent words do not fill one.
SPLIT_TOKENS = 500_000
#: The context of no words.
ROOT = 0
#: Rows that a block consists of: its encoded texts, answers to its questions, and those of its contexts in the tree that the answers leave open.
PART = "block bigint, depth int, shard int, a binary, b binary, c binary, context bigint, words bigint"
#: Questions of a block to one shard. The contexts come with the one a word shorter (``parents``), its training tokens
#: (``rooms``), the number of shards that count it (``splits``) and the number of words asked for (``sizes``); these with
#: their training count in the block (``seen``) and after the shorter context (``above``).
QUESTION = "block bigint, shard int, contexts binary, parents binary, rooms binary, splits binary, sizes binary, followers binary, seen binary, above binary"
#: The words after a context, where only the whole tree tells whether it stays.
OPEN = -1


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self), np.uint64, len(self)).view(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray], np.ndarray]]:
    """Blocks of documents: their other columns, the word numbers of each text, and the hash of each number."""
    rows, texts, size, number = [], [], 0, _Numbers()
    for batch in batches:
        others, start = batch.drop(columns="text"), 0
        for at, text in enumerate(batch["text"], 1):
            words = [*(text or "").encode("utf-8", "replace").lower().split(), END]
            texts.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield pd.concat([*rows, others[start:at]], ignore_index=True), texts, number.hashes()
                rows, texts, size, number, start = [], [], 0, _Numbers(), at
        rows.append(others[start:])
    if texts:
        yield pd.concat(rows, ignore_index=True), texts, number.hashes()


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of the same weight."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _order(*keys: np.ndarray) -> np.ndarray:
    """``np.lexsort`` for numbers from 0. If keys and row fit into one number, it sorts these, which is much faster."""
    rows = len(keys[0])
    shift, value = rows.bit_length(), np.arange(rows)
    for key in keys:
        value, shift = value | key << shift, shift + int(key.max(initial=0)).bit_length()
    return np.sort(value) & (1 << rows.bit_length()) - 1 if shift < 64 else np.lexsort(keys)


def _mix(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a context with one more word."""
    mixed = (context.view(np.uint64) ^ (word.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def _encode(docs: DataFrame, key: str) -> DataFrame:
    """Rows with ``ids`` are blocks: word numbers of all texts, the hash of each number, and which tokens to learn from. The others are documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (rows, texts, hashes) in enumerate(_blocks(batches)):
            block, sizes, learn = (TaskContext.get().partitionId() << 32) + number, [len(x) for x in texts], rows["_learn"].to_numpy(bool)
            whole = {"ids": np.concatenate(texts), "hashes": hashes, "learn": np.repeat(learn, sizes)}
            yield pd.DataFrame({"block": [block], "size": [sum(sizes)]} | {k: [_packed(x)] for k, x in whole.items()}).reindex(columns=columns)
            yield pd.DataFrame({"block": block, "size": sizes, "at": range(len(sizes)), key: rows[key], "held_out": ~learn}).reindex(columns=columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"block bigint, size bigint, ids binary, hashes binary, learn binary, at bigint, {key} {kind}, held_out boolean"
    columns = [c.split()[0] for c in schema.split(", ")]
    return docs.select(key, "text", "_learn").mapInPandas(run, schema)


class _Level(NamedTuple):
    """For each token of a block: its context of one length, the training tokens after that, how many of them are the same word, and the distinct words."""

    context: np.ndarray
    total: np.ndarray
    n: np.ndarray
    words: np.ndarray


def _levels(parts: pd.DataFrame, depth: int, shards: int, least: int, tokens: int) -> tuple[list[_Level], pd.DataFrame | None]:
    """What a block knows of contexts shorter than ``depth``, and its questions about those of ``depth`` words."""
    own = parts[parts["depth"] < 0].iloc[0]
    ids, hashes, learn = _unpacked(own["a"]), _unpacked(own["b"]), _unpacked(own["c"])
    ends, word = ids == ids[-1], hashes[ids]
    context, total, levels = np.full(len(ids), ROOT), np.full(len(ids), max(tokens, least)), []
    parent, room, above = context, total, np.ones(len(ids), np.int64)
    local, group = ids, context  # small numbers for words and contexts, within the block
    for length in range(min(depth + 1, DEPTH + 1)):
        at = np.flatnonzero(total >= least)
        if length:
            order = _order(local[at], group[at])
            ordered, pair = at[order], np.empty(len(at), np.int64)
            new = np.r_[True, (np.diff(local[ordered]) != 0) | (np.diff(group[ordered]) != 0)][: len(at)]
            first, pair[order] = order[new], np.cumsum(new) - 1
        else:  # words are numbered in the order in which they first appear
            first, pair = np.flatnonzero(ids > np.r_[-1, np.maximum.accumulate(ids)[:-1]]), ids
        some = at[first]
        splits = 1 + total[some] // SPLIT_TOKENS if length else np.full(len(some), shards)
        shard = (context[some] % shards + (_mix(context[some], word[some]) >> 33) % splits) % shards
        order = _order(shard)
        ordered, shard = some[order], shard[order]
        new = np.r_[True, (np.diff(shard) != 0) | (np.diff(context[ordered]) != 0)][: len(some)]
        if length == depth:
            break
        answers = parts[parts["depth"] == length].sort_values("shard")
        n, words, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.zeros((2, len(some)), np.int64)
        if len(some):
            counts, others = (np.concatenate([_unpacked(x) for x in answers[c]]) for c in "ab")
            found[:, order] = counts, others[np.cumsum(new) - 1] if length else others
            n[at], words[at] = found[:, pair]
        if length == 0:
            word, local = words, np.argsort(np.argsort(found[1]))[ids]
            group = np.roll(local, 1)
        else:
            group = np.zeros(len(ids), np.int64)
            group[at] = pair
            group = np.roll(group, 1)
        levels.append(_Level(context, total, n, words))
        # A context precedes as many tokens as its last word follows the words before that. Only the first word follows an end.
        parent, room, above = context, total, n
        context, total = np.roll(_mix(context, word), 1), np.roll(np.where(ends, 0, n) if length else n, 1)
    if depth > DEPTH:
        return levels, None
    seen, starts, rows = np.bincount(pair, learn[at], len(some)).astype(np.int64)[order], np.flatnonzero(new), []
    sizes, heads, splits = np.diff(np.r_[starts, len(some)]), ordered[starts], splits[order][starts]
    for k in np.unique(shard):
        h, f = slice(*np.searchsorted(shard[starts], [k, k + 1])), slice(*np.searchsorted(shard, [k, k + 1]))
        sent = context[heads[h]], parent[heads[h]], room[heads[h]], splits[h], sizes[h], word[ordered[f]], seen[f], above[ordered[f]]
        rows.append((own["block"], k, *map(_packed, sent)))
    return levels, pd.DataFrame(rows, columns=[c.split()[0] for c in QUESTION.split(", ")])


def _count(questions: DataFrame, depth: int, shards: int, divergence: float) -> DataFrame:
    """Rows of kind ``answer`` to a block, ``context`` with sums over the words that follow it in a shard, and ``open`` for a context of a block.

    An answer has the training count of each pair (``a``). With it comes (``b``) a number for each single word, the lower
    the more frequent, or for each longer context how many distinct words follow it: 0 if it leaves the tree, ``OPEN`` if
    that depends on other shards or on longer contexts.
    """

    def rows_of(kind: str, **found: object) -> pd.DataFrame:
        return pd.DataFrame(dict.fromkeys(columns, 0) | {"kind": kind, "a": None, "b": None} | found)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [_unpacked(x) for x in rows["sizes"]]
        contexts, parents, rooms, splits, followers, seen, above = (np.concatenate([_unpacked(x) for x in rows[c]]) for c in ("contexts", "parents", "rooms", "splits", "followers", "seen", "above"))
        shard, ends, each = int(rows["shard"].iloc[0]), np.cumsum([x.sum() for x in sizes])[:-1], np.concatenate(sizes)
        head = np.repeat(np.arange(len(each)), each)
        order = np.lexsort((followers, contexts[head]))
        context, follower = contexts[head[order]], followers[order]
        new = np.r_[True, (np.diff(context) != 0) | (np.diff(follower) != 0)]
        starts, pair = np.flatnonzero(new), np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        n, first = np.add.reduceat(seen[order], starts), order[starts]
        heads = np.flatnonzero(np.r_[True, np.diff(context[starts]) != 0])
        # With the total of the context, this gives its divergence from the shorter one.
        apart = np.add.reduceat(n * np.log(np.maximum(n, 1) / np.maximum(above[first], 1) * rooms[head[first]]), heads)
        total, words, own = np.add.reduceat(n, heads), np.add.reduceat((n > 0).astype(np.int64), heads), head[first[heads]]
        if depth:
            stays = apart / np.maximum(total, 1) - np.log(np.maximum(total, 1)) >= divergence
            known = np.where(splits[own] > 1, OPEN, np.where(stays, words, 0 if depth == DEPTH else OPEN))
            told = known[np.searchsorted(contexts[own], contexts)]
            b = np.split(told, np.cumsum([len(x) for x in sizes])[:-1])
        else:
            number, told = np.empty(len(n), np.int64), np.zeros(len(contexts))
            number[np.argsort(-n, kind="stable")] = np.arange(len(n)) * shards + shard
            b = np.split(number[pair], ends)
        answers = rows_of("answer", block=rows["block"], shard=shard, a=[_packed(x) for x in np.split(n[pair], ends)], b=[_packed(x) for x in b])
        blocks = np.repeat(rows["block"].to_numpy(), [len(x) for x in sizes])
        left = rows_of("open", block=blocks[told == OPEN], context=contexts[told == OPEN])
        return pd.concat([answers, rows_of("context", context=contexts[own], parent=parents[own], total=total, words=words, apart=apart), left]).assign(depth=depth)

    schema = "kind string, block bigint, depth int, shard int, a binary, b binary, context bigint, parent bigint, total bigint, words bigint, apart double"
    columns = [c.split()[0] for c in schema.split(", ")]
    return questions.groupBy("shard").applyInPandas(run, schema)


def kept_contexts(counted: DataFrame, divergence: float) -> DataFrame:
    """The tree: per ``context`` that stays, how many distinct ``words`` follow it.

    A context stays if it diverges from the shorter one by ``divergence`` nats,
    or if a longer one that stays needs it.
    """
    sums = counted.groupBy("context", "parent").agg(*[F.sum(c).alias(c) for c in ("total", "words", "apart")])
    nodes = stored(sums.withColumn("apart", F.col("apart") / F.col("total") - F.ln("total")), "contexts", free_shuffles=True)
    reached = nodes.where(F.col("apart") >= divergence).select("context", "parent")
    stay = reached.select("context")
    for _ in range(DEPTH - 1):
        reached = nodes.join(reached.select(F.col("parent").alias("context")).distinct(), "context", "left_semi").select("context", "parent")
        stay = stay.union(reached.select("context"))
    return stored(nodes.join(stay.distinct(), "context", "left_semi").select("context", "words"), "tree", free_shuffles=True)


def score_corpus(docs: DataFrame, learn: Column, key: str = "doc_id", least_count: int = 50, divergence: float = 0.05) -> DataFrame:
    """Fit the model to the rows where ``learn`` is true and score all rows.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end per text; a null text has only the end. Returns per row ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts with half
    a count added) and ``score`` (log10 probability by the model). A null
    ``learn`` counts as false.

    A context must precede at least ``least_count`` training tokens, enough to
    tell how the words after it are distributed. So a larger corpus gives a
    larger tree.
    """
    docs = docs.withColumn("_learn", F.coalesce(learn, F.lit(False))).select(key, "text", "_learn")
    encoded = stored(_encode(docs, key), "encoded")
    own = encoded.where("ids is not null")
    shards = 1 + (own.agg(F.sum("size")).first()[0] or 0) // SHARD_TOKENS
    nothing = {c: F.lit(0) for c in ("depth", "shard", "context", "words")} | {c: F.lit(None) for c in "abc"}

    def parts(rows: DataFrame, **columns: Column) -> DataFrame:
        kinds = dict(c.split() for c in PART.split(", "))
        return rows.select("block", *[(nothing | columns)[c].cast(kind).alias(c) for c, kind in kinds.items() if c != "block"])

    known = parts(own, depth=F.lit(-1), a=F.col("ids"), b=F.col("hashes"), c=F.col("learn"))
    counted, n, v = [], 0, 0
    for depth in range(DEPTH + 1):

        def ask(rows: pd.DataFrame) -> pd.DataFrame:
            return _levels(rows, depth, shards, least_count, n)[1]

        found = stored(_count(known.groupBy("block").applyInPandas(ask, QUESTION), depth, shards, divergence), "counts", free_shuffles=True)
        known = known.union(parts(found.where("kind = 'answer'"), **{c: F.col(c) for c in ("depth", "shard", "a", "b")}))
        if depth == 0:
            n, v = found.where("kind = 'context'").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
        else:
            counted.append(found.where("kind != 'answer'"))
    counted = reduce(DataFrame.union, counted)
    tree = kept_contexts(counted.where("kind = 'context'"), divergence)
    left = counted.where("kind = 'open'").select("block", "context").distinct().join(tree, "context")
    known = known.union(parts(left, depth=F.lit(DEPTH + 1), context=F.col("context"), words=F.col("words")))
    symbols = n + 0.5 * (v + 1)

    def add_up(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        (_, _, c, _), *levels = _levels(rows, DEPTH + 1, shards, least_count, n)[0]
        p = (c + 0.5) / symbols
        tokens = [c > 0, np.log10(p)]
        left = rows[rows["depth"] > DEPTH].set_index("context")["words"]
        for context, total, after, words in levels:
            unsure = np.flatnonzero(words == OPEN)
            words[unsure] = left.reindex(context[unsure], fill_value=0)
            at = np.flatnonzero(words)
            p[at] = (np.maximum(after[at] - DISCOUNT, 0) + DISCOUNT * words[at] * p[at]) / total[at]
        texts = texts.sort_values("at")
        starts = np.cumsum(texts["size"].to_numpy()) - texts["size"].to_numpy()
        known, base, score = (np.add.reduceat(x.astype(float), starts) for x in (*tokens, np.log10(p).astype(np.float32)))
        out = texts[[key, "held_out"]].assign(n_tokens=texts["size"], n_known=known.astype(np.int64), train_tokens=int(n))
        return out.assign(base_score=base, score=score)

    kind = docs.schema[key].dataType.simpleString()
    texts = encoded.where("ids is null").select(F.col("block").alias("of"), "at", "size", key, "held_out")
    schema = f"{key} {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("of").cogroup(known.groupBy("block")).applyInPandas(add_up, schema)

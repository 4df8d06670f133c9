"""Chat formatting with loss masks that are aligned by character offsets.

A conversation is rendered as one text and encoded once, many conversations at a
time. The renderer notes where each turn's text lies; the sizes of the tokens tell
where each of them lies. A binary search finds the turn of every token, and tokens
of the trained role carry loss.

The marks between turns are tokens of their own, so no token reaches across the
border of a turn. Anything in a text that looks like a mark is escaped with a
backslash, which the reader takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.token_store import TextEncoder

TURN, TEXT, CLOSE = "<|turn|>", "<|text|>", "<|close|>"
#: Marks of other common templates, escaped as well so that texts stay harmless to them.
FOREIGN_MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")
#: Turns, and letters after which no turn is added, of one conversation that are formatted together; a longer one gives several parts.
PART_TURNS, PART_CHARS = 1024, 1 << 20
#: Letters of several conversations after which they are encoded together.
BATCH_CHARS = 1 << 19


class ChatFormat:
    """Renders, encodes and reads back conversations with one tokenizer file."""

    def __init__(self, tokenizer: str):
        self.encoder = TextEncoder(tokenizer, marks=(TURN, TEXT, CLOSE))
        self.tokenizer = self.encoder.tokenizer
        # Byte-level tokens spell the text byte by byte, so their sizes give their places. Others are asked for places in letters.
        self.bytes = self.encoder.spelling() if self.encoder.by_word else None
        self.widths = np.array([len(b) for b in self.bytes or ()])
        marks = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()} | set(FOREIGN_MARKS)
        self._mark = re.compile("|".join(f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in sorted(marks)))
        self._escaped = re.compile("|".join(f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in sorted(marks)))

    def escape(self, text: str) -> str:
        return self._mark.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)

    def _size(self, text: str) -> int:
        return len(text) if self.bytes is None or text.isascii() else len(text.encode())

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """The whole text, and the start and end of each turn's text in it, in bytes or letters as its tokens are placed."""
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, text = f"{TURN}{self.escape(role)}{TEXT}", self.escape(text)
            begin = at + self._size(head)
            end = begin + self._size(text)
            spans.append((begin, end))
            pieces += [head, text, CLOSE]
            at = end + len(CLOSE)
        return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: list[str], spans: list[np.ndarray], trained: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids, and for each token whether it lies in a turn that is ``trained``."""
        if self.bytes is None:
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            placed = [(np.array(x.ids, np.int64), *np.array(x.offsets, np.int64).reshape(-1, 2).T) for x in found]
        else:
            found = self.encoder.encode(texts)
            ends = [np.cumsum(self.widths[ids]) for ids in found]
            placed = [(ids, end - self.widths[ids], end) for ids, end in zip(found, ends)]
        for (ids, begin, end), span, own in zip(placed, spans, trained):
            turn = np.maximum(np.searchsorted(span[:, 0], begin, side="right") - 1, 0)
            yield ids.astype(np.int32), (begin >= span[turn, 0]) & (end <= span[turn, 1]) & (end > begin) & own[turn]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Roles and texts, read back from a rendered text."""
        parts = [p.removesuffix(CLOSE).split(TEXT, 1) for p in text.split(TURN)[1:]]
        return [(self.unescape(role), self.unescape(said)) for role, said in parts]

    def loss_text(self, ids: np.ndarray, loss: np.ndarray) -> str:
        """The unescaped text under the mask, turn after turn."""
        ids, loss = np.asarray(ids), np.asarray(loss, bool)
        edges = np.flatnonzero(np.diff(np.r_[False, loss, False].astype(np.int8))).reshape(-1, 2)
        if self.bytes is None:
            runs = [self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in edges]
        else:
            runs = [b"".join(map(self.bytes.__getitem__, ids[a:b].tolist())).decode() for a, b in edges]
        return "".join(map(self.unescape, runs))


@lru_cache(maxsize=2)
def chat_format(tokenizer: str) -> ChatFormat:
    """One format per worker process and tokenizer file."""
    return ChatFormat(tokenizer)


def format_conversations(turns: DataFrame, tokenizer: str, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """Format rows of ``key``, ``turn``, ``role`` and ``text`` into ``key``, ``part``, ``n_turns``, ``formatted``, ``ids`` and ``loss``.

    Turns stand in ascending order, null numbers first and equal numbers by role
    and text; repeated rows all stay. A null role or text is empty. A long
    conversation comes in several parts, which several tasks may make; in
    ascending order of ``part`` their texts and ids may be joined. A null key is a
    conversation like any other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        form, part = chat_format(tokenizer), TaskContext.get().partitionId() << 32
        of, said, size = None, [], 0
        ready, waiting = [], 0

        def render() -> int:
            text, spans = form.render(said)
            ready.append((of, part, len(said), text, spans, np.array([role == trained_role for role, _ in said])))
            return len(text)

        def encoded() -> pd.DataFrame:
            keys, parts, turns, texts, spans, trained = zip(*ready)
            ids, loss = zip(*form.encode(texts, spans, trained))
            return pd.DataFrame({"_key": keys, "part": parts, "n_turns": turns, "formatted": texts, "ids": ids, "loss": loss})

        for batch in batches:
            keys = batch["_key"].astype(object).where(batch["_key"].notna(), None)
            for one, role, text in zip(keys, batch["_role"], batch["_text"]):
                if said and (one != of or len(said) >= PART_TURNS or size >= PART_CHARS):
                    waiting += render()
                    said, size, part = [], 0, part + 1
                    if waiting >= BATCH_CHARS:
                        yield encoded()
                        ready, waiting = [], 0
                of, size = one, size + len(text)
                said.append((role, text))
        if said:
            render()
            yield encoded()
        form.encoder.forget()  # the worker lives on, and its next task may need the memory

    # As text, a null among the keys does not turn the others into floating-point numbers.
    rows = turns.select(F.col(key).cast("string").alias("_key"), F.col("turn").alias("_turn"), *(F.coalesce(c, F.lit("")).alias(f"_{c}") for c in ("role", "text")))
    rows = rows.repartitionByRange("_key", "_turn", "_role", F.substring("_text", 1, 64)).sortWithinPartitions("_key", "_turn", "_role", "_text")
    parts = rows.mapInPandas(run, "_key string, part bigint, n_turns bigint, formatted string, ids array<int>, loss array<boolean>")
    return parts.select(F.col("_key").cast(turns.schema[key].dataType).alias(key), "part", "n_turns", "formatted", "ids", "loss")

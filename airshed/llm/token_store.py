"""Token-id storage: documents as ids, in blocks of compressed byte or bit planes.

The writer sorts documents by key, encodes them and cuts the ids of whole
documents into segments. A segment holds fixed-size blocks (the last may be
shorter). Each block is transposed, so that all lowest bytes (or bits) stand
together, then all second ones, and so on; zstandard compresses each plane by
itself. High planes are almost constant and shrink to nearly nothing.

A segment is one row of a Parquet folder. Beside its planes it stores the index
that random access needs: the keys and lengths of its documents, and its place
in the whole sequence (``part``, ``seq``).
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

BLOCK_IDS = 65_536
SEGMENT_IDS = 4 * BLOCK_IDS
#: A worker forgets its encoded words beyond this number, to bound its memory.
REMEMBERED_WORDS = 1_500_000
#: Bytes of text that are looked up together.
LOOKUP_BYTES = 1 << 19


def _visible() -> np.ndarray:
    """Bytes that can only begin a visible character: printable ASCII and two-byte letters."""
    found = np.zeros(256, bool)
    found[0x21:0x7F] = found[0xC3:0xE0] = True
    return found


class TextEncoder:
    """Encodes texts with a tokenizer file, each distinct word once.

    Byte-level tokenizers split a text before they merge: always before the last
    space or line break that precedes a visible character, after that line break,
    and between a letter and a mark like the full stop. So the ids of a word do
    not depend on its neighbours. White space before an added token is not split
    like this, so no word begins near a character that begins one. Words are
    found by a 64-bit hash and then compared byte by byte; new ones are encoded
    and remembered. Any other tokenizer encodes each text whole. With
    ``plain_marks``, strings of added tokens inside a text are ordinary text.
    ``marks`` are further strings that become a token each.
    """

    def __init__(self, path: str, plain_marks: bool = False, marks: tuple[str, ...] = ()):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core already
        with open(path, encoding="utf-8") as f:
            content = f.read()
        settings = json.loads(content)
        split, added = settings.get("pre_tokenizer") or {}, settings.get("added_tokens") or []
        added = [*added, *({"content": m, "single_word": False, "lstrip": False, "rstrip": False} for m in marks)]
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not settings.get("normalizer")
        self.by_word &= not any(t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"[\s.,;:!?]", t["content"]) for t in added)
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = plain_marks
        self.tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in marks])
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
            self.spaced[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
            self.visible = _visible()
            self.visible[[t["content"].encode()[0] for t in added]] = False
            self.letter, self.mark = (np.isin(np.arange(256), list(x)) for x in (ascii_letters.encode(), b".,;:!?"))
            odd = 0x9E3779B97F4A7C15
            self.values = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
            self.powers, self.inverses = (np.full(LOOKUP_BYTES + 1, x, np.uint64) for x in (odd, pow(odd, -1, 2**64)))
            for powers in (self.powers, self.inverses):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0
        self.spellings, self.widths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.spelled, self.letters = np.zeros(1 << 16, np.uint8), 0

    def spelling(self) -> list[bytes]:
        """The bytes of each id of a byte-level vocabulary, which writes every byte as one visible character."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in shown)}
        words = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        words |= {i: bytes(byte_of[c] for c in t) for t, i in self.tokenizer.get_vocab().items() if i not in words}
        return [words.get(i, b"") for i in range(max(words) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        raw = [t.encode() for t in texts]
        out, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (size := size + len(raw[end])) <= LOOKUP_BYTES:
                end += 1
            if self.by_word and end > at:
                out += self._by_word(raw[at:end])
            else:
                end = max(end, at + 1)
                out += self._whole(texts[at:end])
            at = end
        return out

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_word(self, raw: list[bytes]) -> list[np.ndarray]:
        text = np.frombuffer(b"".join(raw), np.uint8)
        first = np.cumsum([0, *map(len, raw)])
        begins = np.zeros(len(text) + 1, bool)
        before, after = text[:-1], text[1:]
        begins[: len(before)] = ((before == 32) | (before == 10)) & self.visible[after]
        begins[first[1:] - 1] = False  # what follows there is another text
        begins[1 : len(text)] |= self.letter[before] & self.mark[after] | (before == 10) & self.visible[after]
        begins[first] = True
        begins[-1] = False
        start = np.flatnonzero(begins)
        end = np.r_[start[1:], len(text)] if len(start) else start
        sums = np.r_[np.uint64(0), np.cumsum(self.values[text] * self.powers[: len(text)], dtype=np.uint64)]
        hashes = (sums[end] - sums[start]) * self.inverses[start]
        known, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, known)
        new = np.ones(len(known), bool)
        new[place < len(self.hashes)] = self.hashes[place[place < len(self.hashes)]] != known[place < len(self.hashes)]
        if new.any():
            if len(self.hashes) > REMEMBERED_WORDS:
                self.forget()
                return self._by_word(raw)
            self._learn(text, start[at[new]], end[at[new]], known[new], place[new])
            place = np.searchsorted(self.hashes, known)
        place = place[inverse]
        same = np.array_equal(self.widths[place], end - start)
        if not same or not np.array_equal(self.spelled[np.repeat(self.spellings[place] - start, end - start) + np.arange(len(text))], text):
            return self._whole([x.decode() for x in raw])  # two different words share a hash
        sizes = self.sizes[place]
        total = np.r_[0, np.cumsum(sizes)]
        ids = self.pool[np.repeat(self.starts[place] - total[:-1], sizes) + np.arange(total[-1])]
        cuts = total[np.searchsorted(start, first)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _learn(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray, place: np.ndarray) -> None:
        """Encode new words: those with one leading space in runs, whose ids part at tokens with a space; others alone."""
        spaces = np.r_[0, np.cumsum(text == 32)]
        plain = (spaces[end] - spaces[start] == 1) & (text[start] == 32) & (end - start > 1)
        plain[plain] &= self.visible[text[start[plain] + 1]]
        whole = text.tobytes()
        words = [whole[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        runs, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
        joined = ["".join(words[i] for i in runs[at : at + 100]) for at in range(0, len(runs), 100)]
        found = self.tokenizer.encode_batch_fast([*joined, *(words[i] for i in alone)], add_special_tokens=False)
        ids = [np.array(x.ids, np.uint32) for x in found]
        run_ids = np.concatenate([np.zeros(0, np.uint32), *ids[: len(joined)]])
        sizes = np.zeros(len(words), np.int64)
        sizes[runs] = np.diff(np.r_[np.flatnonzero(self.spaced[run_ids]), len(run_ids)])
        sizes[alone] = [len(x) for x in ids[len(joined) :]]
        order = np.r_[runs, alone]
        starts = np.zeros(len(words), np.int64)
        starts[order] = self.used + np.cumsum(sizes[order]) - sizes[order]
        fresh = np.concatenate([run_ids, *ids[len(joined) :]])
        while self.used + len(fresh) > len(self.pool):
            self.pool = np.r_[self.pool, np.zeros_like(self.pool)]
        self.pool[self.used : self.used + len(fresh)] = fresh
        self.used += len(fresh)
        widths = end - start
        letters = np.frombuffer(b"".join(whole[a:b] for a, b in zip(start.tolist(), end.tolist())), np.uint8)
        spellings = self.letters + np.cumsum(widths) - widths
        while self.letters + len(letters) > len(self.spelled):
            self.spelled = np.r_[self.spelled, np.zeros_like(self.spelled)]
        self.spelled[self.letters : self.letters + len(letters)] = letters
        self.letters += len(letters)
        for name, more in {"hashes": hashes, "starts": starts, "sizes": sizes, "spellings": spellings, "widths": widths}.items():
            setattr(self, name, np.insert(getattr(self, name), place, more))


@lru_cache(maxsize=2)
def text_encoder(path: str, plain_marks: bool = False) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path, plain_marks)


def pack_block(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of a block of unsigned 32-bit ids, lowest first: 4 of bytes or 32 of bits."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.packbits(np.unpackbits(planes[:, None, :], axis=1, bitorder="little"), axis=2).reshape(32, -1)
    squeeze = zstandard.ZstdCompressor(level=3)
    return [squeeze.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def unpack_block(planes: list[bytes], size: int) -> np.ndarray:
    """The ids that ``pack_block`` was given; ``size`` is their number."""
    expand = zstandard.ZstdDecompressor()
    raw = np.stack([np.frombuffer(expand.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw.reshape(4, 8, -1), axis=2, count=size), axis=1, bitorder="little")[:, 0]
    return np.ascontiguousarray(raw.T).view("<u4")[:, 0]


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", order: list[str] | None = None, bits: bool = False
) -> None:
    """Encode every text and write the segments to the new folder ``path``.

    ``end_id`` follows each document. Documents are stored in ascending order of
    the columns ``order``, by default the key and then the text, which also
    fixes the place of repeated keys; null keys come first. A null text is
    stored as the empty text. An empty table gives a store without segments.
    """
    order = order or [key, "text"]
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], np.uint32)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seq = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys: list = []
        held: list[np.ndarray] = []
        size = 0

        def segment() -> pd.DataFrame:
            ids = np.concatenate(held)
            planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in pack_block(ids[at : at + BLOCK_IDS], bits)]
            row = {"part": part, "seq": seq, "n_ids": len(ids), "keys": list(keys), "sizes": [len(h) for h in held], "planes": planes}
            return pd.DataFrame([row])

        for batch in batches:
            ids_of = batch[key].astype(object).where(batch[key].notna(), None).tolist()
            texts = [t or "" for t in batch["text"]]
            for at in range(0, len(texts), 256):
                for one, ids in zip(ids_of[at : at + 256], encoder.encode(texts[at : at + 256])):
                    keys.append(int(one) if isinstance(one, float) else one)
                    held.append(np.append(ids, end))
                    size += len(ids) + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        keys, held, size, seq = [], [], 0, seq + 1
        if held:
            yield segment()
        encoder.forget()  # the worker lives on, and its next task may need the memory

    schema = f"part int, seq int, n_ids bigint, keys array<{kind}>, sizes array<int>, planes array<binary>"
    rows = docs.select(*dict.fromkeys([key, "text", *order])).repartitionByRange(*order[:1]).sortWithinPartitions(*order)
    rows.select(key, "text").mapInPandas(segments, schema).write.parquet(path)


def read_token_store(docs_of: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per stored document: ``key``, ``start``, ``n_tokens``, and its ids as little-endian ``ids`` bytes.

    ``docs_of`` is the store's folder read as Parquet. ``start`` counts the ids
    of all documents before it.
    """
    return _documents(docs_of, key, "ids binary", lambda ids: ids.tobytes())


def token_checksums(docs_of: DataFrame, key: str = "doc_id") -> DataFrame:
    """As ``read_token_store``, with the unsigned CRC-32 of the bytes, ``ids_crc32``, in place of the ids."""
    return _documents(docs_of, key, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.tobytes()))


def _documents(store: DataFrame, key: str, column: str, value) -> DataFrame:
    name = column.split()[0]
    kind = store.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                blocks = -(-row.n_ids // BLOCK_IDS)
                each = len(row.planes) // max(1, blocks)
                ids = np.concatenate([
                    unpack_block(list(row.planes[b * each : (b + 1) * each]), min(BLOCK_IDS, row.n_ids - b * BLOCK_IDS)) for b in range(blocks)
                ])
                ends = np.cumsum(row.sizes)
                found = pd.DataFrame({"_part": row.part, "_seq": row.seq, key: pd.Series(list(row.keys), dtype=object), "_before": ends - row.sizes, "n_tokens": row.sizes})
                found[name] = [value(ids[e - n : e]) for e, n in zip(ends, row.sizes)]
                yield found

    parts = store.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    parts = parts.select(F.col("part").alias("_part"), (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_part_start"))
    within = Window.partitionBy("part").orderBy("seq")
    index = store.select(F.col("part").alias("_part"), F.col("seq").alias("_seq"), (F.sum("n_ids").over(within) - F.col("n_ids")).alias("_seq_start"))
    decoded = store.mapInPandas(decode, f"_part int, _seq int, {key} {kind}, _before bigint, n_tokens bigint, {column}")
    return decoded.join(index.join(parts, "_part"), ["_part", "_seq"]).select(
        key, (F.col("_part_start") + F.col("_seq_start") + F.col("_before")).alias("start"), "n_tokens", name
    )

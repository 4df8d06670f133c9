"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizations of a text spell the same bytes. So each token has an end, in
bytes from the start of its text, and tokens are compared by these ends: where
both tokenizers end a token, a group of tokens ends; between two neighbouring
ends of either one, exactly one token of each overlaps.

The work inside a task is done on Arrow columns for many texts at once: lists of
ids are flattened with the number of their text beside them, byte lengths are
summed up within each text, a hash join on (text, end) brings both sides
together, and pairs of linked ids are counted with ``group_by``. Spark adds up
these counts over the corpus and gives every text the figures of its own pairs.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.common import stored
from airshed.llm.token_store import REMEMBERED_WORDS, text_encoder

#: Texts that are aligned together, and the size at which no more are added.
BATCH_TEXTS, BATCH_CHARS = 512, 1 << 19
#: Links whose pairs are counted together before they leave the task.
BLOCK_LINKS = 4_000_000


class PieceEncoder:
    """Encodes texts with a sentencepiece model, each distinct word once.

    If no piece of the vocabulary goes from a letter on to a space, nothing is
    merged across that border, so a text may be cut before the spaces between
    words. Any other model encodes whole texts.
    """

    #: Spaces (which U+2581 stands for) and the word behind them; the last word also has the spaces that end the text.
    WORD = re.compile(r"[ ▁]*[^ ▁]+(?:[ ▁]+\Z)?|[ ▁]+\Z")

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: The bytes of each id: U+2581 is a space, ``<0xHH>`` one byte.
        self.spelling = pa.array([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.binary())
        probe = "".join(n for i in self.model.encode(" a  b  ") for n in [names[i]])
        self.by_word = probe == "▁▁a▁▁b▁▁" and not any("▁" in n.lstrip("▁") for n in names)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.pool = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> list:
        """The ids of each text; the model puts a space before it."""
        if not self.by_word:
            return self.model.encode(texts, num_threads=1)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        words = [self.WORD.findall(f" {t}") if t else [] for t in texts]
        new = [w for w in dict.fromkeys(itertools.chain.from_iterable(words)) if w not in self.known]
        found = self.model.encode([w[1:] for w in new], num_threads=1) if new else []
        self.known |= {w: len(self.known) + i for i, w in enumerate(new)}
        self.pool = np.r_[self.pool, np.fromiter(itertools.chain.from_iterable(found), np.int32)]
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))]
        number = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(words)), np.int64)
        sizes = np.diff(self.starts)[number]
        total = np.r_[0, np.cumsum(sizes)]
        ids = self.pool[np.repeat(self.starts[number] - total[:-1], sizes) + np.arange(total[-1])]
        return np.split(ids, total[np.cumsum([len(w) for w in words])][:-1])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model file."""
    return PieceEncoder(path)


def _tokens(ids: list, spelling: pa.Array, want: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray]:
    """Flat ids, the number of each one's text and its end in bytes; and which texts they spell."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
    flat, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    spelled = spelling.take(flat)
    ends = np.r_[0, pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64())).to_numpy()]
    first = ends[np.r_[0, np.cumsum(sizes)]]
    data = memoryview(spelled.buffers()[2] or b"").cast("B")
    same = np.array([len(w) > 0 and data[a:b] == w for w, a, b in zip(want, first[:-1].tolist(), first[1:].tolist())], bool)
    return flat, text, pa.array(ends[1:] - np.repeat(first[:-1], sizes)), same


def _joined(values: pa.Array, of: np.ndarray, size: int, mark: str) -> pa.Array:
    """Join the texts ``values`` of each of ``size`` groups; ``of`` is the ascending number of a value's group."""
    offsets = np.r_[0, np.cumsum(np.bincount(of, minlength=size))]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), mark)


def align(a_ids: list, b_ids: list, a_spelling: pa.Array, b_spelling: pa.Array, want: list[bytes]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Align the tokens of texts with the bytes ``want``; texts that either side does not spell have no tokens.

    Returns a row per text (``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the
    text ``groups``: ids joined by commas, sides by a bar, groups by semicolons),
    and for each link the number of its text and its pair of ids in one integer.
    """
    sides = {}
    both = np.ones(len(want), bool)
    for name, ids, spelling in (("a", a_ids, a_spelling), ("b", b_ids, b_spelling)):
        flat, text, end, same = _tokens(ids, spelling, want)
        sides[name] = pa.table({"text": text.cast(pa.int32()), "end": end, name: flat})
        both &= same
    a, b = (t.filter(pa.array(both).take(t["text"])) for t in sides.values())
    links = a.join(b, ["text", "end"], join_type="full outer", use_threads=False).sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
    text = links["text"].to_numpy()
    has = {c: pc.is_valid(links[c]).to_numpy() for c in "ab"}
    ends = has["a"] & has["b"]
    group = np.cumsum(ends) - ends
    n_groups = int(ends.sum())
    groups = [_joined(pc.cast(links[c].combine_chunks().drop_null(), pa.string()), group[has[c]], n_groups, ",") for c in "ab"]
    told = _joined(pc.binary_join_element_wise(*groups, "|"), text[ends], len(want), ";")
    count = lambda rows: np.bincount(text[rows], minlength=len(want))
    # Where only one side ends a token, the other's token goes on: it is the next one that ends.
    one, other = (pc.fill_null_backward(links[c]).to_numpy().astype(np.int64) for c in "ab")
    rows = pd.DataFrame({"n_a": count(has["a"]), "n_b": count(has["b"]), "n_groups": count(ends), "n_links": np.bincount(text, minlength=len(want)), "groups": told.to_pylist()})
    return rows, text, one << 32 | other


def _encode(docs: DataFrame, a_path: str, b_path: str, key: str, block_links: int) -> DataFrame:
    """Rows with ``links`` are texts; the others are the pairs of a block of texts, with their number of links ``n``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], list[pd.DataFrame], list[np.ndarray]]]:
        encoder, pieces = text_encoder(a_path, plain_marks=True), piece_encoder(b_path)
        a_spelling = pa.array(encoder.spelling(), pa.binary())
        keys, rows, links, size = [], [], [], 0
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            begin = 0
            while begin < len(texts):
                end, chars = begin, 0
                while end < min(len(texts), begin + BATCH_TEXTS) and chars < BATCH_CHARS:
                    end, chars = end + 1, chars + len(texts[end])
                some = texts[begin:end]
                spaced = [f" {t}" if t else "" for t in some]
                found, text, pair = align(encoder.encode(spaced), pieces.encode(some), a_spelling, pieces.spelling, [t.encode() for t in spaced])
                found["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.pop("groups")]
                keys.append(batch.column(0).slice(begin, end - begin))
                rows.append(found)
                links += np.split(pair, np.cumsum(np.bincount(text, minlength=len(some)))[:-1])
                size, begin = size + len(pair), end
                if size >= block_links:
                    yield keys, rows, links
                    keys, rows, links, size = [], [], [], 0
        if rows:
            yield keys, rows, links
        encoder.forget()  # the workers live on, and their next tasks may need the memory
        pieces.forget()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for number, (keys, rows, links) in enumerate(blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            pairs = pa.chunked_array([pa.array(np.concatenate(links))]).dictionary_encode().combine_chunks()
            counts = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by([("count_all", "descending")])
            # Frequent pairs get small numbers, and the sorted numbers of a text take little space.
            rank = np.empty(len(pairs.dictionary), np.int64)
            rank[counts["pair"].to_numpy()] = np.arange(len(rank))
            numbers = np.split(rank[pairs.indices.to_numpy()], np.cumsum([len(x) for x in links])[:-1])
            own = pa.Table.from_pandas(pd.concat(rows, ignore_index=True), preserve_index=False)
            own = own.append_column("_key", pa.chunked_array(keys)).append_column("links", pa.array([squeeze.compress(_gaps(x)) for x in numbers], pa.binary()))
            ids = pairs.dictionary.take(counts["pair"]).to_numpy()
            told = pa.table({"pair": pa.array(np.arange(len(ids)), pa.int32()), "a": pa.array(ids >> 32, pa.int32()), "b": pa.array(ids & 0xFFFFFFFF, pa.int32()), "n": counts["count_all"]})
            for table in (own, told):
                table = table.append_column("block", pa.array(np.full(len(table), block)))
                missing = {f.name: pa.nulls(len(table), f.type) for f in shape if f.name not in table.column_names}
                table = pa.table({f.name: missing[f.name] if f.name in missing else table[f.name].cast(f.type) for f in shape})
                yield from table.to_batches(max_chunksize=100_000)

    schema = f"_key {docs.schema[key].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    schema += "groups_sha256 string, links binary, block bigint, pair int, a int, b int, n bigint"
    shape = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    return docs.select(F.col(key).alias("_key"), "text").mapInArrow(run, schema)


def _gaps(numbers: np.ndarray) -> bytes:
    """Ascending numbers as the distances between them, all low bytes first."""
    return np.ascontiguousarray(np.diff(np.sort(numbers), prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_gaps(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4")[:, 0], dtype=np.int64)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align a byte-level tokenizer (``a_path``) with a sentencepiece model (``b_path``) on all texts; one row per row of ``docs``.

    Both read the text behind one space, which the second adds by itself; strings
    of special tokens are ordinary text. Returns ``key``; the numbers of tokens
    ``n_a`` and ``n_b``, of groups that end together and of links (overlapping
    tokens); ``n_best``, the links whose pair of ids is the most frequent of its
    second id in the corpus; ``count_sum``, how often the links' pairs are linked
    in the corpus, added up; and a digest of the groups. Null and empty texts,
    and texts that one side does not spell exactly, have zeros and an empty
    digest, and add nothing to the counts.
    """
    encoded = stored(_encode(docs, a_path, b_path, key, block_links), "links", compression="zstd")
    pairs = encoded.where("pair is not null").select("block", "pair", "a", "b", "n")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    scored = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "pair", "count", "best")

    def add_up(texts: pa.Table, of: pa.Table) -> pa.Table:
        count, best, expand = np.zeros(len(of), np.int64), np.zeros(len(of), np.int64), zstandard.ZstdDecompressor()
        count[of["pair"].to_numpy()], best[of["pair"].to_numpy()] = of["count"].to_numpy(), of["best"].to_numpy()
        links = [_from_gaps(expand.decompress(x)) for x in texts["links"].to_pylist()]
        sums = {"n_best": [best[x].sum() for x in links], "count_sum": [count[x].sum() for x in links]}
        return pa.table({c: texts[c] if c in texts.column_names else pa.array(sums[c], pa.int64()) for c in columns})

    texts = encoded.where("links is not null").select("_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "block")
    columns = ["_key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = f"_key {docs.schema[key].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in columns[1:-1])}, groups_sha256 string"
    return texts.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(add_up, schema).withColumnRenamed("_key", key)

"""Search for benchmark passages in a corpus with a positional inverted index.

The index stores, for every benchmark word, where it stands in the corpus: one
posting per document and position. Looking up a passage starts from its rarest
words. Each of their postings says where the passage would have to begin. Where
enough of them agree, the postings of all other words of that document confirm or
refute the match. So only the short lists of rare words are shuffled. Everything
runs as joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.common import stored

WINDOW = 13
#: Words that a near quotation may have more or fewer than the passage, up to any place in it.
SLACK = 3
#: Rare words that must agree on a place before the other words are looked up there.
AGREEING = 3
#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Benchmark words, up to this many, are sent to all executors; more are joined by a shuffle.
BROADCAST_WORDS = 500_000


def words(text: Column) -> Column:
    """The words of a text in their own case; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, _SEPARATORS), ""), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case and nothing else changed."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


@dataclass(frozen=True)
class PassageIndex:
    """``postings`` (row, pos, term), ``documents`` (row, key, n_words) and ``passages`` (item, item_id, at, term, n_words, and ``n``: the term's postings)."""

    key: str
    postings: DataFrame
    documents: DataFrame
    passages: DataFrame


def build_index(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id") -> PassageIndex:
    """Store the postings of all words that occur in the texts of ``items``.

    Rows keep their own places even if they repeat a key. Null texts have no words.
    """
    at = items.select(F.col(item_key).alias("item_id"), "text").distinct().withColumn("item", F.monotonically_increasing_id())
    at = at.select("item", "item_id", words(F.col("text")).alias("w")).select("item", "item_id", F.size("w").alias("n_words"), F.posexplode("w").alias("at", "word"))
    at = stored(at.withColumn("word", lower_ascii(F.col("word"))), "passages")
    # The empty word ends each document; its posting tells the number of words.
    terms = at.select("word").union(docs.sparkSession.createDataFrame([("",)], "word string")).distinct()
    terms = stored(terms.withColumn("term", F.monotonically_increasing_id()), "terms")
    vocabulary = F.broadcast(terms) if terms.count() <= BROADCAST_WORDS else terms
    spread = docs.select(key, "text").withColumn("row", F.monotonically_increasing_id())
    spread = spread.select("row", key, F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("pos", "word"))
    spread = spread.withColumn("word", lower_ascii(F.col("word")))
    found = spread.join(vocabulary, "word").select("row", "pos", "term", F.when(F.col("word") == "", F.col(key)).alias(key), (F.col("word") == "").alias("end"))
    found = stored(found, "postings")
    postings = found.where(~F.col("end")).select("row", "pos", "term")
    passages = at.join(terms, "word").join(postings.groupBy("term").agg(F.count("*").alias("n")), "term", "left")
    return PassageIndex(
        key, postings, found.where("end").select("row", key, F.col("pos").cast("bigint").alias("n_words")),
        stored(passages.select("item", "item_id", "at", "term", "n_words", F.coalesce("n", F.lit(0)).alias("n")), "passages"),
    )


def _small(words: DataFrame) -> DataFrame:
    """Words of passages, to be sent to all executors if there are few."""
    return F.broadcast(words) if words.count() <= BROADCAST_WORDS else words


def _at_starts(index: PassageIndex, starts: DataFrame) -> DataFrame:
    """The postings of the rows in ``starts`` (row, item, shift).

    Matches are few beside the corpus. Written, their size is known, and Spark
    sends them to the postings as long as they are small.
    """
    return index.postings.join(stored(starts, "starts"), "row")


def phrase_matches(index: PassageIndex, window: int = WINDOW) -> DataFrame:
    """Every word (``row``, ``pos``) that lies in an occurrence of ``window`` consecutive words of an ``item``.

    An item with fewer words counts as one window. An occurrence has the rarest
    words of its window in place, all shifted alike; a window with a word that
    the corpus lacks has none.
    """
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    rarest = index.passages.withColumn("rarest", F.slice(F.sort_array(F.collect_list(F.struct("n", "at", "term")).over(ahead)), 1, AGREEING))
    rarest = rarest.where(F.expr(f"at = 0 or at + {window} <= n_words")).where(F.col("rarest")[0]["n"] > 0)
    rarest = stored(rarest.select("item", F.size("rarest").alias("least"), F.explode("rarest").alias("r")).select("item", "least", "r.at", "r.term").distinct(), "rarest")
    line = ["row", "item", "shift"]
    starts = index.postings.join(_small(rarest), "term").groupBy("row", "item", (F.col("pos") - F.col("at")).alias("shift"))
    starts = starts.agg(F.count("*").alias("found"), F.min("least").alias("least")).where("found >= least").select(line)
    found = _at_starts(index, starts).withColumn("at", F.col("pos") - F.col("shift"))
    found = found.join(_small(index.passages.select("item", "at", "term", "n_words")), ["item", "at", "term"])
    found = found.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(*line).orderBy("at")))
    found = found.withColumn("length", F.count("*").over(Window.partitionBy(*line, "run")))
    return found.where(F.col("length") >= F.least("n_words", F.lit(window))).select("row", "item", "pos")


def proximity_matches(index: PassageIndex, share: float = 0.8) -> DataFrame:
    """Near quotations: ``row``, ``item``, ``first`` and ``last`` position and the ``share`` of the item's words that stand there.

    Words may be changed, and up to ``SLACK`` words put in or left out. Of the
    item's rarest words, ``AGREEING`` more are looked up than may be missing, so
    that many are in every near quotation, shifted by about the same. The other
    words count if they stand at most ``SLACK`` places from where one of these
    puts them. A row has its best match of each item.
    """
    missing = F.floor(F.col("n_words") * (1 - share) + 1e-9)
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n", "at"))
    anchors = index.passages.withColumn("rank", rank).where(F.col("rank") <= missing + AGREEING)
    anchors = stored(anchors.select("item", "at", "term", (F.col("rank") <= missing + 1).alias("first"), F.least(F.lit(AGREEING), F.col("n_words") - missing).alias("least")), "anchors")
    shift = F.col("pos") - F.col("at")
    # Shifts that differ by at most twice the slack lie together in one of the stretches, each of which overlaps the next.
    width = 2 * SLACK + 1
    stretch = F.floor(shift / width)
    starts = index.postings.join(_small(anchors), "term").select("row", "item", "at", "least", F.when(F.col("first"), shift).alias("shift"), F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
    starts = starts.groupBy("row", "item", "stretch").agg(F.collect_set("at").alias("at"), F.collect_set("shift").alias("shift"), F.min("least").alias("least"))
    starts = starts.where(F.size("at") >= F.col("least")).select("row", "item", F.explode("shift").alias("shift")).distinct()
    due = F.col("shift") + F.col("at")
    found = _at_starts(index, starts).join(_small(index.passages.select("item", "at", "term", "n_words")), ["item", "term"]).where(F.abs(F.col("pos") - due) <= SLACK)
    found = found.groupBy("row", "item", "shift", "n_words", "at").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    found = found.groupBy("row", "item", "shift", "n_words").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    found = found.where(F.col("n") >= F.col("n_words") - missing).groupBy("row", "item").agg(F.max(F.struct((F.col("n") / F.col("n_words")).alias("share"), "first", "last")).alias("best"))
    return found.select("row", "item", "best.first", "best.last", "best.share")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", window: int = WINDOW, least_share: int = 20, near_share: float | None = None) -> DataFrame:
    """How much of each document quotes benchmark items word by word; one row per row of ``docs``.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside a quoted window),
    ``n_items``, ``items`` (the quoted item ids, sorted as text) and
    ``contaminated``: at least one word in ``least_share`` is a hit. Null and
    empty texts have no words; null item ids are counted as hits but not listed.
    With ``near_share``, ``near_items`` lists the items of which at least that
    share of the words stands close together in the document.
    """
    index = build_index(docs, items, key, item_key)
    found = stored(phrase_matches(index, window), "matches")
    hits = found.select("row", "pos").distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    names = index.passages.select("item", F.col("item_id").cast("string").alias("item_id")).distinct()

    def listed(matches: DataFrame, name: str) -> DataFrame:
        return matches.select("row", "item").distinct().join(names, "item").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias(name))

    none = F.array().cast("array<string>")
    n_hit, items_of = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", none)
    out = index.documents.join(hits, "row", "left").join(listed(found, "items"), "row", "left")
    near = []
    if near_share is not None:
        out = out.join(listed(proximity_matches(index, near_share), "near_items"), "row", "left")
        near = [F.coalesce("near_items", none).alias("near_items")]
    return out.select(
        key, "n_words", n_hit.alias("n_hit"), F.size(items_of).cast("bigint").alias("n_items"), items_of.alias("items"),
        ((n_hit > 0) & (n_hit * least_share >= F.col("n_words"))).alias("contaminated"), *near,
    )

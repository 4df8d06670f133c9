"""Plain-Python statements of what the corpus operators must return, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import log, log10
from string import ascii_lowercase, ascii_uppercase

import xxhash

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def kept_lines(docs: dict[int, str | None], min_chars: int = 40, min_docs: int = 5) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for d, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(d)
    out = {}
    for d, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != d)]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def word_count_scores(docs: dict[int, str | None], learn: set[int]) -> dict[int, tuple[int, int, int, float]]:
    seen = Counter(t for d in learn for t in [*tokens(docs[d]), "\n"])
    n, v = sum(seen.values()), len(seen)
    out = {}
    for d, text in docs.items():
        own = [*tokens(text), "\n"]
        out[d] = (len(own), sum(seen[t] > 0 for t in own), n, sum(log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
    return out


def simhash(text: str | None) -> int:
    words = tokens(text)
    if not words:
        return 0
    size = min(4, len(words))
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in votes) * 2 > len(votes))


def components(prints: dict[int, int], radius: int = 4) -> dict[int, int]:
    """The least key of each key's group, by comparing all pairs."""
    rest, out = set(prints), {}
    while rest:
        group, reached = set(), [min(rest)]
        while reached:
            one = reached.pop()
            group.add(one)
            near = {k for k in rest - group if (prints[k] ^ prints[one]).bit_count() <= radius}
            rest -= near
            reached += near
        rest -= group
        out |= dict.fromkeys(group, min(group))
    return out


def quotes(docs: dict[int, str | None], items: list[tuple[int, str | None]], window: int = 13) -> dict[int, tuple[int, int, list[str], bool]]:
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[i : i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for d, text in docs.items():
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (at := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[at]
        out[d] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def suffix_tree_scores(docs: dict[int, str | None], learn: set[int], least_count: int, divergence: float) -> tuple[dict[int, float], list[float]]:
    """Log10 probability of each text under a suffix tree over words, and the sum of each kept context's distribution."""
    texts = {k: [*tokens(t), "\n"] for k, t in docs.items()}
    after: dict[tuple, Counter] = defaultdict(Counter)

    def contexts(words: list[str], at: int) -> list[tuple]:
        before = ["\n", *words[:at]]
        return [tuple(before[len(before) - d :]) for d in range(min(3, len(before)) + 1)]

    for k in learn:
        for at, word in enumerate(texts[k]):
            for context in contexts(texts[k], at):
                after[context][word] += 1
    n, v = after[()].total(), len(after[()])

    def apart(context: tuple) -> float:
        own, above = after[context], after[context[1:]]
        return sum(c / own.total() * log(c / own.total() / (above[w] / above.total())) for w, c in own.items())

    kept = {c for c, own in after.items() if c and own.total() >= least_count and apart(c) >= divergence}
    kept |= {c[i:] for c in kept for i in range(len(c))}

    def share(word: str, context: tuple) -> float:
        if not context:
            return (after[()][word] + 0.5) / (n + 0.5 * (v + 1))
        own = after[context]
        return (max(own[word] - 0.75, 0) + 0.75 * len(own) * share(word, context[1:])) / own.total()

    scores = {k: sum(log10(share(w, max((c for c in contexts(t, at) if not c or c in kept), key=len))) for at, w in enumerate(t)) for k, t in texts.items()}
    return scores, [sum(share(w, c) for w in [*after[()], "a word that training lacks"]) for c in kept]

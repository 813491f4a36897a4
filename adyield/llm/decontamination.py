"""Benchmark decontamination by pigeonhole edit matching.

A test item of m characters may occur in a document with up to k = ERROR_RATE * m edits.  Cut into
k + 1 pieces, at least one piece must then occur unchanged.  One automaton finds all exact piece
hits in a document; around each hit, Myers' bit-parallel edit distance accepts or rejects the item.
Texts are compared as lower-case words with single blanks between them.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.06
BLOCK_BYTES = 4 << 20
WORDS = re.compile(r"\w+")
MATCH_TYPE = "array<struct<item_id:long,distance:int,first_word:long,last_word:long>>"


def plain_words(text: str | None) -> str:
    return " ".join(WORDS.findall((text or "").lower()))


def closest_end(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """The smallest edit distance of pattern to any part of text, and the end of that part; None above limit.

    Bit i of the vectors tells whether the distance rises or falls by one at pattern character i.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    size, full, top = len(pattern), (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance, best = full, 0, size, None
    for j, c in enumerate(text):
        same = masks.get(c, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up, down = falls | ~(across | rises) & full, rises & across
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down, same = up << 1 & full, down << 1 & full, same | falls
        rises, falls = down | ~(same | up) & full, up & same
        if distance <= limit and (best is None or distance < best[0]):
            best = distance, j + 1
    return best


class ItemMatcher:
    """Finds test items in texts; items is a list of (id, plain words)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, text in items:
            budget = int(len(text) * error_rate)
            bounds = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(bounds, bounds[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, distance, first word, last word) of the closest place of each item found in text."""
        if not self.items:
            return []
        text = plain_words(text)
        best: dict[int, tuple[int, int, int]] = {}
        checked: dict[int, int] = {}
        for last, (size, places) in self.automaton.iter(text):
            for i, offset in places:
                start = last + 1 - size - offset
                _, item, budget = self.items[i]
                if checked.get(i) == start or best.get(i, (1,))[0] == 0:
                    continue
                checked[i] = start
                found = self._verify(text, item, start, budget)
                if found and found < best.get(i, (budget + 1,)):
                    best[i] = found
        return [(self.items[i][0], d, text.count(" ", 0, a), text.count(" ", 0, b)) for i, (d, a, b) in sorted(best.items())]

    @staticmethod
    def _verify(text: str, item: str, start: int, budget: int) -> tuple[int, int, int] | None:
        """Distance, start and end of the item near `start`.  Items too short for any edit must be whole words."""
        if start >= 0 and text.startswith(item, start):
            found = 0, start, start + len(item)
        else:
            low = max(0, start - budget)
            near = closest_end(item, text[low:start + len(item) + budget], budget)
            if near is None:
                return None
            end = low + near[1]
            back = closest_end(item[::-1], text[max(0, end - len(item) - budget):end][::-1], budget)
            found = near[0], end - (back[1] if back else len(item)), end
        _, a, b = found
        whole = budget > 0 or ((a == 0 or text[a - 1] == " ") and (b == len(text) or text[b] == " "))
        return found if whole else None


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """The test items in lists of about block_bytes of text, one list at a time.

    Items that are null or hold no words are left out; items that repeat a text under one id count once.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield [(r["item_id"], words) for r in rows if (words := plain_words(r["text"]))]


def item_matches(text: Column | str, items: list[tuple[int, str]], error_rate: float = ERROR_RATE) -> Column:
    """The items of one block found in a whole text; none for null and empty texts."""
    cache: list[ItemMatcher] = []

    def find(texts: pd.Series) -> pd.Series:
        if not cache:
            cache.append(ItemMatcher(items, error_rate))
        names = ("item_id", "distance", "first_word", "last_word")
        return pd.Series([[dict(zip(names, m)) for m in cache[0].matches(t)] for t in texts], dtype=object)

    return F.pandas_udf(find, MATCH_TYPE)(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """A row per document (doc_id, text) and test item (item_id, text) found in it, with the edit
    distance and the first and last word of the place.

    Every document is compared with every item, one block of items after the other.  Empty tables give no rows.
    """
    found = [
        docs.select("doc_id", F.explode(item_matches("text", items, error_rate)).alias("_match")).select("doc_id", "_match.*")
        for items in item_blocks(benchmark)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out

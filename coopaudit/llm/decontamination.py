"""Test items that leaked into documents, exact or with a few edits.

An item of ``n`` characters may differ from the text by up to ``ERROR_SHARE * n`` edits
(insertions, deletions, replacements). Cut into one more piece than that budget, at least
one piece of a leaked copy is unchanged; so every text is searched for all pieces at once,
and around each piece found Myers' bit-parallel algorithm computes the edit distance of
growing parts up to the whole item. Case and white space are levelled first.

Documents are only scanned, never shuffled. Items are broadcast in blocks of at most
``BLOCK_CHARS`` characters, one scan per block, so the broadcast stays bounded for any
number of items.

Items under ``LEAST_CHARS`` characters are only found unchanged and between word borders; those
under ``LEAST_WORDS`` words, which occur by chance, only if they are the whole text.

Defined results: null and empty texts and items match nothing. An item that repeats in a text is
reported once, where it fits best (the first such place on ties). Repeated rows each report
their own matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
LEAST_CHARS = 40
LEAST_WORDS = 3
BLOCK_CHARS = 8_000_000

MATCHES = "row_id {id}, item_id {item}, distance int, item_chars int, matched string"


def level(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def best_fit(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any substring of ``text``, and where it ends.

    Myers' algorithm: bit ``i`` of the two vectors tells whether the distance grows or
    falls from row ``i`` to ``i + 1`` of the current column. None beyond the budget."""
    size = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    best, end = budget + 1, -1
    for at, c in enumerate(text):
        same = where.get(c, 0)
        carry = ((same & up) + up ^ up) | same | down
        grows, falls = down | ~(carry | up) & every, up & carry
        if grows & top:
            distance += 1
        elif falls & top:
            distance -= 1
        grows, falls = grows << 1 & every, falls << 1 & every
        vertical = same | down
        up, down = falls | ~(vertical | grows) & every, grows & vertical
        if distance < best:
            best, end = distance, at + 1
    return (best, end) if best <= budget else None


def widening_parts(pieces: int, at: int) -> list[tuple[int, int]]:
    """The ranges of pieces around piece ``at``, from two or three pieces up to all.

    ``pieces`` are halved again and again. If all ``n`` pieces together hold fewer than ``n``
    errors, so does one of the halves for its own number, down to a piece without error."""
    low, high, ranges = 0, pieces, []
    while high - low > 1:
        ranges.append((low, high))
        middle = (low + high + 1) // 2
        low, high = (low, middle) if at < middle else (middle, high)
    return ranges[::-1]


def stands_alone(item: str, text: str, begin: int) -> bool:
    """Whether a short item found at ``begin`` is more than a part of words or a chance hit."""
    end = begin + len(item)
    if item.count(" ") + 1 < LEAST_WORDS:
        return item == text
    return not (text[begin - 1 : begin].isalnum() or text[end : end + 1].isalnum())


class LeakFinder:
    """All pieces of a block of ``(item_id, text)`` in one search automaton."""

    def __init__(self, items: list[tuple]):
        self.items = []
        pieces: dict[str, list[tuple]] = {}
        for item_id, text in items:
            text = level(text)
            if not text:
                continue
            budget = int(len(text) * ERROR_SHARE) if len(text) >= LEAST_CHARS else 0
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for at in range(budget + 1):
                parts = [(cuts[low], cuts[high], high - low - 1) for low, high in widening_parts(budget + 1, at)]
                piece = text[cuts[at] : cuts[at + 1]]
                pieces.setdefault(piece, []).append((len(self.items), cuts[at], parts or [(0, len(text), 0)]))
            self.items.append((item_id, text))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple]:
        """``(item_id, distance, item_chars, matched)`` of each leaked item.

        Around a piece found, ever larger parts of the item are compared, each with its own
        share of the budget; a chance hit mostly ends at the first."""
        text = level(text)
        if not self.items or not text:
            return
        best: dict[int, tuple] = {}
        exact: dict[int, int] = {}
        for last, (size, places) in self.search.iter(text):
            for number, offset, parts in places:
                begin = last + 1 - size - offset
                if exact.get(number) == begin:  # another piece of a copy already found
                    continue
                _, item = self.items[number]
                if len(item) < LEAST_CHARS and not stands_alone(item, text, begin):
                    continue
                for low, high, budget in parts:
                    start = max(0, begin + low - budget)
                    fit = best_fit(item[low:high], text[start : begin + high + budget], budget)
                    if fit is None:
                        break
                else:
                    if fit[0] == 0:
                        exact[number] = begin
                    if number not in best or fit[0] < best[number][0]:
                        best[number] = (fit[0], start + fit[1])
        for number, (distance, end) in best.items():
            item_id, item = self.items[number]
            yield item_id, distance, len(item), text[max(0, end - len(item)) : end]


def find_leaks(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, item_id, distance, item_chars, matched)`` for every leaked item.

    ``matched`` is the levelled passage that ends where the item fits best."""
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item")).where("item IS NOT NULL")
    chars = items.agg(F.sum(F.length("item"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    doc_type = documents.select(doc_id).schema[0].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = MATCHES.format(id=doc_type, item=item_type).replace("row_id", "doc_id")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scan(block: list[tuple]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(shared.value)
            for batch in batches:
                ids, bodies = batch.columns[0].to_pylist(), batch.columns[1]
                found = [(i, *leak) for i, body in zip(ids, bodies) for leak in finder.find(body.as_py())]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], batch.schema[0].type), pa.array(columns[1]) if found else pa.array([], pa.int64()),
                        pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.string()),
                    ],
                    ["doc_id", "item_id", "distance", "item_chars", "matched"],
                )

        return texts.mapInArrow(leaks, schema)

    result = None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == number)
        found = scan([tuple(row) for row in part.collect()])
        result = found if result is None else result.unionByName(found)
    return result

"""Benchmark items that leaked into documents, edited or not.

An item has leaked when a passage of a document is within 10 per cent of the item's length
in edits (insertions, deletions and changes of bytes, after lower-casing A-Z and reducing
white space to single spaces).  Every such passage is found, wherever its edits lie:

1. An item that may have k edits is cut into more than k pieces.  Edits cannot reach all of
   them, so a leak holds at least one piece unchanged.  Pieces have 8 bytes or more, those
   of items under 64 bytes 4 or more; no word boundary is needed.
2. The same count holds for any grouping: some group of n pieces has fewer than n edits, and
   so has some pair within it.  A place with an unchanged piece is dropped unless the pair
   around it has at most one edit and its group of four or six at most three or five.
3. The exact edit distance between the item and the surroundings decides.

Items of fewer than five words and fewer than 24 bytes are too short to tell a leak from
chance.  ``find_leaks`` leaves them out and no document is dropped for them;
``find_short_items`` reports where their words stand unchanged.  The bytes count for writing
without spaces: 24 are eight Chinese, Japanese or Thai characters.  Null items match nothing.  Null and empty documents hold no item.  The items
are taken in blocks, each broadcast to one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.blocks import text_blocks, utf8
from mise.llm.rows import without

EDITS = 10  # per cent of the item's length
LEAST_WORDS, LEAST_BYTES = 5, 24  # either is enough
ITEM_BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
STRETCH = 1 << 16  # places looked up at once
MARGIN = 128  # zeros around a block of texts, more than any group of pieces reaches
FOUND = "doc_id long, item_id long, edits int, item_length int"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def edit_distance(item: bytes, passage: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``passage`` (bit-parallel)."""
    last, every = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    up, down, now = every, 0, len(item)
    best = now
    for letter in passage:
        same = places.get(letter, 0)
        zero = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(zero | up) & every, up & zero
        now += bool(more & last) - bool(less & last)
        best = min(best, now)
        more, less = more << 1, less << 1
        up, down = (less | ~(zero | more)) & every, more & zero & every
    return best


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces, between two margins, and their offsets."""
    letters = _PLAIN[data]
    space = letters == 32
    after_space = np.concatenate([[True], space])
    after_space[offsets] = True
    keep = ~(space & after_space[:-1])
    margin = np.zeros(MARGIN, np.uint8)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.concatenate([margin, letters[keep], margin]), kept[offsets] + MARGIN


def _grams(flat: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer (a view)."""
    return np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))


def _mask(width: np.ndarray | int) -> np.ndarray:
    """Selects the first ``width`` (1 to 8) bytes of a gram."""
    return np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.asarray(width, np.uint64) * np.uint64(8))


def _cuts(length: int) -> list[int]:
    """Bounds of an item's pieces: an even number of them, more than its edits."""
    pieces = (length * EDITS // 100 + 2) // 2 * 2
    return [length * k // pieces for k in range(pieces + 1)]


class ItemIndex:
    """A block of items with their pieces, pairs of pieces and groups of pairs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.texts = [], []
        pieces, groups = [], []
        begin = MARGIN
        for item_id, text in items:
            words = text.encode().lower().split()
            item = b" ".join(words)
            if len(words) < LEAST_WORDS and len(item) < LEAST_BYTES:
                continue
            cuts = _cuts(len(item))
            pairs = len(cuts) // 2
            width = min(8, len(item) // (2 * pairs))
            parts = max(1, pairs // 2)
            bounds = [2 * (pairs * k // parts) for k in range(parts + 1)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                for k in range(a, b):
                    other = k ^ 1
                    pieces.append((len(self.ids), len(groups), width, begin, cuts[k], cuts[other], cuts[other + 1]))
                groups.append((begin + cuts[a], cuts[a], cuts[b] - cuts[a], b - a - 1))
            self.ids.append(item_id)
            self.texts.append(item)
            begin += len(item)
        if self.ids:
            self._build(np.array(pieces), np.array(groups))

    def _build(self, pieces: np.ndarray, groups: np.ndarray) -> None:
        self.lengths = np.array([len(t) for t in self.texts])
        flat = np.frombuffer(bytes(MARGIN) + b"".join(self.texts) + bytes(MARGIN), np.uint8)
        at, self.group_places, self.group_sizes, self.group_edits = groups.T
        # One bit for each place of a group, by the last five bits of the letter there.
        self.letters = np.zeros(len(groups) * 32, np.uint64)
        step = np.arange(self.group_sizes.sum()) - np.repeat(np.cumsum(self.group_sizes) - self.group_sizes, self.group_sizes)
        letter = flat[np.repeat(at, self.group_sizes) + step] & 31
        np.bitwise_or.at(self.letters, np.repeat(np.arange(len(groups)) * 32, self.group_sizes) + letter,
                         _ONE << step.astype(np.uint64))

        grams = _grams(flat)
        widths, begin, place, start, end = pieces.T[2:]
        seeds = grams[begin + place] & _mask(widths)
        order = np.lexsort((seeds, widths))
        self.owners, self.groups, widths, begin, self.places, start, end = pieces[order].T
        self.seeds = seeds[order]
        # The pair's other piece in two halves: with one edit, the near half is in its place
        # or the far half is, give or take one.
        half = start + (end - start) // 2
        follows = start > self.places
        near, near_end = np.where(follows, start, half), np.where(follows, half, end)
        far, far_end = np.where(follows, half, start), np.where(follows, end, half)
        self.halves = [(a - self.places, grams[begin + a] & _mask(b - a), _mask(b - a))
                       for a, b in ((near, near_end), (far, far_end))]
        self.widths = []
        for width, a, b in zip(*_runs(widths), strict=True):
            known = np.zeros(1 << FILTER_BITS, bool)
            known[self._slot(self.seeds[a:b])] = True
            self.widths.append((_mask(width), known, a, b))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - FILTER_BITS)

    def _places(self, flat: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of a block of texts that hold a piece, and the piece's number."""
        grams = _grams(flat)
        for mask, known, first, last in self.widths:
            seeds = self.seeds[first:last]
            for begin in range(MARGIN, len(flat) - MARGIN, STRETCH):
                some = grams[begin:min(begin + STRETCH, len(flat) - MARGIN)] & mask
                at = np.flatnonzero(known[self._slot(some)])
                low, high = (np.searchsorted(seeds, some[at], side) for side in ("left", "right"))
                count = high - low
                piece = np.arange(count.sum()) + np.repeat(first + low - np.cumsum(count) + count, count)
                at = np.repeat(at + begin, count)
                alike = self._paired(grams, at, piece)
                yield at[alike], piece[alike]

    def _paired(self, grams: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the other piece of the pair may be there with at most one edit."""
        (near, near_gram, near_mask), (far, far_gram, far_mask) = ([x[piece] for x in half] for half in self.halves)
        alike = (grams[at + near] & near_mask) == near_gram
        for shift in (-1, 0, 1):
            alike |= (grams[at + far + shift] & far_mask) == far_gram
        return alike

    def _grouped(self, flat: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the piece's group may be there with fewer edits than pieces: the edit
        distance of ``edit_distance``, for all places side by side."""
        group = self.groups[piece]
        size, edits = self.group_sizes[group], self.group_edits[group]
        at = at - self.places[piece] + self.group_places[group] - edits
        row, last = group * 32, (size - 1).astype(np.uint64)
        up, down = np.full(len(at), 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(at), np.uint64)
        now, best = size.copy(), size.copy()
        for step in range(int((size + 2 * edits).max(initial=0))):
            same = self.letters[row + (flat[np.minimum(at + step, len(flat) - 1)] & 31)]
            zero = (((same & up) + up) ^ up) | same | down
            more, less = down | ~(zero | up), up & zero
            now += ((more >> last) & _ONE).astype(np.int64) - ((less >> last) & _ONE).astype(np.int64)
            np.minimum(best, now, out=best)
            more, less = more << _ONE, less << _ONE
            up, down = less | ~(zero | more), more & zero
        return best <= edits

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """(text number, item id, edits, item length) of each item that leaked into a text."""
        flat, offsets = plain(*utf8(texts))
        found = list(self._places(flat))
        if not found:
            return []
        at, piece = (np.concatenate(part) for part in zip(*found, strict=True))
        alike = self._grouped(flat, at, piece)
        at, piece = at[alike], piece[alike]
        text, item, start = np.searchsorted(offsets, at, side="right") - 1, self.owners[piece], at - self.places[piece]
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        # Overlapping passages are searched as one.
        fresh = np.ones(len(start), bool)
        fresh[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.lengths[item[1:]])
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        best: dict[tuple[int, int], int] = {}
        for number, owner, a, b in zip(*(x.tolist() for x in (text[first], item[first], start[first], start[last])),
                                       strict=True):
            size = int(self.lengths[owner])
            limit = size * EDITS // 100
            passage = flat[max(offsets[number], a - limit):min(offsets[number + 1], b + size + limit)].tobytes()
            edits = edit_distance(self.texts[owner], passage)
            if edits <= limit:
                best[number, owner] = min(edits, best.get((number, owner), edits))
        return [(number, self.ids[owner], edits, int(self.lengths[owner])) for (number, owner), edits in best.items()]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, start and end of each run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], starts, np.append(starts, len(values))[1:]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, edits and item_length for each item found in each document."""
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in _item_blocks(items):
        index = ItemIndex(block)
        if not index.ids:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_blocks(batches):
                hits = shared.value.find(texts)
                number, item, edits, length = (np.array(c, np.int64) for c in zip(*hits, strict=True)) if hits else [
                    np.empty(0, np.int64)] * 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(number)), pa.array(item), pa.array(edits.astype(np.int32)),
                     pa.array(length.astype(np.int32))], names=["doc_id", "item_id", "edits", "item_length"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, FOUND))
    return found


def _words() -> Column:
    """The runs of letters and digits of ``text``, in lower case."""
    return F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def _runs_of_words(n: int) -> Column:
    """Every ``n`` neighbouring words of the array ``words``, joined by a space."""
    starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.array_join(F.slice("words", start, n), " "))


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, edits (0) and item_length for each item too short for ``find_leaks``
    whose words stand in a document, one after the other and whole."""
    plain = F.btrim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    short = (items.where((F.octet_length(plain) < LEAST_BYTES) & (F.size(F.split(plain, " ")) < LEAST_WORDS))
             .select("item_id", F.octet_length(plain).alias("item_length"), _words().alias("words"))
             .where(F.size("words") > 0)
             .select("item_id", "item_length", F.size("words").alias("n"), F.array_join("words", " ").alias("run")))
    counts = [row.n for row in short.select("n").distinct().collect()]  # at most 12: an item has under 24 bytes
    if not counts:
        return docs.sparkSession.createDataFrame([], FOUND)
    runs = docs.select("doc_id", _words().alias("words")).select(
        "doc_id", F.explode(F.array_distinct(F.flatten(F.array(*map(_runs_of_words, counts))))).alias("run"))
    return runs.join(short, "run").select("doc_id", "item_id", F.lit(0).alias("edits"), "item_length")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return without(docs, lambda rows: find_leaks(rows, items).select("doc_id"))


def leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table; ``short`` marks those
    that may stand there by chance."""
    docs, items = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    return (find_leaks(docs, items).withColumn("short", F.lit(False))
            .unionByName(find_short_items(docs, items).withColumn("short", F.lit(True))))

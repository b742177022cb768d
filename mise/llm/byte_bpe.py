"""Byte-level byte-pair encoding of texts, and its decoding.

A text is first cut into pieces (contractions, words, numbers, symbols, white space), then
each piece is merged into tokens by rank.  The cuts follow the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no regular expression runs.  Each code point is looked up in a class array and becomes
one of a few symbols; a symbol is a function from the state before it to the state after
it.  Composing functions is associative, so a block of texts is cut into equal stretches,
all stretches compose their functions side by side, and a short pass over the stretches
gives each one its first state.  A piece starts wherever state and symbol say so.

Null and empty texts have no tokens and decode to nothing.  Ids are those of a rank file
in tiktoken's format, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mise.llm.blocks import text_blocks, utf8

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pieces of similar size, in bytes, are merged side by side; longer ones one at a time.
WIDTHS = [0, 8, 12, 16, 32, 64]
NO_RANK = np.iinfo(np.int32).max

# Classes of code points.
SYMBOL, LETTER, NUMBER, SPACE, OTHER_SPACE = range(5)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols of the transition functions: the classes that need no look at what follows, a
# quote that begins a contraction of one or two letters, a space that belongs to the next
# piece, white space that more white space (or the end) follows, and a last single one.
S_SYMBOL, S_LETTER, S_NUMBER, S_SHORT, S_LONG, S_LEAD, S_MORE, S_LAST = range(8)
FRESH = 8  # added to the symbol of a text's first code point

# States: the kind of piece that the next code point may continue.
NONE, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, AFTER_LEAD, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """State after, and whether a piece starts, for each symbol and state before."""
    after, starts = np.zeros((16, 8), np.int64), np.ones((16, 8), bool)
    for symbol, kind in ((S_SYMBOL, IN_SYMBOLS), (S_LETTER, IN_LETTERS), (S_NUMBER, IN_NUMBERS)):
        after[symbol] = kind
        starts[symbol, [kind, AFTER_LEAD]] = False
    after[S_LETTER, [ONE_LEFT, TWO_LEFT]] = NONE, ONE_LEFT
    starts[S_LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for symbol, kind in ((S_SHORT, ONE_LEFT), (S_LONG, TWO_LEFT)):
        after[symbol] = kind
        after[symbol, [IN_SYMBOLS, AFTER_LEAD]] = IN_SYMBOLS
        starts[symbol, [IN_SYMBOLS, AFTER_LEAD]] = False
    after[S_LEAD], after[S_MORE], after[S_LAST] = AFTER_LEAD, IN_SPACE, NONE
    starts[S_MORE, IN_SPACE] = False
    after[FRESH:] = after[:FRESH, [NONE]]
    return after, starts


AFTER, STARTS = _transitions()


def _products() -> tuple[np.ndarray, np.ndarray]:
    """All functions that symbols can compose to, numbered from 0 (which changes nothing): the
    number of each one followed by a symbol, at 16 * function + symbol, and its state after each
    state before, at 8 * function + state."""
    functions = {tuple(range(8)): 0}
    followed = []
    for function in (found := list(functions)):
        for symbol in range(16):
            product = tuple(AFTER[symbol, list(function)].tolist())
            if product not in functions:
                functions[product] = len(functions)
                found.append(product)
            followed.append(functions[product])
    return np.array(followed, np.int32), np.array(found, np.uint8).ravel()


FOLLOWED, APPLIED = _products()


@cache
def code_point_classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.full(0x110000, SYMBOL, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = LETTER if kind == "L" else NUMBER
    classes[WHITE_SPACE] = OTHER_SPACE
    classes[0x20] = SPACE
    return classes


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Symbol of each code point; ``first`` marks where texts begin."""
    symbols = code_point_classes()[points]  # symbols, letters and numbers keep their class
    space = symbols >= SPACE
    more = np.ones(len(points), bool)
    more[:-1] = first[1:] | space[1:]
    at = np.flatnonzero(space)
    symbols[at] = np.where(more[at], S_MORE, np.where(symbols[at] == SPACE, S_LEAD, S_LAST))
    quotes = np.flatnonzero(points == ord("'"))
    one, two = np.zeros(len(quotes), np.uint32), np.zeros(len(quotes), np.uint32)
    for ahead, follower in ((1, one), (2, two)):
        inside = np.searchsorted(quotes, len(points) - ahead)
        follower[:inside] = points[quotes[:inside] + ahead]
        for near in range(1, ahead + 1):
            follower[:inside][first[quotes[:inside] + near]] = 0
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = S_LONG
    symbols[first] += FRESH
    return symbols


def piece_starts(points: np.ndarray, first: np.ndarray, stretch: int = 512) -> np.ndarray:
    """Positions at which a piece starts."""
    symbols = _symbols(points, first)
    n = len(symbols)
    table = np.full((-(-n // stretch), stretch), S_SYMBOL, np.uint8)
    table.ravel()[:n] = symbols
    steps = np.ascontiguousarray(table.T)
    whole = np.zeros(len(table), np.int32)
    before = np.empty(steps.shape, np.uint8)  # functions from a stretch's first state; there are few
    for k, column in enumerate(steps):
        before[k] = whole
        whole = FOLLOWED[whole * 16 + column]
    state = np.zeros(len(table), np.int32)
    for k in range(1, len(table)):
        state[k] = APPLIED[whole[k - 1] * 8 + state[k - 1]]
    states = APPLIED[before * np.int32(8) + state]
    return np.flatnonzero(STARTS.ravel()[steps * np.int16(8) + states].T.ravel()[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Tokens of one piece: the neighbours of lowest rank merge first, the leftmost on a
    tie.  A heap keeps pieces of many thousand bytes fast."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(ranks[piece[k:k + 2]], k, k + 1, k + 2) for k in range(n - 1) if piece[k:k + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, a, b, c = heapq.heappop(queue)
        if end[a] != b or b >= n or end[b] != c:
            continue
        end[a], end[b] = c, -1
        if c < n:
            before[c] = a
            if (rank := ranks.get(piece[a:end[c]])) is not None:
                heapq.heappush(queue, (rank, a, c, end[c]))
        if (p := before[a]) >= 0 and (rank := ranks.get(piece[p:c])) is not None:
            heapq.heappush(queue, (rank, p, a, c))
    tokens, k = [], 0
    while k < n:
        tokens.append(ranks[piece[k:end[k]]])
        k = end[k]
    return tuple(tokens)


class Merger:
    """Merges many short pieces side by side, each by the same steps as ``merge``."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        pairs = np.array([*sorted(found), (np.iinfo(np.int64).max, NO_RANK)], np.int64)
        self.pairs, self.merged = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.byte_pairs = self._rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two neighbours joined; NO_RANK if they are no token or one is missing."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], NO_RANK)

    def merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces of ``data``, end to end, and how many each has."""
        # One row per piece, with an empty place at both ends.
        width = int(sizes.max()) + 2
        places = np.arange(width - 1)
        inside = places < sizes[:, None]
        letters = data[np.where(inside, starts[:, None] + places, 0)]
        tokens = np.full((len(sizes), width), -1, np.int32)
        tokens[:, 1:][inside] = self.bytes[letters[inside]]
        rank = np.full((len(sizes), width), NO_RANK, np.int32)
        rank[:, 1:-1] = np.where(inside[:, 1:], self.byte_pairs[letters[:, :-1] * np.int32(256) + letters[:, 1:]], NO_RANK)
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (len(sizes), 1))
        before = after - 2
        flat, ranks, after, before = tokens.ravel(), rank.ravel(), after.ravel(), before.ravel()
        rows = np.arange(len(sizes))
        while len(rows):
            best = rank[rows].argmin(axis=1)
            base = rows * width
            a = base + best
            found = ranks[a]
            some = found < NO_RANK
            rows, base, a, found = rows[some], base[some], a[some], found[some]
            b = base + after[a]
            c, p = base + after[b], base + before[a]
            flat[a], flat[b], ranks[b] = found, -1, NO_RANK
            after[a], before[c] = c - base, a - base
            ranks[a], ranks[p] = self._rank(found, flat[c]), self._rank(flat[p], found)
        return flat[flat >= 0], (tokens >= 0).sum(axis=1)


class Encoder:
    """Encodes blocks of texts; each different piece of a block is merged once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merger = ranks, Merger(ranks)
        self.known, self.known_ids = pa.array(list(ranks), pa.large_binary()), np.array(list(ranks.values()), np.int32)

    def _merge_all(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of different pieces: all of them, and the place of each piece's first and their number."""
        data, offsets = utf8(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        whole = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy()
        first, count = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        tokens, total = [], 0

        def add(rows: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
            nonlocal total
            first[rows], count[rows] = total + np.cumsum(counts) - counts, counts
            tokens.append(found)
            total += len(found)

        rows = np.flatnonzero(whole >= 0)
        add(rows, self.known_ids[whole[rows]], np.ones(len(rows), np.int64))
        for least, most in zip(WIDTHS[:-1], WIDTHS[1:], strict=True):
            rows = np.flatnonzero((whole < 0) & (sizes > least) & (sizes <= most))
            if len(rows):
                add(rows, *self.merger.merge(data, starts[rows], sizes[rows]))
        for row in np.flatnonzero((whole < 0) & (sizes > WIDTHS[-1])):
            found = merge(pieces[int(row)].as_py(), self.ranks)
            add(np.array([row]), np.array(found, np.int32), np.array([len(found)]))
        return np.concatenate(tokens), first, count

    def encode_block(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (with their number last)."""
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        letters = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each code point
        first = np.zeros(len(data), bool)
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = letters[piece_starts(np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32), first[letters])]
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        tokens, place, count = self._merge_all(pieces.dictionary)
        piece = pieces.indices.to_numpy()
        counts = count[piece]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = tokens[np.repeat(place[piece] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        ids, bounds = self.encode_block(pa.array(texts, pa.large_string()))
        return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _spelled(ids: np.ndarray, words: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
    """The words of all ids end to end, and the offset at which each one starts (with the total
    length last)."""
    data, offsets = utf8(words.take(pa.array(ids)))
    return memoryview(data), offsets


def _by_rank(ranks: dict[bytes, int]) -> pa.LargeBinaryArray:
    """The token of each rank."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], check: bool = False) -> DataFrame:
    """doc_id, ids and ends for every row: its token ids, and the byte at which each token
    ends, so that any range of tokens can be decoded or traced to its place.  With ``check`` the
    ids are decoded again in the same pass, and decoded_sha256 is the digest of the result."""
    shared = docs.sparkSession.sparkContext.broadcast((Encoder(ranks), _by_rank(ranks)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = shared.value
        for rows, texts in text_blocks(batches):
            ids, bounds = encoder.encode_block(texts)
            decoded, offsets = _spelled(ids, tokens)
            cuts = offsets[bounds]
            digests = [pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                                pa.string())] if check else []
            ends = offsets[1:] - np.repeat(cuts[:-1], np.diff(bounds))
            places = pa.array(bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(places, pa.array(ids)),
                 pa.ListArray.from_arrays(places, pa.array(ends.astype(np.int32))), *digests],
                names=["doc_id", "ids", "ends", "decoded_sha256"][:3 + check])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, ends array<int>" + ", decoded_sha256 string" * check)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by spaces), decoded (bytes)
    for every row of ``encode``'s result.  Each text is checked against its offsets."""
    shared = encoded.sparkSession.sparkContext.broadcast(_by_rank(ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        names = pa.array([b"%d " % rank for rank in range(len(tokens))], pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                ids, counts = rows.column("ids").flatten(), rows.column("ids").value_lengths().to_numpy()
                bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                decoded, offsets = _spelled(ids, tokens)
                listed, commas = _spelled(ids, names)
                cuts, marks = offsets[bounds], commas[bounds]
                some = counts > 0
                ends = rows.column("ends").flatten().to_numpy()
                if (ends[bounds[1:][some] - 1] != np.diff(cuts)[some]).any():
                    raise ValueError("token offsets do not match the decoded text")
                digests = [hashlib.sha256(listed[a:max(a, b - 1)]).hexdigest()
                           for a, b in zip(marks[:-1], marks[1:], strict=True)]
                texts = [bytes(decoded[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                     pa.array(texts, pa.binary())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded binary")


def load_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The rank table in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text of the ``documents`` table and decode it again."""
    ranks = load_ranks()
    decoded = decode(encode(spark.read.parquet(f"{root}/documents.parquet"), ranks), ranks)
    return decoded.selectExpr("doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) as decoded_sha256")

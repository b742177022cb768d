"""Alignment of the tokens that two tokenizers give the same text.

Both tokenizers read the text with a space before it, so their tokens cover the same bytes.
Where a token of each ends at one byte, a group of tokens is complete.  Two tokens are linked
where their byte ranges overlap.

Any byte range of a text is a fragment: the tokens up to its first common end, which an earlier
range may have begun, the complete groups after that, and the tokens left over for a later range.
Joining two fragments completes the group between them, and the order in which neighbours are
joined makes no difference.  Documents over ``CHUNK`` bytes are therefore cut into byte ranges,
tokenised in as many tasks, and joined as a tree.  Shorter ones are joined from the fragments of
their words, which are remembered: neither tokenizer joins text across a space that follows
another character than white space.

How often an id pair is linked in the corpus is counted per block of documents and then added
up.  Every block gets back the counts of its own pairs only, so no task holds those of the
whole corpus.

Texts that are null or empty, or that a tokenizer changes, have no tokens.  Rows are kept apart
even if they share an id or have none.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from hashlib import sha256
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mise.llm.blocks import text_blocks
from mise.sources.store import checkpointed

FILE_A, FILE_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK = 64 << 10
FAN = 16  # fragments joined at once
BLOCK_BYTES = 5 << 20
CACHED_WORDS = 250_000

#: A word begins at a space that follows another character than white space.
_WORD = re.compile(r"(?<=\S)(?= )")


class Tokens(NamedTuple):
    """Ids of both tokenizers and the bytes at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def then(self, other: Tokens, shift: int) -> Tokens:
        return Tokens(np.append(self.a, other.a), np.append(self.a_ends, other.a_ends + shift),
                      np.append(self.b, other.b), np.append(self.b_ends, other.b_ends + shift))

    def between(self, start: int, end: int) -> Tokens:
        """The tokens that end after ``start`` and not after ``end``."""
        (a, c), (b, d) = (np.searchsorted(ends, [start, end], side="right") for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a:c], self.a_ends[a:c], self.b[b:d], self.b_ends[b:d])


NOTHING = Tokens(*[np.empty(0, np.int64)] * 4)


class Aligned(NamedTuple):
    """Groups and links of tokens that begin and end at common ends."""

    text: str            # ids of each group: a1,a2|b1;
    stops: np.ndarray    # where each group ends in ``text``
    ends: np.ndarray     # the byte at which each group ends
    links: np.ndarray    # linked id pairs, a << 32 | b
    link_ends: np.ndarray


@cache
def _labels(separator: str, bits: int) -> np.ndarray:
    """Decimal ids followed by a separator."""
    return np.array([f"{k}{separator}" for k in range(1 << bits)], object)


def _listed(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
    """The ids as text, with ``end`` after the last one of a group and commas elsewhere."""
    bits = int(ids.max(initial=0)).bit_length()
    return np.where(last, _labels(end, bits)[ids], _labels(",", bits)[ids])


def align(tokens: Tokens) -> Aligned:
    """Between two neighbouring ends of either kind lie exactly one token of each tokenizer,
    and no two such stretches share both tokens, so each stretch is one link."""
    a, a_ends, b, b_ends = tokens
    ends = np.union1d(a_ends, b_ends)
    at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    common = ends[(a_ends[at_a] == ends) & (b_ends[at_b] == ends)]
    group_a, group_b = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
    place = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    pieces = np.empty(len(a) + len(b), object)
    pieces[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = _listed(a, last_a, "|")
    pieces[place] = _listed(b, last_b, ";")
    sizes = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    return Aligned("".join(pieces), sizes[place[last_b]], common, a[at_a] << 32 | b[at_b], ends)


class Groups(NamedTuple):
    """Complete groups as text, their number, their tokens' numbers and their links."""

    text: str
    n: int
    n_a: int
    n_b: int
    links: np.ndarray


def complete(tokens: Tokens) -> Groups:
    found = align(tokens)
    return Groups(found.text, len(found.ends), len(tokens.a), len(tokens.b), found.links)


class Fragment(NamedTuple):
    """What a byte range knows about the alignment of its text."""

    length: int
    head: Tokens          # up to the first common end, or all tokens when there is none
    groups: list[Groups]
    tail: Tokens          # after the last common end
    cut: bool             # whether there is a common end

    def join(self, other: Fragment) -> Fragment:
        """The fragment of both ranges, of which ``other`` is the later one."""
        length, late = self.length + other.length, NOTHING.then(other.tail, self.length)
        if not self.cut:
            return Fragment(length, self.head.then(other.head, self.length), other.groups, late, other.cut)
        between = self.tail.then(other.head, self.length)
        if not other.cut:
            return Fragment(length, self.head, self.groups, between, True)
        return Fragment(length, self.head, [*self.groups, complete(between), *other.groups], late, True)

    def whole(self) -> Groups:
        """All groups of a fragment that is a whole text."""
        groups = [complete(self.head), *self.groups] if self.cut else self.groups
        text, n, n_a, n_b, links = zip(*groups, strict=True)
        return Groups("".join(text), sum(n), sum(n_a), sum(n_b), np.concatenate(links))


def fragment(tokens: Tokens, length: int) -> Fragment:
    """The fragment of a range of ``length`` bytes from the tokens that end in it."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends)
    if not len(common):
        return Fragment(length, tokens, [], NOTHING, False)
    first, last = int(common[0]), int(common[-1])
    middle = [complete(tokens.between(first, last))] if last > first else []
    return Fragment(length, tokens.between(0, first), middle, tokens.between(last, length), True)


def words(text: str) -> list[str]:
    """The text with a space before it, cut into words; nothing for an empty text."""
    if not text:
        return []
    if text[0] == " " or "  " in text or not text.isprintable():  # white space may stand before a space
        return _WORD.split(f" {text}")
    return [f" {w}" for w in text.split(" ")]


class Vocabularies:
    """Both tokenizers, with the groups of recent words."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_sizes = np.zeros(self.a.get_vocab_size(), np.int64)
        for piece, number in self.a.get_vocab().items():
            self.a_sizes[number] = len(piece)  # one character stands for each byte
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("\u2581", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.space = [self.b.piece_to_id("\u2581")]
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.links: list[np.ndarray] = []
        self.counts = np.zeros((0, 3), np.int64)  # groups, tokens of each kind; 0 for changed words

    def tokens(self, some: list[str]) -> tuple[np.ndarray, Tokens, np.ndarray]:
        """Which words both tokenizers spell unchanged, the tokens of those, laid end to end,
        and how many of each kind every such word has."""
        a = [e.ids for e in self.a.encode_batch_fast(some, add_special_tokens=False)]
        # The second tokenizer puts the first space there itself, but not before nothing.
        b = [ids or self.space for ids in self.b.encode([w[1:] for w in some], num_threads=1)]
        same = np.ones(len(some), bool)
        spell = self.b_bytes.__getitem__
        if b"".join(map(spell, chain.from_iterable(b))) != "".join(some).encode():
            same = np.array([b"".join(map(spell, ids)) == w.encode() for w, ids in zip(some, b, strict=True)])
            a, b = list(compress(a, same)), list(compress(b, same))
        counts = np.array([list(map(len, a)), list(map(len, b))], np.int64).T
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        return same, Tokens(flat_a, np.cumsum(self.a_sizes[flat_a]), flat_b, np.cumsum(self.b_sizes[flat_b])), counts

    def _learn(self, some: list[str]) -> None:
        same, tokens, counts = self.tokens(some)
        found = align(tokens)
        word_ends = tokens.a_ends[np.cumsum(counts[:, 0]) - 1]
        groups = np.searchsorted(found.ends, word_ends, side="right")
        links = np.searchsorted(found.link_ends, word_ends, side="right")
        stops = found.stops[groups - 1].tolist()
        texts = iter([found.text[a:b] for a, b in zip([0, *stops], stops, strict=False)])
        keys = iter(np.split(found.links, links[:-1]) if len(links) else [])
        rows = np.zeros((len(some), 3), np.int64)
        rows[same] = np.column_stack([np.diff(groups, prepend=0), counts])
        self.known.update(zip(some, range(len(self.texts), len(self.texts) + len(some)), strict=True))
        for whole in same.tolist():
            self.texts.append(next(texts) if whole else "")
            self.links.append(next(keys) if whole else found.links[:0])
        self.counts = np.concatenate([self.counts, rows])

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The numbers under which each text's words are remembered."""
        new = list(dict.fromkeys(w for some in texts for w in some if w not in self.known))
        if self.known and len(self.known) + len(new) > CACHED_WORDS:
            self._clear()
            new = list(dict.fromkeys(chain.from_iterable(texts)))
        for start in range(0, len(new), 10_000):
            self._learn(new[start:start + 10_000])
        return [np.fromiter(map(self.known.__getitem__, some), np.int64, len(some)) for some in texts]


_DOCUMENTS = ("doc_ids array<long>, counts binary, groups array<string>, units binary, unit_links binary, "
              "links binary, pairs array<long>, times array<long>")


def _squeezed(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed."""
    data = values.astype("<u4").tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True),
                         "<u4").astype(np.int64)


def _block(doc_ids: pa.Array, counts: np.ndarray, groups: list[str], units: list[np.ndarray],
           links: list[np.ndarray]) -> pa.RecordBatch:
    """Documents of a block, how often each id pair is linked in them, and where.

    ``units`` are the places in ``links`` that make up each document.
    """
    used, places = np.unique(np.concatenate(units), return_inverse=True)
    some = [links[k] for k in used.tolist()]
    sizes = np.array([len(x) for x in some], np.int64)
    pairs, at = np.unique(np.concatenate(some) if some else np.empty(0, np.int64), return_inverse=True)
    times = np.bincount(at, np.repeat(np.bincount(places, minlength=len(used)), sizes), len(pairs)).astype(np.int64)
    counts = np.column_stack([counts, [len(u) for u in units]])
    return pa.RecordBatch.from_arrays(
        [pa.array([x], kind) for x, kind in (
            (doc_ids.to_pylist(), pa.list_(pa.int64())), (counts.astype("<i8").tobytes(), pa.binary()),
            (groups, pa.list_(pa.string())), (_squeezed(places), pa.binary()), (_squeezed(sizes), pa.binary()),
            (_squeezed(at), pa.binary()), (pairs, pa.list_(pa.int64())), (times, pa.list_(pa.int64())))],
        names=["doc_ids", "counts", "groups", "units", "unit_links", "links", "pairs", "times"])


def _aligned_blocks(shared, render):
    """Documents that are one fragment each, joined from those of their words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabularies(*shared.value)
        for rows, texts in text_blocks(batches, max_bytes=BLOCK_BYTES):
            units = known.numbers([words(t) for t in texts.to_pylist()])
            units = [u if known.counts[u, 0].all() else u[:0] for u in units]
            counts = np.array([known.counts[u].sum(axis=0) for u in units])
            groups = [render("".join(map(known.texts.__getitem__, u.tolist()))) for u in units]
            yield _block(rows.column("doc_id"), counts, groups, units, known.links)
    return run


def byte_ranges(some: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Cuts a text's words into byte ranges: start and end of each, and the first and last
    word that it touches.  A word longer than a range is not cut."""
    ends = np.cumsum([len(w.encode()) for w in some])
    edges = np.arange(CHUNK, ends[-1], CHUNK)
    at = np.searchsorted(ends, edges)
    sizes = np.diff(ends, prepend=0)
    edges = np.unique(np.concatenate([[0], np.where(sizes[at] > CHUNK, ends[at], edges), ends[-1:]]))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        first, last = int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends, end))
        before = int(ends[first - 1]) if first else 0
        yield start - before, end - before, first, last


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text")), strict=True):
            some = words(text)
            for number, (start, end, first, last) in enumerate(byte_ranges(some)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((key, pa.int64()), (doc_id, pa.int64()), (number, pa.int64()),
                                                   (start, pa.int64()), (end, pa.int64()),
                                                   ("".join(some[first:last + 1]), pa.string()))],
                    names=["key", "doc_id", "number", "start", "end", "text"])


def _fragments(shared):
    """The fragment of each byte range, or nothing where a tokenizer changes the text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabularies(*shared.value)
        for batch in batches:
            found = []
            for start, end, text in zip(*(batch.column(c).to_pylist() for c in ("start", "end", "text")), strict=True):
                same, tokens, _ = known.tokens(words(text[1:]) or [text])
                inside = tokens.between(start, end)
                inside = inside._replace(a_ends=inside.a_ends - start, b_ends=inside.b_ends - start)
                found.append(pickle.dumps(fragment(inside, end - start) if same.all() else None))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ["key", "doc_id", "number"]), pa.array(found, pa.binary())],
                                             names=["key", "doc_id", "number", "fragment"])
    return run


def _joined(rows: pa.Table) -> pa.Table:
    parts = [pickle.loads(f) for f in rows.sort_by("number")["fragment"].to_pylist()]
    whole = reduce(Fragment.join, parts) if all(p is not None for p in parts) else None
    return pa.table({"key": rows["key"][:1], "doc_id": rows["doc_id"][:1],
                     "number": pa.array([rows["number"][0].as_py() // FAN]), "fragment": [pickle.dumps(whole)]})


def _long_blocks(render):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column("fragment")):
                part = pickle.loads(data.as_py())
                found = part.whole() if part else Groups("", 0, 0, 0, np.empty(0, np.int64))
                yield _block(batch.column("doc_id")[row:row + 1], np.array([[found.n, found.n_a, found.n_b]]),
                             [render(found.text)], [np.zeros(int(part is not None), np.int64)], [found.links])
    return run


def _long_documents(docs: DataFrame, shared, render) -> DataFrame:
    """Blocks of one document each, from byte ranges that are aligned apart."""
    schema = "key long, doc_id long, number long, fragment binary"
    ranges = checkpointed(docs.withColumn("key", F.monotonically_increasing_id()).mapInArrow(
        _ranges, "key long, doc_id long, number long, start long, end long, text string"))
    parts = checkpointed(ranges.repartition("key", "number").mapInArrow(_fragments(shared), schema))
    last = ranges.agg(F.max("number")).first()[0] or 0
    while last:
        parts = checkpointed(parts.groupBy("key", F.expr(f"number div {FAN}")).applyInArrow(_joined, schema))
        last //= FAN
    return parts.mapInArrow(_long_blocks(render), _DOCUMENTS)


def _counted(groups: str):
    """Rows of documents from blocks and the corpus-wide counts of their pairs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                counts, units, sizes, links = (batch.column(c)[row].as_py() for c in ("counts", "units", "unit_links", "links"))
                n_groups, n_a, n_b, n_units = np.frombuffer(counts, "<i8").reshape(-1, 4).T
                units, sizes, links = map(_restored, (units, sizes, links))
                total, best = (np.array(batch.column(c)[row].as_py() or [], np.int64) for c in ("total", "best"))

                def sums(values: np.ndarray) -> np.ndarray:
                    """Totals per document of a value for each pair."""
                    whole = np.append(0, np.cumsum(values[links]))
                    ends = np.cumsum(sizes)
                    per_unit = np.append(0, np.cumsum((whole[ends] - whole[ends - sizes])[units]))
                    stops = np.cumsum(n_units)
                    return per_unit[stops] - per_unit[stops - n_units]

                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, *map(pa.array, (
                        n_a, n_b, n_groups, sums(np.ones_like(total)), sums(best), sums(total))),
                     batch.column("groups")[row].values],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups])
    return run


def align_tokens(docs: DataFrame, definition: str, model: bytes, digests: bool = False) -> DataFrame:
    """Per row: doc_id, the numbers of tokens (n_a, n_b), groups and links, how many links are
    the most frequent of their second id in the corpus (n_best), the sum of the links' corpus
    counts (count_sum), and the groups, written ``a1,a2|b1;a3|b2,b3``.  With ``digests`` the last
    column is groups_sha256, the digest of that text, or nothing for a text without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    name = "groups_sha256" if digests else "groups"

    def render(text: str) -> str:
        return sha256(text[:-1].encode()).hexdigest() if digests and text else text[:-1]

    rows, long = docs.select("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0)) >= CHUNK
    blocks = checkpointed(rows.where(~long).mapInArrow(_aligned_blocks(shared, render), _DOCUMENTS)
                          .unionByName(_long_documents(rows.where(long), shared, render))
                          .withColumn("block", F.monotonically_increasing_id()))
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    totals = totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b").select(
        "pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    placed = (pairs.join(totals, "pair").groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("found"))
              .select("block", "found.total", "found.best"))
    return blocks.drop("pairs", "times").join(placed, "block", "left").mapInArrow(
        _counted(name), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                        f"{name} string")


def load_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizer files in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FILE_A), encoding="utf-8") as a, open(os.path.join(folder, FILE_B), "rb") as b:
        return a.read(), b.read()


def alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of every text of the ``documents`` table."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"), *load_vocabularies(), digests=True)

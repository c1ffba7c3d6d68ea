"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers split the bytes of a text. Wherever a token of each ends at the same byte, the text is
cut into groups, so a group holds the fewest tokens of both that cover the same bytes. Two tokens are
linked where their bytes overlap.

Long texts are encoded in chunks by many tasks. What a task knows of its chunk is a fragment: the tokens
before the first common end (they may belong to a group that began earlier), finished groups, and the
tokens after the last common end. Joining neighbouring fragments is associative and only looks at the
open tokens where they meet, so fragments are joined in a tree, whatever chunk each task had.
"""

from __future__ import annotations

import dataclasses
import functools
import pickle
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.storage import ship_package, written
from shardloom.llm.textscan import SLICE_BYTES, text_slices
from shardloom.llm.tokens import ChunkEncoder, PieceEncoder, TextEncoder

# Only tasks with long texts need pandas, which takes some 60 MB of a worker's memory.
if TYPE_CHECKING:
    import pandas as pd

# Texts with more bytes than this are encoded in chunks of this size.
CHUNK_BYTES = 64 << 10

# Fragments that one task joins in each step of the tree.
FAN_IN = 8

# At most this many counted pairs are sent to every task; all others are joined by a shuffle.
BROADCAST_PAIRS = 200_000

# Texts are aligned in slices of about this many bytes, as two tokenizers share a worker's memory.
ALIGNED_BYTES = 2 * SLICE_BYTES

# Chunks whose ids each of the two tokenizers keeps per worker.
CACHED_CHUNKS = 600_000

PAIRS_TYPE = "array<struct<a:int,b:int,links:int>>"
ALIGNED_TYPE = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs {PAIRS_TYPE}"


@dataclasses.dataclass
class Tokens:
    """Token ids of one tokenizer and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate((self.ids, other.ids)), np.concatenate((self.ends, other.ends)))

    def parted(self, byte: int) -> tuple[Tokens, Tokens]:
        """The tokens that end at or before ``byte``, and those after."""
        at = np.searchsorted(self.ends, byte, "right")
        return Tokens(self.ids[:at], self.ends[:at]), Tokens(self.ids[at:], self.ends[at:])


Both = tuple[Tokens, Tokens]


def _joined(x: Both, y: Both) -> Both:
    return x[0] + y[0], x[1] + y[1]


def _parted(both: Both, byte: int) -> tuple[Both, Both]:
    (a, later_a), (b, later_b) = both[0].parted(byte), both[1].parted(byte)
    return (a, b), (later_a, later_b)


def _digit_table(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to count - 1, after one free byte, and how many bytes each takes."""
    texts = np.arange(count).astype(f"S{len(str(count - 1))}")
    digits = texts.view(np.uint8).reshape(count, -1)
    return np.hstack((np.zeros((count, 1), np.uint8), digits)), 1 + (digits > 0).sum(1)


@functools.cache
def _digits() -> tuple[np.ndarray, np.ndarray]:
    return _digit_table(1 << 18)


@dataclasses.dataclass
class Groups:
    """Finished groups of one or more texts; text i has the items from offsets[i] to offsets[i + 1]."""

    counts: np.ndarray  # one row per text: tokens a, tokens b, groups, links
    written: np.ndarray  # the groups as bytes, such as "a1,a2|b1;a3|b2"
    written_offsets: np.ndarray
    pairs: np.ndarray  # distinct linked pairs, a in the upper 32 bits
    links: np.ndarray
    pair_offsets: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        """Both as groups of one text, for groups of one text each."""
        if not other.counts.any():
            return self
        if not self.counts.any():
            return other
        text = np.concatenate((self.written, np.frombuffer(b";", np.uint8), other.written))
        pairs, where = np.unique(np.concatenate((self.pairs, other.pairs)), return_inverse=True)
        links = np.bincount(where, np.concatenate((self.links, other.links)), len(pairs)).astype(np.int64)
        return Groups(self.counts + other.counts, text, np.array([0, len(text)]), pairs, links, np.array([0, len(pairs)]))


def close_groups(a: Tokens, b: Tokens, text_ends: np.ndarray) -> Groups:
    """Groups of consecutive texts. Both tokenizers have a token end at every text's end; texts without
    bytes have no tokens."""
    texts = len(text_ends)
    marks = np.zeros(int(text_ends[-1]) + 1, np.uint8)
    marks[a.ends] = 1
    marks[b.ends] |= 2
    # Between two neighbouring ends lies one token of each tokenizer, so every stretch is one link.
    stretch = np.flatnonzero(marks)
    kind = marks[stretch]
    ends_a, ends_b, common = (kind & 1) > 0, kind > 1, kind == 3
    group = np.cumsum(common) - common
    n_groups = int(common.sum())
    links_before = np.concatenate(([0], np.searchsorted(stretch, text_ends, "right")))

    def per_text(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(flags)))
        return np.diff(before[links_before])

    counts = np.stack([per_text(ends_a), per_text(ends_b), per_text(common), np.diff(links_before)], 1).astype(np.int64)

    # Written order: each group's tokens a, then its tokens b.
    group_a, group_b = group[ends_a], group[ends_b]
    in_group_a, in_group_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    place_a = np.arange(len(a.ids)) + (np.cumsum(in_group_b) - in_group_b)[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(in_group_a)[group_b]
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    ids[place_a], ids[place_b] = a.ids, b.ids
    separators = np.full(len(ids), ord(","), np.uint8)
    starts_a = np.cumsum(in_group_a) - in_group_a
    separators[place_a[starts_a]] = ord(";")
    separators[place_b[np.cumsum(in_group_b) - in_group_b]] = ord("|")
    digits, widths = _digits()
    cells, width = digits[ids], widths[ids]
    cells[:, 0] = separators
    kept = cells > 0
    tokens_before = np.concatenate(([0], np.cumsum(counts[:, 0] + counts[:, 1])))
    firsts = tokens_before[:-1][np.diff(tokens_before) > 0]
    kept[firsts, 0] = False
    width[firsts] -= 1
    written_offsets = np.concatenate(([0], np.cumsum(width)))[tokens_before]

    # Distinct pairs of each text: a sort by text, a and b.
    token_a, token_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    text = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(links_before))
    bits = max(int(b.ids.max()).bit_length(), 1) if len(b.ids) else 1
    bits_a = max(int(a.ids.max()).bit_length(), 1) if len(a.ids) else 1
    keys = (text << np.uint64(bits_a + bits)) | (a.ids[token_a].astype(np.uint64) << np.uint64(bits)) | b.ids[token_b]
    keys.sort()
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(first)
    keys = keys[at]
    id_a = (keys >> np.uint64(bits)) & np.uint64((1 << bits_a) - 1)
    pairs = (id_a << np.uint64(32)) | (keys & np.uint64((1 << bits) - 1))
    pair_offsets = np.searchsorted(keys >> np.uint64(bits_a + bits), np.arange(texts + 1))
    return Groups(counts, cells[kept], written_offsets, pairs, np.diff(np.append(at, len(first))), pair_offsets)


def _close(both: Both) -> Groups:
    """The groups of one run of tokens that starts and ends at common ends."""
    a, b = both
    if not len(a.ids):
        return close_groups(a, b, np.zeros(1, np.int64))
    first = min(a.ends[0], b.ends[0])
    a, b = Tokens(a.ids, a.ends - first), Tokens(b.ids, b.ends - first)
    return close_groups(a, b, a.ends[-1:])


@dataclasses.dataclass
class Fragment:
    """What is known of one chunk: open tokens up to the first common end, finished groups, and open
    tokens after the last common end. Without a common end, all tokens are in ``head``."""

    head: Both
    groups: Groups | None = None
    tail: Both | None = None

    @classmethod
    def of(cls, both: Both) -> Fragment:
        common = np.intersect1d(both[0].ends, both[1].ends, assume_unique=True)
        if not len(common):
            return cls(both)
        head, rest = _parted(both, common[0])
        finished, tail = _parted(rest, common[-1])
        return cls(head, _close(finished), tail)

    def __add__(self, later: Fragment) -> Fragment:
        met = Fragment.of(_joined(self.head if self.tail is None else self.tail, later.head))
        if later.tail is not None:
            # The later fragment's head stops at a common end, so nothing stays open where both meet.
            met = Fragment(met.head, met.groups + later.groups, later.tail)
        if self.tail is None:
            return met
        if met.tail is None:
            return Fragment(self.head, self.groups, met.head)
        return Fragment(self.head, self.groups + _close(met.head) + met.groups, met.tail)

    def whole(self) -> Groups:
        """All groups, once the fragment covers a whole text."""
        return _close(self.head) + self.groups


class _Side:
    """One tokenizer with the bytes of its tokens."""

    def __init__(self, encoder: ChunkEncoder):
        self.encoder = encoder
        tokens = encoder.token_bytes()
        self.widths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.widths) - self.widths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each text's ids start, and whether its tokens spell the text."""
        ids, id_offsets = self.encoder.encode_slice(data, offsets)
        widths = self.widths[ids]
        before = np.concatenate(([0], np.cumsum(widths)))
        spelt = self.bytes[np.repeat(self.starts[ids] - before[:-1], widths) + np.arange(before[-1])]
        ends = before[id_offsets]
        same = [
            np.array_equal(spelt[a:b], data[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:])
        ]
        return ids, id_offsets, np.array(same, bool)

    def next_cut(self, data: np.ndarray, at: int) -> int:
        """The first byte from ``at`` on where the text can be cut for this tokenizer, or its end."""
        for start in range(at, len(data), CHUNK_BYTES):
            # A few bytes on either side, as the rules look at neighbouring characters.
            low, high = max(start - 4, 0), min(start + CHUNK_BYTES + 4, len(data))
            cuts = low + self.encoder.chunk_starts(data[low:high], np.array([0, high - low]))
            cuts = cuts[(cuts >= start) & (cuts < start + CHUNK_BYTES) & (cuts > low)]
            if len(cuts):
                return int(cuts[0])
        return len(data)


@functools.cache
def _sides(bpe_file: str, piece_file: str) -> tuple[_Side, _Side]:
    bpe = TextEncoder(bpe_file, plain_markers=True)
    pieces = PieceEncoder(piece_file)
    bpe.cached_chunks = pieces.cached_chunks = CACHED_CHUNKS
    return _Side(bpe), _Side(pieces)


def align_texts(sides: tuple[_Side, _Side], data: np.ndarray, offsets: np.ndarray) -> Groups:
    """Groups of the texts data[offsets[i]:offsets[i + 1]], each of which starts with an added space."""
    encoded = [side.encode(data, offsets) for side in sides]
    good = (np.diff(offsets) > 1) & encoded[0][2] & encoded[1][2]
    both = []
    for side, (ids, id_offsets, _) in zip(sides, encoded):
        ids = ids[np.repeat(good, np.diff(id_offsets))]
        both.append(Tokens(ids, np.cumsum(side.widths[ids])))
    return close_groups(*both, np.cumsum(np.where(good, np.diff(offsets), 0)))


def _aligned_batch(doc_ids: pa.Array, groups: Groups) -> pa.RecordBatch:
    written_groups = pa.StringArray.from_buffers(
        len(doc_ids), pa.py_buffer(groups.written_offsets.astype(np.int32)), pa.py_buffer(groups.written)
    )
    pairs = pa.StructArray.from_arrays(
        [pa.array(c.astype(np.int32)) for c in (groups.pairs >> np.uint64(32), groups.pairs & np.uint64(0xFFFFFFFF), groups.links)],
        ["a", "b", "links"],
    )
    listed = pa.ListArray.from_arrays(pa.array(groups.pair_offsets.astype(np.int32)), pairs)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"]
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, groups.counts.T.copy()), written_groups, listed], names)


def _cut(sides: tuple[_Side, _Side], data: np.ndarray, chunk_bytes: int) -> Iterator[tuple]:
    """(part, a, a_start, b, b_start): the bytes of each chunk for either tokenizer.

    Each tokenizer has its own places where a text can be cut, so a chunk's two ranges differ a little.
    """
    ranges = range(chunk_bytes, len(data), chunk_bytes)
    cuts_a, cuts_b = ([0, *(side.next_cut(data, at) for at in ranges), len(data)] for side in sides)
    for part, (a, a_end, b, b_end) in enumerate(zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])):
        yield part, data[a:a_end].tobytes(), a, data[b:b_end].tobytes(), b


def _fragment(sides: tuple[_Side, _Side], chunks: tuple[tuple[bytes, int], tuple[bytes, int]]) -> Fragment | None:
    """The fragment of one chunk, or None if its tokens do not spell the text."""
    both = []
    for side, (chunk, start) in zip(sides, chunks):
        data = np.frombuffer(chunk, np.uint8)
        ids, _, same = side.encode(data, np.array([0, len(data)]))
        if not same.all():
            return None
        both.append(Tokens(ids, start + np.cumsum(side.widths[ids])))
    return Fragment.of(tuple(both))


def _align_long(docs: DataFrame, bpe_file: str, piece_file: str, chunk_bytes: int) -> DataFrame:
    """Aligns texts in chunks, which any task may encode, and joins their fragments in a tree."""
    chunk_type = "row bigint, doc_id bigint, part bigint, a binary, a_start bigint, b binary, b_start bigint"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        for batch in batches:
            for row, doc_id, text in batch.itertuples(index=False):
                chunks = _cut(_sides(bpe_file, piece_file), np.frombuffer(text.encode(), np.uint8), chunk_bytes)
                yield pd.DataFrame([(row, doc_id, *chunk) for chunk in chunks], columns=[f.split()[0] for f in chunk_type.split(", ")])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = _sides(bpe_file, piece_file)
        for batch in batches:
            found = [_fragment(sides, ((r.a, r.a_start), (r.b, r.b_start))) for r in batch.itertuples()]
            yield batch[["row", "doc_id", "part"]].assign(fragment=list(map(pickle.dumps, found)))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        fragments = [pickle.loads(f) for f in group.sort_values("part")["fragment"]]
        joined = None if None in fragments else functools.reduce(Fragment.__add__, fragments)
        return group.head(1).assign(part=group["part"] // FAN_IN, fragment=pickle.dumps(joined))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column(1).to_pylist()):
                fragment = pickle.loads(data)
                nothing = Tokens(np.zeros(0, np.uint32), np.zeros(0, np.int64))
                yield _aligned_batch(batch.column(0).slice(i, 1), fragment.whole() if fragment else _close((nothing, nothing)))

    # Stored once, so that row numbers stay as they are when a later task is repeated.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = written(rows.mapInPandas(cut, chunk_type), "alignment-chunks")
    fragment_type = "row bigint, doc_id bigint, part bigint, fragment binary"
    fragments = chunks.repartition("row", "part").mapInPandas(encode, fragment_type)
    parts = (chunks.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(join, fragment_type)
        parts = -(-parts // FAN_IN)
    return fragments.select("doc_id", "fragment").mapInArrow(finish, ALIGNED_TYPE)


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Aligns the tokens of a byte-level BPE (a) with those of a sentence piece model (b).

    Both encode every text of ``docs`` (``doc_id``, ``text``) with a space before it; marker strings are
    ordinary text. Returns per text ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``,
    ``groups`` (token ids such as ``a1,a2|b1;a3|b2,b3``) and ``pairs``: each distinct pair of linked ids with
    the number of its links.

    Null and empty texts, and texts whose tokens do not spell them (sentence pieces cannot tell U+2581
    from a space), have no tokens. Repeated rows and ids, also null ones, each give a row of their own.
    Further columns are ignored. Texts of more than ``chunk_bytes`` are encoded in chunks of about that
    size; a text that has no safe place to be cut is encoded by one task.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(bpe_file, piece_file)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), ALIGNED_BYTES):
                yield _aligned_batch(batch.column(0).slice(row, len(offsets) - 1), align_texts(sides, data, offsets))

    is_long = F.octet_length("text") > chunk_bytes
    short = texts.where(~is_long).mapInArrow(align, ALIGNED_TYPE)
    return short.unionByName(_align_long(texts.where(is_long), bpe_file, piece_file, chunk_bytes))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``texts``, ``is_best``): how many texts link each pair of ids, and whether no other
    b is linked with this a in more texts."""
    linked = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("texts"))
    linked = written(linked, "alignment-pairs")
    best = linked.groupBy("a").agg(F.max("texts").alias("most"))
    return linked.join(best, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("is_best"))


def _least_common(linked: DataFrame, pairs: int) -> int:
    """The smallest power of two such that at most ``pairs`` pairs are linked in that many texts or more."""
    sizes = linked.groupBy(F.floor(F.log2("texts")).alias("power")).agg(F.count(F.lit(1)).alias("n"))
    total, least = 0, 64
    for power, n in sorted(map(tuple, sizes.collect()), reverse=True):
        total += n
        if total > pairs:
            break
        least = power
    return 1 << int(least) if least < 63 else (1 << 63) - 1


def count_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Adds to each aligned text ``n_best``, its links whose pair is the most frequent one of its a, and
    ``count_sum``, the sum over its links of the texts that hold the same pair.

    ``aligned`` should be stored, as it is read several times. The most frequent pairs, at most
    ``broadcast_pairs``, are looked up in place; only the others are shuffled, and none of those is in
    many texts.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    linked = written(link_counts(rows), "alignment-counts")
    least = _least_common(linked, broadcast_pairs)
    links = rows.select("_row", F.explode("pairs").alias("p")).select("_row", "p.a", "p.b", "p.links")
    common = F.broadcast(linked.where(F.col("texts") >= least))
    found = links.join(common, ["a", "b"]).unionByName(
        links.join(common.select("a", "b"), ["a", "b"], "left_anti").join(linked.where(F.col("texts") < least), ["a", "b"])
    )
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("texts")).alias("count_sum")
    )
    joined = rows.join(sums, "_row", "left").drop("_row", "pairs")
    return joined.fillna(0, ["n_best", "count_sum"])

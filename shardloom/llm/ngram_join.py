"""Groups of near-duplicate texts: an exact Jaccard join over word 5-grams.

Two texts link when their sets of 5-word shingles have a Jaccard similarity of at least 0.75. The
join is size-aware. Small sets list all subsets of a fixed size that any partner must share, so two
small sets that meet are all but certain to link. Large sets look up the inverted lists of a few of
their shingles, the rarest first: if more than a quarter of a set's shingles occur nowhere else, it
meets nobody. The size where one way gives way to the other follows from their estimated costs.

Lists can be long, so their members are not paired with each other. Each member is first compared
with its list's most typical one. Only pairs that this leaves in different groups are compared after
that, which loses no link: it skips just those pairs that are known to be in one group already.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.components import connected_components
from shardloom.llm.storage import ship_package, written
from shardloom.llm.textscan import lower_ascii, mix, segment_hashes, text_slices, word_bounds
from shardloom.operators.joins import hot_keys, salted_join

SHINGLE_WORDS = 5

# Shingles in at least this many texts are put behind the rarer ones. With very many of them the
# limit rises, so that what every task holds stays within MAX_COMMON entries of 8 bytes.
COMMON_TEXTS = 4
MAX_COMMON = 4_000_000

# Largest set that may list subsets; beyond it their number explodes whatever the data.
MAX_SMALL = 9

# Shingles that a task holds at once when it counts or matches them.
TASK_SHINGLES = 1_000_000

# Shingles that a task gathers before it sends them. Sorting them takes many times their own size.
SENT_SHINGLES = 250_000

# Ids up to this many are sent to every task to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_PLACE_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SUBSET_MARK = np.uint64(0xA5A5A5A55A5A5A5A)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, hashes, offsets): text i's distinct shingles, in ascending order."""
    for row, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends = word_bounds(data, offsets)
        words = segment_hashes(data, starts, ends)
        owner = np.searchsorted(offsets, starts, "right") - 1
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        first = np.cumsum(counts) - counts
        # Texts with fewer words than a shingle have one, made of all their words.
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        size = max(len(words) - SHINGLE_WORDS + 1, 0)
        sums = np.zeros(size, np.uint64)
        for place in range(SHINGLE_WORDS if size else 0):
            sums += words[place : place + size] * _PLACE_FACTORS[place]
        whole = owner[:size] == owner[SHINGLE_WORDS - 1 :] if size else np.zeros(0, bool)
        hashes, texts = [mix(sums[whole])], [owner[:size][whole]]
        for text in short:
            some = words[first[text] : first[text] + counts[text]]
            hashes.append(mix(np.array([(some * _PLACE_FACTORS[: len(some)]).sum() + np.uint64(len(some))])))
            texts.append(np.array([text]))
        hashes, texts = np.concatenate(hashes), np.concatenate(texts)
        order = np.lexsort((hashes, texts))
        hashes, texts = hashes[order], texts[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        sizes = np.bincount(texts[new], minlength=len(counts))
        yield row, hashes[new], np.concatenate(([0], np.cumsum(sizes)))


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets; 0 for empty ones."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ _SUBSET_MARK), dtype=np.uint64)))
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes) | np.uint64(1), np.uint64(0))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, offsets in shingle_sets(batch.column(1)):
            ids = batch.column(0).slice(row, len(offsets) - 1)
            keys = _set_keys(hashes, offsets).view(np.int64)
            marks = batch.column(2).slice(row, len(keys))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(offsets)), pa.array(keys), marks], names=["doc_id", "n", "key", "mark"])


def _distinct_sets(column: pa.Array, seen: set[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, set of each hash, keys) of the non-empty sets that this task has not given yet."""
    for _, hashes, offsets in shingle_sets(column):
        keys = _set_keys(hashes, offsets)
        fresh = np.zeros(len(keys), bool)
        fresh[np.unique(keys, return_index=True)[1]] = True
        fresh &= keys != 0
        fresh &= np.array([k not in seen for k in keys.tolist()], bool)
        seen.update(keys[fresh].tolist())
        sizes = np.diff(offsets)
        kept = np.repeat(fresh, sizes)
        yield hashes[kept], np.repeat(np.arange(int(fresh.sum())), sizes[fresh]), keys[fresh]


def _grouped(parts: Iterator[list[np.ndarray]], size: int) -> Iterator[list[np.ndarray]]:
    """Joins consecutive parts, column by column, into pieces of about ``size`` rows."""
    held: list[list[np.ndarray]] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= size:
            yield [np.concatenate(c) for c in zip(*held)]
            held, rows = [], 0
    if rows:
        yield [np.concatenate(c) for c in zip(*held)]


def _dealt(bucket: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per bucket with that bucket's part of every column, as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    parts = [pa.array([c[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *parts], names=["bucket", *names])


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def common_shingles(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper hash halves of common shingles, ascending, and how many sets have each.

    Every shingle of every text is counted. Tasks add up their own counts first and send them as
    packed numbers, so even a shingle in all texts costs one entry per batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts = ((hashes >> np.uint64(32)).astype(np.uint32) for batch in batches for hashes, _, _ in _distinct_sets(batch.column(0), seen))
        for held in _grouped(([part] for part in parts), 2 * SENT_SHINGLES):
            halves, counts = np.unique(held[0], return_counts=True)
            bucket = (halves.astype(np.uint64) * np.uint64(buckets)) >> np.uint64(32)
            yield _dealt(bucket, [halves, np.minimum(counts, 65535).astype(np.uint16)], ["half", "count"])

    def add(table: pa.Table) -> pa.Table:
        halves, counts = _joined(table, "half", np.uint32), _joined(table, "count", np.uint16)
        order = np.argsort(halves, kind="stable")
        halves, starts = np.unique(halves[order], return_index=True)
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        common = totals >= COMMON_TEXTS
        return pa.table({"half": halves[common].astype(np.int64), "count": totals[common]})

    counted = texts.select("text").mapInArrow(count, "bucket int, half binary, count binary")
    common = written(counted.groupBy("bucket").applyInArrow(add, "half bigint, count bigint"), "common-shingles")
    sizes = common.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count(F.lit(1)).alias("n")).collect()
    limit, left = 0, MAX_COMMON
    for power, n in sorted(sizes, reverse=True):
        left -= n
        if left < 0:
            limit = 1 << (power + 1)
            break
    found = common.where(F.col("count") >= limit).toArrow()
    half, count = (found.column(n).to_numpy() for n in ("half", "count"))
    order = np.argsort(half)
    return half[order].astype(np.uint32), count[order]


def subset_sizes(n: int) -> list[int]:
    """The overlaps that a set of ``n`` must reach with a partner of its own size or smaller.

    With sizes a <= b, a similarity of 3/4 takes an overlap of 3/7 (a + b), at least 6/7 a.
    """
    return sorted({-(-6 * a // 7) for a in range(-(-3 * n // 4), n + 1)})


def small_limit(sizes: dict[int, int], list_length: float) -> int:
    """The largest set size up to which listing subsets costs less than looking up inverted lists."""
    limit = 0
    for n in range(1, MAX_SMALL + 1):
        subsets = sum(len(list(itertools.combinations(range(n), c))) for c in subset_sizes(n))
        if sizes.get(n, 0) and subsets > (n - -(-3 * n // 4) + 1) * (1 + list_length):
            break
        limit = n
    return limit


def _signatures(hashes, owner, keys, common, counts, small: int):
    """(signature, key, size, place, common) rows by which one batch of sets meets its partners."""
    sizes = np.bincount(owner, minlength=len(keys))
    half = (hashes >> np.uint64(32)).astype(np.uint32)
    at = np.minimum(np.searchsorted(common, half), max(len(common) - 1, 0))
    weight = np.where(common[at] == half, counts[at], 0) if len(common) else np.zeros(len(half), np.int64)
    order = np.lexsort((hashes, weight, owner))
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    n = sizes[owner]
    # A set and any partner share one of the first n - 3/4 n + 1 shingles in the common order.
    looked_up = (place < n - -(-3 * n // 4) + 1) & (4 * n // 3 > small)
    rows = [(hashes[order][looked_up], keys[owner[looked_up]], n[looked_up], place[looked_up], weight[order][looked_up] > 0)]
    for size in range(1, small + 1):
        some = np.flatnonzero(sizes == size)
        if len(some):
            members = hashes[np.isin(owner, some)].reshape(len(some), size)
            for c in subset_sizes(size):
                picks = np.array(list(itertools.combinations(range(size), c)))
                subsets = mix(mix(members ^ _SUBSET_MARK)[:, picks].sum(2, dtype=np.uint64) + np.uint64(c)).reshape(-1)
                key = np.repeat(keys[some], len(picks))
                rows.append((subsets, key, np.full(len(key), size), np.zeros(len(key), np.int64), np.zeros(len(key), bool)))
    return [np.concatenate(c) for c in zip(*rows)]


def _meetings(texts: DataFrame, buckets: int, common, counts, small: int) -> DataFrame:
    """(sig, key, n, place): every signature that different sets share, with the sets that have it."""
    shared = texts.sparkSession.sparkContext.broadcast((common, counts))
    names, kinds = ["sig", "key", "n", "place"], [np.uint64, np.uint64, np.uint32, np.uint32]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets = (part for batch in batches for part in _distinct_sets(batch.column(0), seen) if len(part[2]))
        for sig, key, n, place, known in _grouped((_signatures(*part, *shared.value, small) for part in sets), SENT_SHINGLES):
            # Common signatures need no partner to show that they are shared: they are spread by set.
            bucket = np.where(known, buckets + key % np.uint64(buckets), sig % np.uint64(buckets)).astype(np.int64)
            yield _dealt(bucket, [c.astype(k) for c, k in zip((sig, key, n, place), kinds)], names)

    def match(table: pa.Table) -> pa.Table:
        sig, key, n, place = (_joined(table, name, kind) for name, kind in zip(names, kinds))
        order = np.lexsort((key, sig))
        new = np.ones(len(sig), bool)
        new[1:] = (sig[order][1:] != sig[order][:-1]) | (key[order][1:] != key[order][:-1])
        order = order[new]
        if table.column("bucket")[0].as_py() < buckets:
            same = sig[order][1:] == sig[order][:-1]
            order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        columns = [sig[order].view(np.int64), key[order].view(np.int64), n[order].astype(np.int32), place[order].astype(np.int32)]
        return pa.table(dict(zip(names, columns)))

    dealt = texts.select("text").mapInArrow(deal, "bucket int, sig binary, key binary, n binary, place binary")
    return dealt.groupBy("bucket").applyInArrow(match, "sig bigint, key bigint, n int, place int")


def _possible(a: str, b: str):
    """Whether two members of a list can reach the overlap, given the shingles before their places."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (7 * left >= 3 * (F.col(f"{a}.n") + F.col(f"{b}.n"))) & (F.col(f"{a}.key") != F.col(f"{b}.key"))


def _pairs(met: DataFrame, a: str, b: str) -> DataFrame:
    one, other = F.col(f"{a}.key"), F.col(f"{b}.key")
    return met.where(_possible(a, b)).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _linked(pairs: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Those pairs of set keys whose sets reach the similarity, compared shingle by shingle."""
    pairs = written(pairs, "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    wanted = written(owners.join(wanted, "key").select("key", "doc_id"), "candidate-texts")
    few = wanted.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(wanted) if few else wanted, "doc_id").select("key", "text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, offsets in shingle_sets(batch.column(1)):
                keys = _set_keys(hashes, offsets).view(np.int64)
                # Another text with the same doc_id has another key.
                own = np.flatnonzero(keys == batch.column(0).slice(row, len(keys)).to_numpy())
                sets = [hashes[offsets[i] : offsets[i + 1]].tobytes() for i in own]
                yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(sets, pa.binary())], names=["key", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                overlap = int((both[1:] == both[:-1]).sum())
                linked.append(100 * overlap >= 75 * (len(x) + len(y) - overlap))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sets = written(texts.mapInArrow(collect, "key bigint, items binary"), "candidate-sets")
    full = pairs.join(sets.select(F.col("key").alias("a"), F.col("items").alias("x")), "a")
    full = full.join(sets.select(F.col("key").alias("b"), F.col("items").alias("y")), "b").select("a", "b", "x", "y")
    return written(full.mapInArrow(compare, "a bigint, b bigint"), "links")


def _grouped_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``n``, ``key`` and ``mark`` (the text's hash) for every document, and ``key`` and
    ``group`` for every set that has a document.

    ``group`` is the smallest (``doc_id``, ``key``) reachable over links, so different texts with one
    ``doc_id`` stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    marked = texts.withColumn("mark", F.xxhash64("text"))
    described = written(marked.mapInArrow(_describe, "doc_id bigint, n bigint, key bigint, mark bigint"), "shingle-sets")
    sizes = {r[0]: r[1] for r in described.where(F.col("n") <= MAX_SMALL).groupBy("n").count().collect()}
    total = described.agg(F.sum("n")).first()[0] or 0
    buckets = max(spark.sparkContext.defaultParallelism, -(-total // TASK_SHINGLES))
    common, counts = common_shingles(texts, buckets)
    # The expected length of a random shingle's inverted list, other than itself.
    list_length = float((counts.astype(float) ** 2).sum() / max(total, 1))
    met = written(_meetings(texts, buckets, common, counts, small_limit(sizes, list_length)), "meetings")
    owners = described.where("key <> 0 AND doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    # First every member against the one with the fewest rare shingles, which is the most typical.
    typical = met.groupBy("sig").agg(F.min(F.struct("place", "n", "key")).alias("t"))
    rows = met.select("sig", F.struct("key", "n", "place").alias("m"))
    links = _linked(_pairs(rows.join(typical, "sig"), "m", "t"), texts, owners)
    groups = connected_components(links)

    # Then whatever is not in its list's main group, against all members of other groups.
    grouped = met.join(groups, met["key"] == groups["id"], "left").select(
        "sig", F.struct("key", "n", "place", F.coalesce("component", "key").alias("g")).alias("m")
    )
    grouped = written(grouped, "grouped-meetings")
    main = grouped.groupBy("sig").agg(F.min(F.struct("m.place", "m.n", "m.key", "m.g")).alias("t"))
    apart = grouped.join(main, "sig").where("m.g <> t.g").select("sig", F.col("m").alias("o"), "t")
    rest = apart.join(grouped, "sig").where("m.g <> o.g AND m.key <> t.key")
    more = _linked(_pairs(rest, "o", "m"), texts, owners)

    named = links.unionByName(more)
    for end in ("a", "b"):
        named = named.join(owners.select(F.col("key").alias(end), F.struct("doc_id", "key").alias(f"_{end}")), end)
    named = named.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    components = written(connected_components(named), "components")
    owners = owners.select("key", F.struct("doc_id", "key").alias("_owner")).join(components, F.col("_owner") == F.col("id"), "left")
    return described, written(owners.select("key", F.coalesce("component", "_owner").alias("group")), "set-groups")


def _with_group(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` with the ``group`` of their set. Copies of one text are spread over as many tasks as
    their share of all rows takes."""
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copied = hot_keys(texts, "key", max(1, texts.count() // tasks))
    return salted_join(texts, groups, "key", "left", F.xxhash64("doc_id", "mark"), copied)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` (the smallest ``doc_id``
    reachable over links, its own if there is none) for every document.

    Words are runs of characters other than ASCII white space, with A to Z in lower case. A text with
    fewer than five words has one shingle; null, empty and blank texts have none and link with
    nothing. Every row gives a row: rows that share a ``doc_id`` count as separate texts. A null
    ``doc_id`` takes part in no group and is its own component. Further columns are ignored.
    """
    group = F.when(F.col("doc_id").isNotNull(), F.col("group.doc_id"))
    return _with_group(*_grouped_texts(docs)).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("key") == 0, F.col("doc_id")).otherwise(group).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row of every group of near-duplicate texts, one with its smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts may share an id. Rows without a
    ``doc_id`` or without words are all kept.
    """
    described, groups = _grouped_texts(docs)
    rows = described.where("key <> 0 AND doc_id IS NOT NULL").groupBy("doc_id", "key", "mark").agg(F.count(F.lit(1)).alias("n"))
    rows = written(_with_group(written(rows, "different-texts"), groups), "grouped-texts")
    kept = rows.where("group.doc_id = doc_id AND group.key = key").groupBy("doc_id", "key").agg(F.min(F.struct("mark", "n")).alias("k"))
    kept = kept.select("doc_id", "k.mark", "k.n")

    def among(some: DataFrame):
        some = some.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
        return some, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_mark"))

    single = docs.join(*among(rows.join(kept, ["doc_id", "mark"], "left_anti")), "left_anti")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return single
    once = single.join(*among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.join(*among(repeated), "left_anti").unionByName(once)

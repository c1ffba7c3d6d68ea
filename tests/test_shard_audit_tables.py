"""Archive jobs over the stored shard table, checked against a scan with the standard library."""

import hashlib
import io
import tarfile
import zlib
from collections import Counter

import pyarrow.parquet as pq

from testsupport import data_root
from shardloom import jobs


def _gunzip(data: bytes) -> bytes:
    d = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        return d.decompress(data)
    except zlib.error:
        return b""


def _stdlib_members(path: str, data: bytes):
    if path.endswith(".gz"):
        data = _gunzip(data)
    out = []
    try:
        archive = tarfile.open(fileobj=io.BytesIO(data), mode="r:")
    except tarfile.ReadError:
        return out
    while True:
        try:
            member = archive.next()
        except (tarfile.ReadError, EOFError, OSError):
            break
        if member is None:
            break
        if not member.isfile():
            continue
        try:
            payload = archive.extractfile(member).read()
        except (tarfile.ReadError, EOFError, OSError):
            break
        if len(payload) < member.size:
            break
        out.append((path, member.name, member.size, hashlib.md5(payload).hexdigest()))
    return out


def _published_archives(folder: str):
    table = pq.read_table(str(data_root() / folder / "shard_files.parquet"), columns=["path", "content"]).to_pylist()
    return [(r["path"], r["content"]) for r in table if "_temporary/" not in r["path"]]


def test_members_match_a_standard_library_scan(spark):
    for folder in ("sf0.001", "sf0.01"):
        expected = Counter(m for path, data in _published_archives(folder) for m in _stdlib_members(path, data))
        rows = jobs.read_webdataset_members(spark, str(data_root() / folder)).collect()
        got = Counter((r["archive"], r["member_name"], r["member_bytes"], r["member_md5"]) for r in rows)
        assert got == expected
        assert all(r["sample_key"] + "." + r["extension"] == r["member_name"] for r in rows)


def test_samples_pair_members_by_key(spark, sf01):
    members = Counter()
    for path, data in _published_archives("sf0.01"):
        for _, name, _, _ in _stdlib_members(path, data):
            members[(path, name.split(".", 1)[0])] += 1
    rows = jobs.webdataset_samples(spark, sf01).collect()
    assert Counter((r["archive"], r["sample_key"]) for r in rows) == Counter(dict.fromkeys(members, 1))
    assert all(r["run"] and r["run"].startswith("datasets/run-") for r in rows)


def test_closed_copies_hold_the_same_members(spark, sf01):
    rows = jobs.close_unfinished_archives(spark, sf01).collect()
    expected = {path: len(_stdlib_members(path, data)) for path, data in _published_archives("sf0.01")}
    assert {r["path"]: r["members"] for r in rows} == expected
    assert all(r["now_finished"] for r in rows)



def test_inventory_counts_files_and_promised_shards(spark, sf01):
    import re
    from collections import defaultdict

    table = pq.read_table(str(data_root() / "sf0.01" / "shard_files.parquet"), columns=["path", "length"]).to_pylist()
    expected = defaultdict(lambda: [0, 0, 0])
    for r in table:
        m = re.match(r"(datasets/run-[0-9a-f]+)/(?:_temporary/[^/]+/)?(?:(train|valid|test)/)?", r["path"])
        key = (m.group(1), m.group(2))
        promised = re.search(r"-of-([0-9]+)", r["path"])
        e = expected[key]
        e[0] = max(e[0], int(promised.group(1)))
        if "_temporary/" not in r["path"]:
            e[1] += 1
            e[2] += r["length"]
    rows = {(r["run"], r["split"]): r for r in jobs.shard_inventory(spark, sf01).collect()}
    assert set(rows) == set(expected)
    for key, (promised, present, size) in expected.items():
        row = rows[key]
        assert (row["expected_shards"], row["present_shards"], row["missing_shards"], row["bytes"]) == (promised, present, promised - present, size)


def test_build_outcomes_add_up_to_the_manifest(spark, sf01):
    counts = {r["outcome"]: r["rows"] for r in jobs.build_counts(spark, sf01).collect()}
    manifest = pq.read_table(str(data_root() / "sf0.01" / "manifest.parquet"), columns=["path"]).num_rows
    assert set(counts) == {"train", "valid", "test", "rejected"}
    assert sum(counts.values()) == manifest
    assert counts["rejected"] == jobs.drop_failed(spark, sf01).count()

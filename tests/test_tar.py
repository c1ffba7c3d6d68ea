import gzip

import pytest

from imagedata import tar_bytes
from shardloom.sources import tar


def _write(members, compression=None):
    out = []

    class Sink:
        def write(self, data):
            out.append(bytes(data))

        def close(self):
            pass

    writer = tar.ArchiveWriter(Sink(), compression)
    for key, entries in members:
        writer.add_sample(key, entries)
    writer.close()
    return b"".join(out)


def test_members_round_trip_sorted_and_adjacent():
    long_key = "k" * 120
    data = _write([(long_key, [("record", b"{}"), ("image", b"\x00\x01"), ("txt", b"")]), ("b", [("image", b"x")])])
    result = tar.ScanResult()
    members = list(tar.scan(data, True, result))
    assert [m.name for m in members] == [f"{long_key}.image", f"{long_key}.record", f"{long_key}.txt", "b.image"]
    assert members[2].data == b"" and members[0].data == b"\x00\x01"
    assert result.finished and not result.truncated and result.members == 4


def test_written_archives_are_reproducible():
    members = [("a", [("image", b"123"), ("record", b"{}")])]
    assert _write(members) == _write(members)


@pytest.mark.parametrize("compression", ["gzip", "bzip2", "zstd", "deflate"])
def test_whole_archive_compression_round_trips(compression):
    data = _write([("a", [("image", b"abc" * 1000)])], compression)
    members = list(tar.scan(tar.decompress(data, compression), True))
    assert [(m.name, m.data) for m in members] == [("a.image", b"abc" * 1000)]


def test_unfinished_archive_is_read_to_its_end():
    data = tar_bytes([("a.image", b"1" * 700), ("a.record", b"{}")], closed=False)
    result = tar.ScanResult()
    assert [m.name for m in tar.scan(data, False, result)] == ["a.image", "a.record"]
    assert not result.finished and not result.truncated


def test_member_cut_short_is_not_listed():
    data = tar_bytes([("a.image", b"1" * 700), ("a.record", b"2" * 600)])
    cut = data[: 512 + 1024 + 512 + 100]
    result = tar.ScanResult()
    assert [m.name for m in tar.scan(cut, False, result)] == ["a.image"]
    assert result.truncated


def test_empty_inputs():
    result = tar.ScanResult()
    assert list(tar.scan(b"", False, result)) == []
    assert not result.finished and not result.truncated
    closed = tar.empty_archive(None)
    result = tar.ScanResult()
    assert list(tar.scan(closed, False, result)) == [] and result.finished


def test_cut_gzip_stream_yields_what_decodes():
    data = gzip.compress(tar_bytes([("a.image", b"x" * 5000)]))
    partial = tar.decompress(data[: len(data) // 2], "gzip")
    assert isinstance(partial, bytes)


def test_member_name_split_at_first_dot():
    assert tar.split_member_name("abc.image") == ("abc", "image")
    assert tar.split_member_name("abc.tar.gz") == ("abc", "tar.gz")
    assert tar.split_member_name("noext") == ("noext", "")

"""Legacy archives, made up for the tests, come out as WARC records."""

import base64
import gzip
import hashlib

import pytest

from tonality.llm import archives

PAGES = {
    # number: payload.  Copies, an empty payload twice, bytes that are no
    # UTF-8, and a payload that looks like the end and start of records.
    1: b"<html>same</html>",
    2: b"<html>same</html>",
    3: b"<html>same</html>",
    4: b"",
    5: b"",
    6: b"\xff\xfe\x00 raw",
    7: b"a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n",
    8: "日本 \n\n text".encode() * 5000,
}


def _arc(version: str, numbers: list[int], line_end: str = "\r\n") -> bytes:
    """An ARC file of one compressed member for each record."""
    more = " 200 - - 0 old.arc" if version == "2" else ""
    body = f"{version} 0 old\n{' '.join(archives.FIELDS[version])}\n"
    members = [f"filedesc://old.arc 0.0.0.0 20040517 text/plain{more} {len(body)}\n{body}\n".encode()]
    for n in numbers:
        head = line_end.join(["HTTP/1.0 200 OK", f"x-number: {n}", "", ""]).encode()
        block = head + PAGES[n]
        line = f"http://example.org/a page/{n} 192.0.2.1 20040517093015 text/html{more} {len(block)}\n"
        members.append(line.encode() + block + b"\n")
    return b"".join(map(gzip.compress, members))


def test_archives_read_back(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc.gz").write_bytes(_arc("1", [1, 3, 4, 6]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(_arc("2", [2, 5, 7, 8], "\n"))
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Number")
    read = archives.read_warc(spark, str(tmp_path / "warc"), "X-Number")
    got = {r.number: r for r in archives.with_targets(read).collect()}
    assert sorted(got) == sorted(PAGES)
    for n, payload in PAGES.items():
        last = max(m for m, p in PAGES.items() if p == payload)
        assert got[n].payload_bytes == len(payload)
        assert got[n].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[n].record_type, got[n].refers_to) == (("response", None) if n == last else ("revisit", last))

    some = archives.read_arc(spark, str(tmp_path / "arc"), "X-Number").where("number = 8").first()
    assert (some.url, some.date) == ("http://example.org/a page/8", "2004-05-17T09:30:15Z")


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError, match="shorter"):
        list(archives.arc_records(gzip.compress(gzip.decompress(_arc("1", [1]))[:-9])))
    with pytest.raises(ValueError, match="version block"):
        list(archives.arc_records(b"http://example.org/ 192.0.2.1 20040517 text/html 0\n"))

"""Tests for WARC I/O and replica audits. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import shutil
import tracemalloc
from collections import Counter
from datetime import datetime

import pytest

from silverpay.llm.fixity import (
    audit_replicas,
    locate_corruption,
    find_mismatched_nodes,
    write_merkle_trees,
)
from silverpay.llm.warc import read_warc, iter_records, write_warc
from tests.llm.corpus import make_df, generate_text, with_clashing_columns
from tests.support import collect_tuples

CAPTURED_AT = datetime(2025, 1, 1)
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return a directory with one WARC file spanning several ranges, and that file's records."""
    parts_dir = tmp_path_factory.mktemp("parts")
    archive_dir = tmp_path_factory.mktemp("whole")
    pages = [(n, f"https://example.org/{n}", generate_text(n, 800)) for n in range(300)]
    write_warc(make_df(spark, pages, PAGES_SCHEMA), str(parts_dir), CAPTURED_AT)
    path = archive_dir / "all.warc.gz"
    path.write_bytes(
        b"".join(part.read_bytes() for part in sorted(parts_dir.glob("*.warc.gz")))
    )
    with path.open("rb") as file:
        return archive_dir, list(iter_records(file))


def make_replica(archive, replica_dir, corrupt_fn=None):
    shutil.copytree(archive[0], replica_dir)
    if corrupt_fn:
        path = replica_dir / "all.warc.gz"
        path.write_bytes(corrupt_fn(path.read_bytes()))
    return str(replica_dir)


def make_bit_flipper(*offsets):
    return lambda content: bytes(
        byte ^ (offset in offsets) for offset, byte in enumerate(content)
    )


def make_gzip_member(block, digest="", length=None):
    header = f"WARC/1.0\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {length or len(block)}"
    return gzip.compress(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 0, mtime=0
    )


def collect_faults(spark, *replicas):
    return collect_tuples(
        audit_replicas(spark, replicas), "replica", "offset", "fault", "repair_from"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (1, "https://example.org/a?b=%20", "<p>é\r\n\r\nWARC/1.1\r\n\r\n"),
        *[(2, "https://example.org/", "")] * 2,
        (None, None, None),
        (-3, "", generate_text(3, 300_000)),
    ]
    input_df = with_clashing_columns(
        make_df(spark, [*pages, (4, "a b\r\nPage-ID: 9", "x")], PAGES_SCHEMA)
    )
    manifest_df = write_warc(input_df, str(tmp_path), CAPTURED_AT, file_bytes=1)
    actual = collect_tuples(read_warc(spark, str(tmp_path)), "page_id", "url", "html")
    assert Counter(actual) == Counter([*pages, (4, "a%20b%0D%0APage-ID:%209", "x")])
    assert collect_tuples(manifest_df) == sorted(
        (p.name, 1, p.stat().st_size) for p in tmp_path.iterdir()
    )


def test_warc_files_are_standard_gzip(archive):
    content = gzip.decompress((archive[0] / "all.warc.gz").read_bytes())
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
        == 300
    )
    assert len({record.headers["warc-record-id"] for record in archive[1]}) == 300


@pytest.mark.parametrize("algorithm", ["sha1", "SHA-256"])
@pytest.mark.parametrize(
    "encode", [base64.b16encode, base64.b32encode, base64.b64encode]
)
def test_validates_block_length_and_digest(algorithm, encode):
    digest = f"{algorithm}:{encode(hashlib.new(algorithm, b'page').digest()).decode()}"
    valid = (
        make_gzip_member(b"page", digest),
        make_gzip_member(b"page"),
        make_gzip_member(b"page", "unheard-of:00"),
    )
    corrupt = (
        make_gzip_member(b"cage", digest),
        make_gzip_member(b"page", length=3),
        make_gzip_member(b"page", length="-4"),
    )
    records = iter_records(
        io.BytesIO(b"".join([*corrupt, gzip.compress(b"other", mtime=0), *valid]))
    )
    assert [record.headers and record.block for record in records] == [None] * 4 + [
        b"page"
    ] * 3


def test_verifies_large_record_with_bounded_memory():
    block = bytes(20 << 20)
    file = io.BytesIO(
        make_gzip_member(block, f"sha256:{hashlib.sha256(block).hexdigest()}")
    )
    tracemalloc.start()
    [record] = iter_records(file, with_blocks=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record.headers and peak_bytes < 1 << 20


def test_block_digest_identifies_corrupt_replica_when_both_decompress(spark, tmp_path):
    digest = f"sha256:{hashlib.sha256(b'page').hexdigest()}"
    for name, block in (("a", b"cage"), ("b", b"page")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "one.warc.gz").write_bytes(make_gzip_member(block, digest))
    assert collect_faults(spark, f"{tmp_path}/a", f"{tmp_path}/b") == [
        (0, 0, "unreadable", 1)
    ]


def test_intact_and_empty_replicas_have_no_faults(spark, archive, tmp_path):
    assert (
        collect_faults(spark, str(archive[0]), make_replica(archive, tmp_path / "same"))
        == []
    )
    assert (
        write_warc(
            make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none", CAPTURED_AT
        ).collect()
        == []
    )
    assert collect_faults(spark, f"{tmp_path}/none", f"{tmp_path}/none") == []


def test_traverses_only_mismatched_merkle_branch(spark, archive, tmp_path):
    record = archive[1][200]
    corrupt_replica = make_replica(
        archive, tmp_path / "damaged", make_bit_flipper(record.offset + 100)
    )
    trees_df = write_merkle_trees(
        spark, [str(archive[0]), corrupt_replica], f"{tmp_path}/trees"
    )
    # Drop a leaf under a matching range. Only a comparison of all leaves would detect this.
    trees_df = trees_df.filter("NOT (level = 0 AND replica = 1 AND offset = 0)")
    assert [level_df.count() for level_df in find_mismatched_nodes(trees_df, 2)] == [
        1,
        1,
        1,
        1,
        1,
    ]
    location = ("all.warc.gz", record.offset, record.length)
    page = (record.page_id, record.url)
    assert collect_tuples(locate_corruption(trees_df, 2)) == [
        (1, *location, "unreadable", *page, 0)
    ]


def test_majority_vote_identifies_faulty_replica(spark, archive, tmp_path):
    first, second, *_, last = archive[1]
    altered_mtime = make_replica(
        archive, tmp_path / "a", make_bit_flipper(second.offset + 4)
    )
    truncated = make_replica(
        archive, tmp_path / "b", lambda content: content[: last.offset]
    )
    extended = make_replica(
        archive, tmp_path / "c", lambda content: content + content[: first.length]
    )
    assert collect_faults(spark, altered_mtime, truncated, extended) == [
        (0, second.offset, "altered", 1),
        (1, last.offset, "missing", 0),
        (2, last.offset + last.length, "unexpected", None),
    ]


def test_prefers_readable_replica_and_reports_shared_corruption(
    spark, archive, tmp_path
):
    repairable_offset = archive[1][10].offset
    shared_offset = archive[1][11].offset
    replica_a = make_replica(
        archive,
        tmp_path / "a",
        make_bit_flipper(repairable_offset + 50, shared_offset + 50),
    )
    replica_b = make_replica(
        archive, tmp_path / "b", make_bit_flipper(shared_offset + 50)
    )
    assert collect_faults(spark, replica_a, replica_b) == [
        (0, repairable_offset, "unreadable", 1),
        (0, shared_offset, "unreadable", None),
        (1, shared_offset, "unreadable", None),
    ]


@pytest.mark.parametrize("sound_replicas", [1, 2])
def test_records_after_inserted_bytes_are_reported_as_displaced(
    spark, archive, tmp_path, sound_replicas
):
    corrupt_offset, *later_offsets = (record.offset for record in archive[1][100:])
    corrupt_replica = make_replica(
        archive,
        tmp_path / "a",
        lambda b: b[: corrupt_offset + 50] + b"noise" + b[corrupt_offset + 50 :],
    )
    assert collect_faults(
        spark, *[str(archive[0])] * sound_replicas, corrupt_replica
    ) == [
        (sound_replicas, corrupt_offset, "unreadable", 0),
        *((sound_replicas, offset, "displaced", 0) for offset in later_offsets),
    ]


def test_only_deleted_record_is_reported_as_missing(spark, archive, tmp_path):
    deleted_offset, *later_offsets = (record.offset for record in archive[1][100:])
    corrupt_replica = make_replica(
        archive,
        tmp_path / "a",
        lambda content: content[:deleted_offset] + content[later_offsets[0] :],
    )
    assert collect_faults(spark, corrupt_replica, str(archive[0]), str(archive[0])) == [
        (0, deleted_offset, "missing", 1),
        *((0, offset, "displaced", 1) for offset in later_offsets),
    ]


def test_reports_all_records_of_missing_file(spark, archive, tmp_path):
    expected = [(0, record.offset, "missing", 1) for record in archive[1]]
    assert collect_faults(spark, str(tmp_path), str(archive[0])) == expected

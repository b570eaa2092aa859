import base64
import gzip
import hashlib
import io

import pytest

from starforge.files import Folder
from starforge.llm import queries, warc
from starforge.llm.warc_records import build_page_record, read_pages
from tests.llm.samples import generate_text, read_table_rows, with_conflicting_columns
from tests.support import to_multiset

SMALL_FILE_SETTINGS = warc.ArchiveSettings(file_bytes=5000, fewest_shards=4)
# Synthetic pages. One URL attempts header injection and one payload mimics a record boundary.
PAGES = [
    *(
        (n, f"https://example.com/{n}", f"<p>{generate_text(80, n % 45)}</p>")
        for n in range(60)
    ),
    (60, None, None),
    (61, "", ""),
    (
        62,
        "https://example.com/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00é",
    ),
    (-1, "https://example.com/long", generate_text(50_000, 1)),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df).coalesce(2)


def expected_records(rows, revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = original_id != page_id and len(payload) >= revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def read_back(spark, archive_dir):
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    return warc.read_archive(spark, str(archive_dir)).select(columns).collect()


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("revisit_bytes", [0, 1])
def test_round_trip(spark, tmp_path, revisit_bytes):
    settings = warc.ArchiveSettings(fewest_shards=3, revisit_bytes=revisit_bytes)
    warc.write_archive(pages(spark, PAGES), tmp_path.as_uri(), settings)
    assert to_multiset(read_back(spark, tmp_path)) == to_multiset(
        expected_records(PAGES, revisit_bytes)
    )


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    manifest = warc.write_archive(
        pages(spark, PAGES), f"{tmp_path}/a", SMALL_FILE_SETTINGS
    ).collect()
    warc.write_archive(
        pages(spark, PAGES[::-1]).repartition(5), f"{tmp_path}/b", SMALL_FILE_SETTINGS
    )
    files = read_warc_files(tmp_path / "a")
    assert (
        files == read_warc_files(tmp_path / "b")
        and len(files) > SMALL_FILE_SETTINGS.fewest_shards
    )
    assert to_multiset(
        (entry.file, entry.bytes, entry.sha256) for entry in manifest
    ) == to_multiset(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    )
    assert all(
        entry.bytes <= SMALL_FILE_SETTINGS.file_bytes or entry.records == 1
        for entry in manifest
    )
    records = read_pages(gzip.open(io.BytesIO(b"".join(files.values()))))
    assert [record["page_id"] for record in records] == sorted(
        page[0] for page in PAGES
    )


def test_duplicate_rows_and_null_ids_yield_one_response_per_payload(spark, tmp_path):
    rows = [
        *[(5, "u", "x")] * 3,
        (None, "v", "x"),
        (5, "w", "y"),
        *[(None, None, "z")] * 2,
    ]
    warc.write_archive(pages(spark, rows), str(tmp_path), SMALL_FILE_SETTINGS)
    assert to_multiset(
        (r.page_id, r.refers_to, r.payload) for r in read_back(spark, tmp_path)
    ) == to_multiset(
        [
            *[(5, None, b"x"), (5, 5, None), (5, 5, None), (None, 5, None)],
            *[(5, None, b"y"), (None, None, b"z"), (None, None, None)],
        ]
    )


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", raise_interrupted)
        warc.write_archive(pages(spark, PAGES[:9]), str(tmp_path), SMALL_FILE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages(spark, PAGES[:5]), str(tmp_path), SMALL_FILE_SETTINGS)
    assert to_multiset(read_back(spark, tmp_path)) == to_multiset(
        expected_records(PAGES[:5])
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, PAGES), str(tmp_path))


def test_rejects_corrupted_records():
    page = {"page_id": 1, "url": "u", "payload": b"hello", "original": None, "copy": 1}
    record = build_page_record(page, SMALL_FILE_SETTINGS.date)
    for corrupted in (record.replace(b"hello", b"jello"), record[:-6], record[1:]):
        with pytest.raises(ValueError):
            list(read_pages(io.BytesIO(corrupted)))


def test_empty_input(spark, tmp_path):
    assert warc.write_archive(pages(spark, []), str(tmp_path)).collect() == []
    assert read_back(spark, tmp_path) == []


def test_report_on_sample_pages(spark, small_dir):
    expected = expected_records(
        read_table_rows(small_dir, "pages", "page_id", "url", "html")
    )
    assert to_multiset(
        queries.archived_pages(spark, small_dir).collect()
    ) == to_multiset(r[:5] for r in expected)

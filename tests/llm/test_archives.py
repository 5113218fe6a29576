import gzip
import random
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import substring_index

from formcast.llm import frames
from formcast.llm.archives import (
    convert_arc_to_warc,
    mark_revisits,
    read_arc,
    read_warc,
    write_gzip_members,
)
from formcast.llm.queries import capture_index
from formcast.llm.records import format_warc, parse_arc, parse_warc, read_archive
from formcast.session import create_small_dataframe
from tests.llm.corpus import get_final_plan

# All archives in this file, including the corrupt ones, are synthetic test data.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = b"\nhttp://fake.example/ 1.2.3.4 20000101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *arc_records):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        kind="text/plain",
    ) + b"".join(arc_records)


def parse_archive(content, parser=parse_arc):
    return list(read_archive(parser, "old.arc", content))


@pytest.mark.parametrize("version", [1, 2])
def test_maps_arc_headers_to_warc_fields(version):
    content = make_arc_file(
        version,
        make_arc_record(
            version,
            "http://a.example/two words",
            HTTP_HEADER + b"abc",
            kind="text/html; charset=x",
        ),
        make_arc_record(
            version,
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            "20010203",
            "text/dns",
        ),
        make_arc_record(
            version, "ftp://a.example/f", PAYLOAD_WITH_FAKE_HEADERS, kind="no-type"
        ),
    )
    records = parse_archive(content)
    assert [
        (r["record_type"], r["target_uri"], r["date"], r["content_type"])
        for r in records[1:]
    ] == [
        (
            "response",
            "http://a.example/two%20words",
            "1996-11-04T14:21:03Z",
            "application/http; msgtype=response",
        ),
        ("response", "dns:a.example", "2001-02-03T00:00:00Z", "text/dns"),
        (
            "resource",
            "ftp://a.example/f",
            "1996-11-04T14:21:03Z",
            "application/octet-stream",
        ),
    ]
    assert (records[1]["http_head"], records[1]["payload"], records[3]["payload"]) == (
        HTTP_HEADER,
        b"abc",
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    assert records[1]["payload_digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert len({record["record_id"] for record in records}) == 4
    assert parse_archive(gzip.compress(content)) == records


def test_reports_corrupt_records_and_continues_reading():
    def get_problems(content, parser=parse_arc):
        return [record.get("problem") for record in parse_archive(content, parser)]

    valid = make_arc_record(1, "http://a.example/", HTTP_HEADER + b"abc")
    truncated = b"http://a.example/ 0 19960101000000 text/html 999999999999999\nshort"
    assert get_problems(
        make_arc_file(
            1,
            b"junk\nmore junk\n",
            valid,
            make_arc_record(1, "x:y", b"", "19961399"),
            truncated,
        )
    ) == [*(None, "unreadable_header", None, "impossible_date", "cut_off")]
    assert (
        get_problems(
            make_arc_file(1, valid) + make_arc_file(2, make_arc_record(2, "x:y", b""))
        )
        == [None] * 4
    )
    assert get_problems(make_arc_file(3, valid)) == ["unknown_version"]
    assert get_problems(
        gzip.compress(make_arc_file(1, valid)) + gzip.compress(valid)[:20]
    ) == [None, None, "damaged_compression"]
    assert get_problems(b"") == []
    record = format_warc(parse_archive(valid)[0])
    assert get_problems(
        record.replace(b"\nabc", b"\nabd") + b"junk\n" + record + record[:-6],
        parse_warc,
    ) == [*("wrong_digest", "unreadable_header", None, "cut_off")]


def test_reader_does_not_hang_on_megabyte_line_of_dates():
    content = make_arc_file(
        1,
        b"row 20010101 " * 80_000 + b"end\n",
        make_arc_record(1, "http://a.example/", HTTP_HEADER),
    )
    assert [record.get("problem") for record in parse_archive(content)] == [
        None,
        "unreadable_header",
        None,
    ]


def test_conversion_deduplicates_payloads_across_files(spark, tmp_path):
    random_payload = random.Random(0).randbytes(3_000_000)
    payloads = {
        5: PAYLOAD_WITH_FAKE_HEADERS,
        3: PAYLOAD_WITH_FAKE_HEADERS,
        9: PAYLOAD_WITH_FAKE_HEADERS,
        1: random_payload,
        7: b"",
        8: b"",
        2: b"x",
        4: b"x",
    }
    (tmp_path / "arc").mkdir()
    for version, encode in [(1, bytes), (2, gzip.compress)]:
        file_payloads = list(payloads.items())[version - 1 :: 2]
        arc_records = [
            make_arc_record(
                version, f"http://a.example/{n}", HTTP_HEADER + body, f"200{n}0101"
            )
            for n, body in file_payloads
        ]
        (tmp_path / "arc" / f"{version}.arc").write_bytes(
            encode(make_arc_file(version, b"junk\n", *arc_records))
        )

    page_id = substring_index("target_uri", "/", -1).try_cast("long")
    for min_bytes, revisits in [(0, {5: 3, 9: 3, 8: 7, 4: 2}), (2, {5: 3, 9: 3})]:
        output_dir = tmp_path / f"warc{min_bytes}"
        convert_arc_to_warc(
            spark, str(tmp_path / "arc"), str(output_dir), min_bytes=min_bytes
        )
        records_df = read_warc(spark, str(output_dir))
        assert {
            (row.page_id, row.payload_bytes, row.refers_to)
            for row in capture_index(records_df, page_id).collect()
        } == {(n, len(body), revisits.get(n)) for n, body in payloads.items()}
        stored_rows = (
            records_df.filter("http_head != ''")
            .select(page_id, "record_type", "payload", "problem")
            .collect()
        )
        assert sorted(stored_rows) == sorted(
            (n, "revisit", b"", None) if n in revisits else (n, "response", body, None)
            for n, body in payloads.items()
        )
        first_members = [
            zlib.decompressobj(31).decompress(path.read_bytes())
            for path in output_dir.glob("*.warc.gz")
        ]
        assert first_members and all(
            m.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for m in first_members
        )
        assert all(member.count(b"WARC/1.1") == 1 for member in first_members)
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc_to_warc(spark, str(tmp_path / "arc"), str(output_dir))


def test_hot_payload_uses_skew_join_when_broadcast_is_disabled(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    bodies = [b"not found" if n % 5 else b"page %d" % n for n in range(1200)]
    arc_records = [
        make_arc_record(1, f"http://a.example/{n:04d}", HTTP_HEADER + body)
        for n, body in enumerate(bodies)
    ]
    for part in range(6):
        (tmp_path / f"{part}.arc").write_bytes(make_arc_file(1, *arc_records[part::6]))

    marked_df = mark_revisits(read_arc(spark, str(tmp_path)), precedence=["target_uri"])
    assert "skew=true" in get_final_plan(marked_df)
    revisits = {
        row.target_uri: row.refers_to_uri
        for row in marked_df.collect()
        if row.record_type == "revisit"
    }
    assert revisits == {
        f"http://a.example/{n:04d}": "http://a.example/0001"
        for n in range(2, 1200)
        if n % 5
    }


def test_writes_large_gzip_member_intact(spark, tmp_path):
    contents = [b"a", b"b" * (1 << 24), b"c"]
    members_df = create_small_dataframe(
        spark, [(gzip.compress(content),) for content in contents], "member binary"
    )
    write_gzip_members(members_df.coalesce(1), str(tmp_path / "out"), ".gz")
    (output_file,) = (tmp_path / "out").glob("*.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(contents)


def test_converting_empty_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert read_arc(spark, str(tmp_path / "arc")).count() == 0
    convert_arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0

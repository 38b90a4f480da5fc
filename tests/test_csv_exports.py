"""Test the CSV jobs against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random
import re
from collections import defaultdict
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import pytest

from tests import awkward_data, brute_force
from tests.support import (
    assert_same_rows,
    group_records,
    make_line,
    rows,
    run_sql,
    settings,
    read_parquet_rows,
    write_exports,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, feed, plans, reports, streaming
from tillworks.feed.exports import validate_exports
from tillworks.plans.loads import LoadError
from tillworks.plans.sql import WAREHOUSE_LOAD_INCREMENTAL
from tillworks.schemas import CSV_HEADER, RAW_FIELDS, STAR_TABLES
from tillworks.sources import csv_exports
from tillworks.sources.csv_exports import open_exports
from tillworks.sources.csv_fields import parse_records
from tillworks.sources.scratch import ScratchDir
from tillworks.streaming.runner import Pace

HEADER = awkward_data.HEADER + b"\n"
RECORD = b"1,S1,tin jug,2,4/9/2024 8:05,1.5,7,Norland"


def write_archive(folder: Path, contents: list[bytes]) -> str:
    files = [
        {"file_id": file_id, "file_name": "a.csv", "content": data}
        for file_id, data in enumerate(contents, start=1)
    ]
    return write_tables(folder, invoice_files=files)


@contextmanager
def counting_as_large(spark, size: int, split_bytes: int):
    """Force small files through the large-file code path, with many splits and parts."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, split_conf):
        patch.setattr(csv_exports, "SINGLE_TASK_BYTES", size)
        patch.setattr(csv_exports, "PART_BYTES", split_bytes)
        yield


@pytest.fixture(params=["sample", "awkward", "folder"])
def exports(request, tmp_path) -> tuple[str, dict[int, bytes]]:
    """Return an export source path and its file contents keyed by file_id."""
    if request.param == "folder":
        return write_exports(tmp_path / "in box", awkward_data.exports()), dict(
            enumerate(awkward_data.exports(), 1)
        )
    folder = request.getfixturevalue(request.param)
    return folder, {
        row["file_id"]: row["content"]
        for row in read_parquet_rows(folder, "invoice_files")
    }


def sound_records(
    files: dict[int, bytes], encoding: str = "utf-8"
) -> list[tuple[int, int, list]]:
    return [
        (file_id, record_no, record)
        for file_id, content in sorted(files.items())
        if brute_force.is_valid_csv(content)
        for record_no, record in enumerate(
            brute_force.parse_csv_records(content, encoding), start=1
        )
    ]


def test_extract(spark, exports, target):
    source, files = exports
    parsed = {
        file_id: brute_force.parse_csv_records(content)
        for file_id, content in files.items()
    }
    records = [
        (file_id, record_no, record)
        for file_id in files
        for record_no, record in enumerate(parsed[file_id] or [], start=1)
    ]
    expected = [
        {"file_id": file_id, "record_no": record_no} | brute_force.cast_record(record)
        for file_id, record_no, record in records
        if len(record) == 8
    ]
    assert_same_rows(feed.csv_extract(spark, source, target), expected)

    warehouse = Warehouse(spark, target)
    malformed = [
        {"file_id": file_id, "record_no": record_no}
        for file_id, record_no, record in records
        if len(record) != 8
    ]
    assert_same_rows(warehouse.read("misshapen_records"), malformed)
    bad_header_files = [
        {"file_id": file_id, "content": files[file_id]}
        for file_id in files
        if parsed[file_id] is None
    ]
    assert_same_rows(warehouse.read("refused_files"), bad_header_files)


def test_file_check(spark, exports, target):
    source, files = exports
    expected = []
    for file_id, content in files.items():
        records = brute_force.parse_csv_records(content)
        malformed_nos = [
            n
            for n, record in enumerate(records or [], start=1)
            if brute_force.is_malformed(record)
        ]
        statuses = {
            "empty": not content,
            "bad_header": records is None,
            "malformed": malformed_nos,
            "sound": True,
        }
        original_id = min(other_id for other_id in files if files[other_id] == content)
        expected.append(
            {
                "file_id": file_id,
                "verdict": next(
                    status for status, applies in statuses.items() if applies
                ),
                "records": None if records is None else len(records),
                "malformed_records": None if records is None else len(malformed_nos),
                "first_malformed": min(malformed_nos, default=None),
                "copy_of": None if original_id == file_id else original_id,
            }
        )
    assert_same_rows(feed.csv_file_check(spark, source, target), expected)
    rejected = [
        {"file_id": row["file_id"], "verdict": row["verdict"]}
        for row in expected
        if row["verdict"] != "sound"
    ]
    assert_same_rows(Warehouse(spark, target).read("refused_files"), rejected)


def test_corrupt_files_do_not_block_other_files(spark, tmp_path):
    header = awkward_data.HEADER + b"\n"
    record = b"1,S1,tin jug,2,4/9/2024 8:05,1.5,7,Norland"
    statuses = {
        header + record: "sound",
        header + record.replace(b"tin jug", b'"' + b'x,""' * 50_000 + b'"'): "sound",
        header + b"\r".join([record] * 5000): "malformed",
        header + b'1,7" tray' + b"," * 30_000: "malformed",
        (header + record).decode().encode("utf-16"): "bad_header",
        random.Random(1).randbytes(100_000): "bad_header",
    }
    result_df = feed.csv_file_check(
        spark, write_exports(tmp_path / "exports", list(statuses))
    ).orderBy("file_id")
    assert [row.verdict for row in result_df.collect()] == list(statuses.values())


def test_encoding_audit(spark, exports):
    source, files = exports
    expected = []
    for file_id, record_no, record in sound_records(files, "latin-1"):
        for column in ("Description", "Country"):
            raw = (record[CSV_HEADER.index(column)] or "").encode("latin-1")
            decoded = raw.decode(errors="ignore")
            if dropped := len(raw) - len(decoded.encode()):
                location = {
                    "file_id": file_id,
                    "record_no": record_no,
                    "column_name": column,
                }
                decodings = {
                    "as_utf8": decoded,
                    "as_latin1": raw.decode("latin-1"),
                    "dropped_bytes": dropped,
                }
                expected.append(location | decodings)
    assert expected
    assert_same_rows(feed.csv_encoding_audit(spark, source), expected)


def test_profile(spark, exports):
    source, files = exports
    records = [tuple(record) for _, _, record in sound_records(files, "latin-1")]
    times = [
        time for record in records if (time := brute_force.parse_sale_time(record[4]))
    ]
    patterns = {
        "integer": "-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    expected = []
    for position, name in enumerate(CSV_HEADER, start=1):
        values = [
            record[position - 1]
            for record in records
            if record[position - 1] is not None
        ]
        expected.append(
            {
                "column_name": name,
                "position": position,
                "inferred_type": next(
                    dtype
                    for dtype in patterns
                    if all(re.fullmatch(patterns[dtype], v) for v in values)
                ),
                "null_count": len(records) - len(values),
                "distinct_count": len(set(values)),
                "row_count": len(records),
                "duplicate_rows": len(records) - len(set(records)),
                "first_invoice": min(times),
                "last_invoice": max(times),
            }
        )
    assert rows(feed.csv_profile(spark, source)) == expected


def test_csv_build_matches_incremental_load(spark, exports, tmp_path, target):
    source, files = exports
    lines = [
        make_line(n) | brute_force.cast_record(record)
        for n, (_, _, record) in enumerate(sound_records(files))
    ]
    feed_source = write_tables(
        tmp_path / "feed", invoice_lines=lines, **dict.fromkeys(STAR_TABLES, [])
    )
    (load_summary,) = rows(run_sql(feed_source, WAREHOUSE_LOAD_INCREMENTAL))

    (build_summary,) = rows(plans.warehouse_build_from_csv(spark, source, target))
    assert build_summary.pop("files_refused") == sum(
        not brute_force.is_valid_csv(content) for content in files.values()
    )
    assert (
        build_summary.pop("month_count")
        == Warehouse(spark, target).read("monthly_metrics").count()
        > 0
    )
    assert build_summary == {name: load_summary[name] for name in build_summary}


def test_rebuild_overwrites_previous_build(spark, tmp_path, target):
    def make_export(description: str) -> bytes:
        return (
            awkward_data.HEADER
            + f"\n1,S1,{description},2,4/9/2024 8:05,1.5,7,Norland".encode()
        )

    plans.warehouse_build_from_csv(
        spark, write_exports(tmp_path / "old", [make_export("old name")]), target
    )
    new_source = write_exports(
        tmp_path / "new", [make_export("first name"), make_export("second name")]
    )
    assert (
        plans.warehouse_build_from_csv(spark, new_source, target)
        .first()
        .transaction_count
        == 2
    )
    assert [
        row.description
        for row in Warehouse(spark, target).read("dim_products").collect()
    ] == ["FIRST NAME"]


def test_csv_load_matches_incremental_load(spark, awkward, large_scale, tmp_path):
    records = sound_records(dict(enumerate(awkward_data.exports())))
    lines = [
        make_line(n) | brute_force.cast_record(record)
        for n, (_, _, record) in enumerate(records)
    ]
    existing_tables = {
        table: read_parquet_rows(awkward, table) for table in STAR_TABLES
    }
    expected = run_sql(
        write_tables(tmp_path, invoice_lines=lines, **existing_tables),
        WAREHOUSE_LOAD_INCREMENTAL,
    )
    assert_same_rows(plans.warehouse_load_from_csv(spark, awkward), expected)


def test_load_ingests_only_new_files(spark, tmp_path, target):
    first, second = (
        awkward_data.HEADER + b"\n%d,S1,tin jug,2,4/9/2024 8:05,1.5,7,Norland" % n
        for n in (1, 2)
    )
    plans.warehouse_build_from_csv(
        spark, write_exports(tmp_path / "inbox", [first]), target
    )
    inbox = write_exports(tmp_path / "inbox", [first, second, second])
    for expected_loaded in (1, 0):
        summary = plans.warehouse_load_from_csv(spark, inbox, target).first()
        assert (summary.transactions_loaded, summary.transaction_count) == (
            expected_loaded,
            2,
        )
    assert [
        row.category_name for row in reports.dashboard_extract(spark, target).collect()
    ] == [None, None]


def test_strict_build_fails_on_invalid_file(spark, awkward, target):
    with pytest.raises(LoadError, match="files are not sound"):
        plans.warehouse_build_from_csv(spark, awkward, target, strict=True)
    warehouse = Warehouse(spark, target)
    assert not warehouse.has("fact_transactions")
    assert_same_rows(
        warehouse.read("load_runs"), [{"status": "failed", "failed_stage": "extract"}]
    )


def test_parsing_is_consistent_across_size_thresholds_and_sources(spark, tmp_path):
    rng = random.Random(4)
    tokens = [b'"', b'"', b",", b",", b"\n", b"\n", b"\r", b"a", b"\xa3", "é".encode()]
    contents = awkward_data.exports() + [
        HEADER + b"".join(rng.choices(tokens, k=900)) for _ in range(6)
    ]
    contents += [b"\xef\xbb\xbf" + RECORD + ending for ending in (b"", b"\n")] + [
        RECORD + b"\n" * 3
    ]

    def read_and_validate(source: str) -> list[list[dict]]:
        scratch = ScratchDir(spark)
        validated = validate_exports(open_exports(spark, source, scratch), scratch)
        parts = rows(
            validated.exports.with_bytes(validated.verdicts).orderBy("file_id", "part")
        )
        reassembled = [
            b"".join(part["content"] for part in group)
            for group in group_records(parts, itemgetter("file_id")).values()
        ]
        assert reassembled == contents
        return [rows(validated.records), rows(validated.verdicts.drop("file_name"))]

    sources = write_exports(tmp_path / "folder", contents), write_archive(
        tmp_path / "archive", contents
    )
    expected = read_and_validate(sources[0])
    assert len({row["digest"] for row in expected[1]}) == len(set(contents))
    with counting_as_large(spark, 10, 400):
        for source in sources:
            for actual_rows, expected_rows in zip(
                read_and_validate(source), expected, strict=True
            ):
                assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize(
    ("write", "large_from"),
    [(write_exports, 10**6), (write_exports, 1000), (write_archive, 1000)],
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path, write, large_from):
    rng = random.Random(2)
    characters = 'ab ,,""\n\r\t\\#\0é😀\x85\u2028\ufeff\ufffd\uffff'
    records = [
        ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in RAW_FIELDS]
        for _ in range(2000)
    ]
    records[900][2] = "x\n" * 10_050
    csv.writer(buffer := io.StringIO()).writerows([CSV_HEADER, *records])
    with counting_as_large(spark, large_from, 3000), ScratchDir(spark) as scratch:
        raw_exports = open_exports(
            spark, write(tmp_path, [buffer.getvalue().encode()]), scratch
        )
        _, *parsed = (
            parse_records(raw_exports.records, scratch)
            .orderBy("record_no")
            .select(*RAW_FIELDS)
            .fillna("")
            .collect()
        )
    assert [
        (expected, actual)
        for expected, actual in zip(records, map(list, parsed), strict=True)
        if expected != actual
    ] == []


@pytest.mark.parametrize("large_from", [10, 10**6])
def test_unterminated_quote_reports_only_first_line(spark, tmp_path, large_from):
    source = write_exports(
        tmp_path, [HEADER + RECORD + b'\n1,S1,"open' + b"\nline" * 94]
    )
    with counting_as_large(spark, large_from, 100):
        records = rows(
            open_exports(spark, source, ScratchDir(spark)).records.orderBy("record_no")
        )
    assert [record["raw"] for record in records] == [
        awkward_data.HEADER,
        RECORD,
        b'1,S1,"open',
    ]


def test_large_uncompressed_file_with_gz_extension_is_read_as_plain_text(
    spark, tmp_path
):
    (tmp_path / "sales.csv.gz").write_bytes(HEADER + RECORD)
    with counting_as_large(spark, 10, 100):
        assert_same_rows(
            feed.csv_file_check(spark, str(tmp_path)),
            [{"verdict": "sound", "records": 1}],
        )


@pytest.mark.parametrize(("encoding", "pound"), [("utf-8", ""), ("latin-1", "£")])
def test_only_leading_quote_starts_quoted_field(spark, tmp_path, encoding, pound):
    descriptions = {
        b'7" PLATE': '7" PLATE',
        b'FRAME 7" X 5" OAK' + b"K" * 1000: 'FRAME 7" X 5" OAK' + "K" * 1000,
        b'\xa3"A,\nB"': f"{pound}A,\nB",
        b'"A,B" 7" WIDE': 'A,B 7" WIDE',
        b' "A"': ' "A"',
    }
    source = write_exports(
        tmp_path,
        [HEADER + b"\n".join(RECORD.replace(b"tin jug", raw) for raw in descriptions)],
    )
    result_df = feed.csv_extract(spark, source, encoding=encoding).orderBy("record_no")
    assert [row.description for row in result_df.collect()] == list(
        descriptions.values()
    )


def test_large_file_is_deduplicated_across_archive_and_folder(spark, tmp_path, target):
    with counting_as_large(spark, 10, 100):
        plans.warehouse_build_from_csv(
            spark, write_archive(tmp_path / "archive", [HEADER + RECORD]), target
        )
        summary = plans.warehouse_load_from_csv(
            spark, write_exports(tmp_path / "inbox", [HEADER + RECORD]), target
        )
    assert_same_rows(summary, [{"transactions_loaded": 0, "transaction_count": 1}])


def test_rejected_files_are_deduplicated_on_load_and_reset_on_build(
    spark, tmp_path, target
):
    first = write_exports(tmp_path / "first", [b"no header", HEADER + b"C" + RECORD])
    plans.warehouse_build_from_csv(spark, first, target)
    second = write_exports(tmp_path / "second", [b"nor here"])
    for _ in range(2):
        assert (
            plans.warehouse_load_from_csv(spark, second, target).first().files_refused
            == 1
        )
    assert sorted(
        row["content"] for row in read_warehouse_rows(spark, target, "refused_files")
    ) == [b"no header", b"nor here"]
    plans.warehouse_build_from_csv(spark, first, target)
    assert [
        len(read_warehouse_rows(spark, target, table))
        for table in ("refused_files", "unloadable_lines")
    ] == [1, 1]


def test_build_maps_columns_by_name_with_custom_date_format(spark, tmp_path, target):
    header = b'Note,"Country",CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\r\n'
    # This timestamp falls in a DST gap in the session time zone.
    record = b'"a,b",Norland,7,1.5,2024-03-10T02:30:00,2,tin jug,S1,1'
    source = write_exports(
        tmp_path / "in",
        [header + record, header.replace(b"Quantity", b"Units") + record],
    )
    options = {"by_name": True, "date_format": "yyyy-MM-dd'T'HH:mm:ss"}
    assert (
        plans.warehouse_build_from_csv(spark, source, target, **options)
        .first()
        .files_refused
        == 1
    )
    (fact,) = read_warehouse_rows(spark, target, "fact_transactions")
    assert (str(fact["invoice_date"]), fact["total_amount"]) == (
        "2024-03-10 02:30:00",
        3,
    )
    assert fact["invoice_no"] == "1"


def test_spark_assigns_file_ids_in_file_name_order(
    spark, tmp_path, monkeypatch, large_scale
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    folder = write_exports(tmp_path, [b"x" * size for size in range(30)])
    with ScratchDir(spark) as scratch:
        files = csv_exports.read_exports(spark, [folder], scratch, first_id=5).files
        assert_same_rows(
            files, [{"file_id": 5 + size, "size": size} for size in range(30)]
        )


def test_extract_accepts_single_file_source(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_bytes(
        awkward_data.HEADER + b"\n1,S1,tin jug,2,4/9/2024 8:05,1.5,7,Norland"
    )
    assert [
        row.description for row in feed.csv_extract(spark, str(path)).collect()
    ] == ["tin jug"]


def compute_expected_daily_counts(contents: list[bytes]) -> list[dict]:
    records_by_date = defaultdict(list)
    for file_id, _, record in sound_records(dict(enumerate(set(contents)))):
        time = brute_force.parse_sale_time(record[RAW_FIELDS.index("invoice_date")])
        records_by_date[time and time.date()].append(
            brute_force.cast_record(record) | {"file_id": file_id}
        )
    return [
        {
            "sale_date": sale_date,
            "files": len({record["file_id"] for record in records}),
            "records": len(records),
            "guest_records": sum(record["customer_id"] is None for record in records),
            "total_quantity": sum(record["quantity"] for record in records),
        }
        for sale_date, records in records_by_date.items()
    ]


def test_ingest(spark, exports):
    source, files = exports
    assert_same_rows(
        streaming.stream_csv_ingest(spark, source),
        compute_expected_daily_counts(list(files.values())),
    )


def test_ingest_resumes_and_skips_duplicate_files(spark, tmp_path, target):
    contents = awkward_data.exports()
    inbox = write_exports(tmp_path / "inbox", contents[:4])
    assert_same_rows(
        streaming.stream_csv_ingest(spark, inbox, target),
        compute_expected_daily_counts(contents[:4]),
    )
    write_exports(tmp_path / "inbox", [*contents[4:], contents[0]])
    assert_same_rows(
        streaming.stream_csv_ingest(spark, inbox, target),
        compute_expected_daily_counts(contents),
    )
    write_exports(tmp_path / "inbox", [b"", b""])
    streaming.stream_csv_ingest(spark, inbox, target, pace=Pace(files_per_batch=1))
    invalid = [
        content
        for content in [*contents, b"", b""]
        if not brute_force.is_valid_csv(content)
    ]
    assert sorted(
        row["content"] for row in read_warehouse_rows(spark, target, "refused_files")
    ) == sorted(invalid)

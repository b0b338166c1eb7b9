"""Reading the landing zone and restoring it from the line archive. All test files are synthetic."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from curate.operators.deliveries import data_files
from curate.operators.drift import detect_schema_drift
from curate.schema import ARCHIVE_SCHEMA, RECORD_SCHEMA, build_schema
from curate.session import using_settings
from curate.sources.archive import restore
from curate.sources.landing import scan_csv
from curate.sources.tables import Tables, read_batches_with_stored_schemas
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    at,
    collect_multiset,
    csv_line,
    write_landing_file,
    delta,
    make_df,
    valid_lines,
)


def archive(spark, file_name: str, lines: list[str]):
    rows = [
        {
            "batch_date": DAY_1,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(spark, reversed(rows), ARCHIVE_SCHEMA)


def test_reads_only_completed_data_files_from_requested_batches(lake):
    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("A")])
    write_landing_file(lake.landing, DAY_2, "part-0.csv", [csv_line("B")])
    for name in ("part-1.csv.tmp", "notes.csv", "PART-2.CSV"):
        write_landing_file(lake.landing, DAY_1, name, [csv_line("ignored")])

    assert lake.landing.data_files(DAY_1) == ["part-0.csv"]
    deltas_df = lake.landing.deltas([DAY_1, DAY_3])
    assert collect_multiset(deltas_df, "party_key", "batch_date", "source_file") == {
        ("A", DAY_1, "part-0.csv"): 1
    }


def test_scan_csv_supports_custom_path_and_schema(folder):
    folder.create_file("stock.txt", "item,count\nbolt,3\nnut,many\n")
    scanned_df = scan_csv(
        folder / "*.txt", build_schema(item=StringType(), count=LongType())
    )
    assert collect_multiset(scanned_df, "item", "count", "problem") == {
        ("bolt", 3, None): 1,
        ("nut", None, "count"): 1,
    }


def test_large_file_is_split_across_partitions_and_only_header_is_dropped(spark, lake):
    write_landing_file(lake.landing, DAY_1, "part-0.csv", valid_lines(500))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        deltas_df = lake.landing.deltas()
        assert deltas_df.rdd.getNumPartitions() > 10
        assert collect_multiset(deltas_df, "party_key") == Counter(
            f"K{i}" for i in range(500)
        )


def test_file_with_crlf_and_bom_is_well_formed(lake):
    path = write_landing_file(lake.landing, DAY_1, "part-0.csv", [])
    path.write_bytes(f"{HEADER}\r\n{csv_line()}\r\n".encode("utf-8-sig"))
    assert collect_multiset(lake.landing.scan(), "party_key", "problem") == {
        ("A", None): 1
    }


def test_lines_split_only_on_lf_and_only_spaces_count_as_blank(lake):
    path = write_landing_file(lake.landing, DAY_1, "part-2.volume-1.csv", [])
    path.write_bytes(
        "\n".join([" ", "\t", csv_line("A", name="x\ry"), "\t", "  \r", ""]).encode()
    )
    assert collect_multiset(
        lake.landing.deltas(), "party_key", "name", "source_file"
    ) == {
        ("A", "x\ry", "part-2.volume-1.csv"): 1,
        ("\t", None, "part-2.volume-1.csv"): 1,
    }


def test_scan_by_header_maps_columns_per_file(spark, lake):
    files = {
        "part-0.csv": [
            "\ufeff",
            '"Country",extra, PARTY_KEY ,country',
            *["SG,x,A,MY"] * 300,
            "SG,x,B",
        ],
        "part-1.csv": [csv_line("headless"), csv_line("next")],
        "part-2.csv": [HEADER],
    }
    for name, lines in files.items():
        write_landing_file(lake.landing, DAY_1, name, []).write_text(
            "\n".join(lines), "utf-8"
        )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert collect_multiset(
            lake.landing.scan_by_header(), "party_key", "country", "name", "problem"
        ) == {
            ("A", "SG", None, None): 300,
            ("B", "SG", None, "TOO_FEW_FIELDS"): 1,
            ("headless", "SG", "Test Person", None): 1,
            ("next", "SG", "Test Person", None): 1,
        }


def test_drift_detection_uses_stored_schema_of_each_batch(spark, folder):
    records_df = make_df(spark, [delta()], RECORD_SCHEMA)
    batches = {
        DAY_1: records_df.drop("dob").withColumn("email", F.lit("a@example.com")),
        DAY_2: records_df.withColumn("dob", F.col("dob").cast("string")),
        DAY_3: records_df.select(
            "source_updated_at", "party_key", *RECORD_SCHEMA.names[2:]
        ),
    }
    for day, batch_df in batches.items():
        batch_df.write.parquet((folder / f"batch_date={day}").path)
    changes_df = detect_schema_drift(read_batches_with_stored_schemas(folder)).filter(
        "change != 'KEPT'"
    )
    assert set(collect_multiset(changes_df, "batch_date", "column_name", "change")) == {
        (DAY_1, "dob", "DROPPED"),
        (DAY_1, "email", "ADDED"),
        (DAY_2, "dob", "RETYPED"),
        (DAY_3, "party_key", "MOVED"),
        (DAY_3, "source_updated_at", "MOVED"),
    }


def test_unclosed_quote_does_not_consume_next_line(lake):
    write_landing_file(
        lake.landing,
        DAY_1,
        "part-0.csv",
        [csv_line("A", name='"Jo'), csv_line("B", name='Jo"')],
    )
    assert collect_multiset(lake.landing.deltas(), "party_key") == {"A": 1, "B": 1}


def test_malformed_lines_are_detected_regardless_of_column_pruning(lake):
    write_landing_file(
        lake.landing,
        DAY_1,
        "part-0.csv",
        [csv_line("A"), csv_line("B", updated="yesterday"), "C"],
    )
    assert lake.landing.scan().dropna(subset=["problem"]).count() == 2


def test_file_metadata_reports_size_arrival_time_header_and_record_count(spark, lake):
    path = write_landing_file(lake.landing, DAY_1, "part-0.csv", valid_lines(200))
    path.write_text(" \n" * 2000 + path.read_text())
    os.utime(path, (86_400, 86_400))
    assert lake.landing.delivered_bytes() == path.stat().st_size
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert collect_multiset(lake.landing.files()) == {
            (DAY_1, "part-0.csv", at("1970-01-02"), HEADER, 200): 1
        }
    assert lake.landing.files([DAY_2]).isEmpty()


def test_restored_files_match_archived_headers_and_record_counts(
    spark, lake, awkward_tables
):
    lines_df = Tables(spark, awkward_tables).lines
    restore(lines_df, lake.landing, lines_per_piece=200)
    columns = ("batch_date", "file_name", "header_line", "record_lines")
    assert collect_multiset(lake.landing.files(), *columns) == collect_multiset(
        data_files(lines_df), *columns
    )


def test_archived_file_is_restored_line_for_line(spark, lake):
    lines = ["", HEADER, csv_line(name="Zoë"), "   ", '"odd']
    restore(archive(spark, "part-0.csv", lines), lake.landing)
    restored_path = Path(lake.landing.folder(DAY_1).path, "piece-0", "part-0.csv")
    assert restored_path.read_text("utf-8") == "\n".join(lines) + "\n"


def test_large_archived_file_is_restored_verbatim_in_chunks_and_read_as_one_file(
    spark, lake
):
    lines = [""] * 12 + ["its,own,header", *valid_lines(40)]
    restore(archive(spark, "part-0.csv", lines), lake.landing, lines_per_piece=10)
    chunks = sorted(Path(lake.landing.folder(DAY_1).path).glob("*/part-0.csv"))
    assert len(chunks) == 5
    assert "".join(chunk.read_text() for chunk in chunks).splitlines() == lines
    assert lake.landing.data_files(DAY_1) == ["part-0.csv"]
    assert collect_multiset(lake.landing.scan(), "file_name", "problem") == {
        ("part-0.csv", None): 40
    }


def test_restore_does_not_overwrite_existing_landing_file(spark, lake):
    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("delivered")])
    with pytest.raises(FileExistsError):
        restore(
            archive(spark, "part-0.csv", [HEADER, csv_line("archived")]), lake.landing
        )
    assert collect_multiset(lake.landing.deltas(), "party_key") == {"delivered": 1}


def test_restore_prevents_path_traversal_in_file_names(spark, lake):
    restore(archive(spark, "../part-0.csv", [HEADER]), lake.landing)
    assert lake.landing.root.names() == [DAY_1.isoformat()]

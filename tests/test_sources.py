"""Tests for folders, output tables, topics and CSV corpora."""

import csv
import random
import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.jobs.corpus import load_raw_files, write_clean_corpus
from moodwire.session import run_in_parallel
from moodwire.sources import folders
from moodwire.sources.corpus_csv import (
    parse_raw_records,
    read_corpus_csv,
    read_raw_files,
    write_corpus_csv,
)
from moodwire.sources.csv_records import read_records
from moodwire.sources.folders import Folder, materialize, scratch_scope
from moodwire.sources.outputs import (
    BatchLog,
    DailyTable,
    MergeOnReadTable,
    SnapshotTable,
    read_output,
    write_validated,
    write_output,
)
from moodwire.sources.topics import FileTopics, from_kafka_records, to_kafka_records
from tests.helpers import assert_same_rows, at, create_df, records
from tests.odd_tables import csv_record

EDGE_CASE_TEXTS = [
    " ",
    " lead",
    "trail ",
    "a  b",
    '"',
    '""',
    '"a"',
    'a"b',
    ",",
    "a,b",
    "\\",
    '\\"',
    "a\\",
    "\n",
    "a\nb",
    "\r",
    "a\rb",
    "a\r\nb",
    "a\r",
    "\ta",
    "#a",
    "\ufeffa",
    "a\x00b",
    "\x00",
    "a\uffffb",
    "😷é",
    "\u2028",
    "row_id,text",
    "x" * 100_000,
]


def collect_ids(df):
    return sorted(row["id"] for row in records(df))


def test_failed_write_preserves_previous_table_and_leaves_no_partial_output(
    spark, folder
):
    write_output(spark.range(2), folder)
    with pytest.raises(Exception, match="made-up failure"):
        write_output(
            spark.range(9).filter("assert_true(id < 8, 'made-up failure') IS NULL"),
            folder,
        )
    assert collect_ids(read_output(spark, folder)) == [0, 1]
    write_output(spark.range(5, 6), folder)
    assert collect_ids(read_output(spark, folder)) == [5]


def test_reading_missing_table_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        read_output(spark, folder)


@pytest.mark.parametrize("size", [0, 1, 5])
def test_write_validated_separates_accepted_and_rejected_rows(spark, folder, size):
    result = write_validated(
        spark.range(size).selectExpr("id", "if(id > 2, 'too large', NULL) AS reason"),
        folder,
    )
    assert result.accepted.columns == ["id"]
    assert (collect_ids(result.accepted), collect_ids(result.rejected)) == (
        list(range(size))[:3],
        list(range(size))[3:],
    )


def test_batch_log_ignores_duplicate_batch_ids(spark, folder):
    log = BatchLog(spark, folder, "id bigint")
    assert collect_ids(log.read()) == []
    for batch_id, start_id in ((0, 0), (1, 10), (1, 20)):
        log.append(spark.range(start_id, start_id + 1), batch_id)
    assert (collect_ids(log.read()), collect_ids(log.read(before=1))) == ([0, 10], [0])


def test_snapshot_retention_only_deletes_versions_from_current_run(spark, folder):
    SnapshotTable(spark, folder, "id bigint").write(spark.range(1), 0)
    table = SnapshotTable(spark, folder, "id bigint", keep=2)
    for batch_id in range(1, 5):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.versions.numbers() == [0, 3, 4]
    assert (
        collect_ids(table.read()),
        collect_ids(table.read(before=4)),
        collect_ids(table.read(before=0)),
    ) == ([4], [3], [])


def test_folder_does_not_delete_preexisting_directories(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    folder.publish("theirs", spark.range(1).write.parquet)
    folder.retire("theirs")
    assert folder.names() == ["theirs"]


def test_compaction_preserves_merge_on_read_results(spark, folder):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, folder, "id bigint, n bigint", sum_by_id, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.merge(
            spark.range(2).selectExpr("nullif(id, 0) AS id", "1L AS n"), batch_id
        )
        assert_same_rows(
            records(table.read()), [{"id": key, "n": batch_id + 1} for key in (None, 1)]
        )
    assert len(Folder(spark, f"{folder}/changes").names()) == 3


def test_large_merge_on_read_table_skips_compaction_for_small_changes(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("moodwire.sources.outputs._FOLDER_BYTES", 0)
    table = MergeOnReadTable(
        spark, folder, "id bigint", lambda df: df.distinct(), compact_every=1
    )
    for batch_id, size in enumerate([50_000, 1, 1]):
        table.merge(spark.range(size, numPartitions=1), batch_id)
    assert Folder(spark, f"{folder}/compacted").names() == [f"{0:012}"]


def test_daily_load_overwrites_only_affected_partitions(spark, folder):
    first_day = date(2021, 4, 5)
    second_day = date(2021, 4, 6)
    table = DailyTable(spark, folder, "id bigint, day date", "day")
    table.replace_days(
        create_df(
            spark,
            [{"id": 1, "day": first_day}, {"id": 2, "day": second_day}],
            "id bigint, day date",
        ),
        second_day,
    )
    first_day_files = table.read([first_day]).inputFiles()
    assert table.has_load(second_day) and not table.has_load(first_day)
    table.replace_days(
        create_df(spark, [{"id": 3, "day": second_day}], "id bigint, day date"),
        first_day,
    )
    assert collect_ids(table.read()) == [1, 3]
    assert table.read([first_day]).inputFiles() == first_day_files
    assert table.superseded() == [f"{folder}/{0:012}_{second_day}/part={second_day}"]


def test_scratch_space_uses_shared_checkpoint_dir(spark, tmp_path, setting):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, [write_scratch_file, write_scratch_file])
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_local_scratch_dir_is_rejected_on_cluster():
    assert folders._get_local_temp_dir("local[2]").startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders._get_local_temp_dir("yarn")


def test_file_topics_isolate_topics_and_deduplicate_batches(spark, folder):
    topics = FileTopics(spark, folder)
    messages_df = create_df(
        spark,
        [{"topic": topic, "message_id": 1, "arrived_at": at()} for topic in "aab"],
        schemas.MESSAGE_SCHEMA,
    )
    for batch_id in (0, 0, 1):
        topics.publish(messages_df, batch_id)
    topics.publish(messages_df.limit(0), 2)
    assert [topics.read(*names).count() for names in ("a", "b", "ab", "c")] == [
        4,
        2,
        6,
        0,
    ]


def test_messages_round_trip_through_kafka_records(spark):
    message = {
        "topic": "posts",
        "message_id": 3 * 2**16 + 2,
        "arrived_at": at(),
        "payload": '{"text": "é😷"}',
    }
    sent_df = to_kafka_records(create_df(spark, [message], schemas.MESSAGE_SCHEMA))
    assert sent_df.dtypes == [("topic", "string"), ("value", "binary")]
    received_df = sent_df.withColumns(
        {
            "offset": F.lit(3).cast("bigint"),
            "partition": F.lit(2),
            "timestamp": F.lit(at()),
        }
    )
    assert records(from_kafka_records(received_df)) == [message]


@pytest.mark.parametrize("last", ["50,x,y", '50,"x",y', 'too",many,fields'])
def test_unclosed_quote_does_not_affect_subsequent_records(
    spark, tmp_path, setting, last
):
    setting("spark.sql.files.maxPartitionBytes", 100)

    def read_records_after(first_line):
        (tmp_path / "raw.csv").write_text(
            "\n".join([first_line, *(f"{n},x,y" for n in range(1, 50)), last])
        )
        return {
            row
            for row in read_records(spark, str(tmp_path), 3).collect()
            if not row.is_first
        }

    # The malformed lines are synthetic. A line grouped with the first one would get a different ID.
    actual = read_records_after('0,"cut')
    assert len(actual) == 50 and actual == read_records_after("0,a,bc")


def test_record_boundaries_match_sequential_parse(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 500)
    # The malformed CSV text is synthetic.
    fragments = [
        '"',
        '"',
        ",",
        "a",
        "\n",
        "\r\n",
        ',"',
        '",',
        '\n",a,"\n',
        '\n1,"a\n\nb",c\n',
        '\n",a,b\n',
    ]
    text = "".join(random.Random(0).choices(fragments, k=6000)) + "\n"
    (tmp_path / "raw.csv").write_bytes(text.encode())
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\r\n]*+)'
    expected = [
        record.removesuffix("\r")
        for record in re.findall(
            rf"({field_pattern},{field_pattern},{field_pattern}\r?|.*)\n", text
        )
    ]
    assert sorted(
        row.csv_record for row in read_records(spark, str(tmp_path), 3).collect()
    ) == sorted(expected)


def test_corpus_csv_round_trips_and_is_readable_by_stdlib_csv(spark, folder):
    texts = [None, "", "NA", "null", *EDGE_CASE_TEXTS]
    rows = [
        {"row_id": n, "text": text, "sentiment_category": texts[-n]}
        for n, text in enumerate(texts)
    ]
    output_dir = write_corpus_csv(
        create_df(spark, rows, schemas.CORPUS).repartition(3), folder
    )
    assert_same_rows(records(read_corpus_csv(spark, output_dir)), rows)

    csv_rows = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert_same_rows(
        csv_rows,
        [
            {name: "" if value is None else str(value) for name, value in row.items()}
            for row in rows
        ],
    )


def test_corpus_csv_preserves_labels_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "corpus.csv").write_bytes(
        b",text,sentiment_category\r\n0,sad,negative\r\n"
    )
    expected = {"row_id": 0, "text": "sad", "sentiment_category": "negative"}
    assert records(read_corpus_csv(spark, str(tmp_path))) == [expected]


def test_corpus_csv_handles_mixed_line_endings_and_raises_on_malformed_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b',text,sentiment_category\n0,"a\r\nb",negative\n')
    (tmp_path / "b.csv").write_bytes(
        b',text,sentiment_category\r\n1,"a\nb",negative\r\n2,c,negative\n'
    )
    expected = [
        (0, "a\r\nb", "negative"),
        (1, "a\nb", "negative"),
        (2, "c", "negative"),
    ]
    assert sorted(read_corpus_csv(spark, str(tmp_path)).collect()) == expected
    (tmp_path / "c.csv").write_bytes(b',text,sentiment_category\n3,"cut on purpose\n')
    with pytest.raises(Exception, match="c.csv: the record is not well-formed"):
        read_corpus_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", ["45", "1MB"])
def test_valid_and_malformed_records_are_separated_regardless_of_split_size(
    spark, tmp_path, folder, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    texts = [
        "plain",
        "also plain",
        'with "quotes",\r\nand' + "\nmany lines" * 15,
        "\n",
        "last",
    ]
    valid = [
        csv_record(n, text, "negative").replace("\"['a', 'b']\"", "")
        for n, text in enumerate(texts)
    ]
    # Deliberately malformed records.
    malformed = [
        '0,"cut',
        csv_record(9, "x", "negative").replace(",x,", ',"bad"quote,'),
        '1,"cut',
    ]
    lines = [malformed[0], *valid[:3], malformed[1], valid[3], malformed[2], valid[4]]
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    result = load_raw_files(spark, f"{tmp_path}/*.csv", folder)
    actual = result.accepted.select(
        "row_id", "tweet_id", "t1", "text", "lang"
    ).collect()
    assert sorted(actual) == sorted(
        [(n, None, 0, text, "en") for n, text in enumerate(texts)] * 2
    )
    assert sorted(row["payload"] for row in records(result.rejected)) == sorted(
        malformed * 2
    )


def test_duplicate_records_in_raw_file_get_unique_ids(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(f"{csv_record(0, 'sad', 'negative')}\n" * 3)
    assert (
        len({row["record_id"] for row in records(read_raw_files(spark, str(tmp_path)))})
        == 3
    )


def test_parse_raw_records_preserves_edge_case_texts_and_maps_missing_values_to_null(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, "Na", " NA", "", "NA", "n/a", "null"]
    raw_rows = [
        {"record_id": n, "csv_record": csv_record(n, text, "nan")}
        for n, text in enumerate(texts)
    ]
    parsed = records(
        parse_raw_records(
            create_df(spark, raw_rows, schemas.TABLE_SCHEMAS["corpus_records"])
        )
    )
    assert [row["text"] for row in parsed] == texts[:-4] + [None] * 4
    assert {(row["sentiment_category"], row["reason"]) for row in parsed} == {
        (None, None)
    }


def test_raw_files_are_cleaned_and_rerun_overwrites_corpus(spark, tmp_path, folder):
    header = ",tweet_ID" + ",x" * 27
    lines = [
        header,
        csv_record(0, 'a,\n"b" #c', "very negative"),
        "1,too,short",
        csv_record(2, "d", "neutral"),
    ]
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    result = write_clean_corpus(read_raw_files(spark, f"{tmp_path}/*.csv"), folder)
    corpus = records(result.accepted)
    assert [(row["text"], row["sentiment_category"]) for row in corpus] == [
        ('a, "b" c', "negative")
    ] * 2
    assert len({row["row_id"] for row in corpus}) == 2
    assert [row["payload"].strip() for row in records(result.rejected)] == [
        "1,too,short"
    ] * 2

    write_clean_corpus(read_raw_files(spark, f"{tmp_path}/one.csv"), folder)
    assert read_output(spark, f"{folder}/corpus").count() == 1

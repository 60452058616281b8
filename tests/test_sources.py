"""Archive, CSV and streaming readers on small inputs built here."""

import gzip
import io
import os
import tarfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arbor.sources import archives as A
from arbor.sources.csv_files import read_header_csv
from arbor.sources.lines import read_line_files
from arbor.streaming import jobs as S


def make_archive(members: list[tuple[str, bytes | None]]) -> bytes:
    """A .tar.gz holding the given members; content None makes a directory."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    return gzip.compress(buf.getvalue())


@pytest.fixture()
def archives(spark):
    good = make_archive([
        ("ranking", None),
        ("ranking/train.txt", b"1 qid:1 1:0.5\r\n0 qid:1 1:0.25\n0 qid:1 1:0.25\nlast"),
        ("ranking/empty.txt", b""),
        ("../escape.txt", b"x\n"),
        ("/abs.txt", b"y\n"),
    ])
    whole = make_archive([("ranking/test.txt", b"2 qid:2 1:1\n" * 50)])
    cut = whole[: len(whole) // 2]  # a truncated archive
    rows = [(1, "a.tar.gz", good), (2, "b.tar.gz", cut)]
    return spark.createDataFrame(rows, "archive_id long, path string, content binary")


def test_member_lines_skip_unsafe_empty_and_broken(archives):
    lines = A.member_lines(archives).orderBy("line_no").collect()
    assert [(r.member, r.line_no, r.line) for r in lines] == [
        ("ranking/train.txt", 1, "1 qid:1 1:0.5\r"),
        ("ranking/train.txt", 2, "0 qid:1 1:0.25"),
        ("ranking/train.txt", 3, "0 qid:1 1:0.25"),
        ("ranking/train.txt", 4, "last"),
    ]


def test_lines_come_in_batches(monkeypatch):
    monkeypatch.setattr(A, "BATCH_LINES", 7)
    content = make_archive([("ranking/test.txt", b"2 qid:2 1:1\n" * 50)])
    batch = pa.RecordBatch.from_pylist([{"archive_id": 1, "path": "a", "content": content}])
    assert [b.num_rows for b in A._lines_kernel(iter([batch]))] == [7] * 7 + [1]


def test_inventory_and_quarantine(archives):
    entries = A.read_entries(archives)
    inv = {(r.archive_id, r.member): r for r in A.inventory(entries).collect()}
    assert inv[(1, "ranking")].kind == "dir" and inv[(1, "ranking")].n_lines is None
    assert inv[(1, "ranking/empty.txt")].n_lines == 0
    assert inv[(1, "ranking/train.txt")].n_lines == 4
    assert inv[(1, "../escape.txt")].unsafe and inv[(1, "/abs.txt")].unsafe
    assert inv[(2, None)].kind == "broken" and not inv[(2, None)].unsafe
    quarantined = {(r.archive_id, r.member) for r in A.quarantine(entries).collect()}
    assert quarantined == {(1, "../escape.txt"), (1, "/abs.txt"), (2, None)}


def test_header_csv_round_trip(spark, scratch):
    # Quoted commas and quotes, kept spaces, empty fields as nulls.
    text = (
        "month,day_of_month,day_of_week,dep_time,unique_carrier,origin,dest,distance,dep_delayed_15min\n"
        'c-1,c-2,c-3,1745, AA,"A,B","say ""hi""",640,Y\n'
        "c-1,,c-3,,ZZ,AAA,BBB,,\n"
    )
    with open(os.path.join(scratch, "train-000.csv"), "w") as fh:
        fh.write(text)
    rows = read_header_csv(spark, scratch).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2]
    first, second = rows
    assert (first.unique_carrier, first.origin, first.dest, first.dep_time, first.distance) == (
        " AA", "A,B", 'say "hi"', 1745, 640)
    assert second.day_of_month is None and second.dep_time is None and second.dep_delayed_15min is None
    assert first.source_file == "train-000.csv"


def test_line_stream_restart_writes_each_line_once(spark, scratch):
    good = ",".join(["1.0"] + ["0.5"] * 28)
    lines = [(i, "a", i, good if i % 3 else "junk") for i in range(1, 31)]
    schema = "line_id long, source_file string, line_no long, line string"
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    for part in (lines[:15], lines[15:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        S.parse_collider_lines(stream, sink, checkpoint).awaitTermination()
    parsed = S.read_batches(spark, f"{sink}/parsed", "line_id long").select("line_id").collect()
    bad = S.read_batches(spark, f"{sink}/quarantine", "line_id long").select("line_id").collect()
    assert sorted(r[0] for r in parsed) == [i for i in range(1, 31) if i % 3]
    assert sorted(r[0] for r in bad) == [i for i in range(1, 31) if i % 3 == 0]


def test_line_numbers_of_split_files(spark, scratch):
    # Small blocks: the file is read by many tasks.  Carriage returns don't end lines.
    lines = [f"{i}\r{'x' * (i % 50)}" for i in range(4000)]
    for name, end in (("a.txt", "\n"), ("b.txt", "")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("\n".join(lines) + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        read = read_line_files(spark, scratch)
        assert read.rdd.getNumPartitions() > 10
        found = sorted(tuple(r) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(name, i, line) for name in ("a.txt", "b.txt") for i, line in enumerate(lines, 1)]


def test_csv_records_that_span_lines(spark, scratch):
    text = 'month,origin\nc-1,"A\nB"\nc-2,CC\nc-3,"say ""hi""\n\n,to all"\nc-4,"D"\n'
    with open(os.path.join(scratch, "train-0.csv"), "w") as f:
        f.write(text)
    rows = read_header_csv(spark, scratch, "month string, origin string").orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "c-1", "A\nB"), (2, "c-2", "CC"), (3, "c-3", 'say "hi"\n\n,to all'), (4, "c-4", "D")]

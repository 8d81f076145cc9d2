"""Feed lines, text-file reading and the streaming jobs' restart behaviour.

The feed lines below are made up for the tests, including deliberately
broken ones (wrong field counts, an over-long field, a repeated header).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from starloom.plans import feed_jobs, history
from starloom.plans.load import HEADER, classified_feed
from starloom.plans.model import STAGED_FIELDS
from starloom.sources.feed import accepted_rows, read_delimited, rejected_lines
from starloom.streaming import jobs as streaming
from starloom.streaming.partials import file_stream, run_stream

GOOD = "\t".join(["7", "Doe, Jane", "F", "01/02/2020", "3", "Clerk", "Admin", "First Shift", "Full-time",
                  "Single", "05/03/1990", "National", "Group A", "1 234,56", "01/01/1900", "1", "Active", ""])


def lines_frame(spark, lines, file="feed/2022-01-01/employees_000.txt"):
    rows = [(i + 1, file, dt.date(2022, 1, 1), dt.datetime(2022, 1, 2, 3, 0), i + 1, line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id long, source_file string, snapshot_date date, received_at timestamp, line_no int, line string"
    )


def test_lines_are_classified_by_position_and_field_count(spark):
    lines = [
        "\ufeff" + HEADER + "\r",
        GOOD + "\r",
        "",
        "\r",
        GOOD.replace("Doe, Jane", "Quote \"x\"") + "\r",
        "\t".join(GOOD.split("\t")[:17]),
        GOOD + "\textra",
        GOOD.replace("Clerk", "x" * 1001),
        HEADER,
        "   ",
    ]
    c = classified_feed(lines_frame(spark, lines))
    kinds = [r.kind for r in c.orderBy("line_no").collect()]
    assert kinds == ["header", "data", "blank", "blank", "data", "reject", "reject", "reject", "data", "reject"]
    ok = accepted_rows(c, STAGED_FIELDS).orderBy("line_no").collect()
    assert ok[0].employee_name == "Doe, Jane" and ok[0].termination_reason is None
    assert ok[1].employee_name == 'Quote "x"'
    assert ok[2].emp_id == "EmpID"
    rej = {r.line_no: (r.reason, r.field_count, r.file_failed) for r in rejected_lines(c, 10).collect()}
    assert rej == {6: ("field_count", 17, False), 7: ("field_count", 19, False), 8: ("too_long", 18, False),
                   10: ("field_count", 1, False)}


def test_read_delimited_round_trips_accepted_lines(spark):
    folder = tempfile.mkdtemp(prefix="feed-text-")
    path = os.path.join(folder, "employees_000.txt")
    second = GOOD.replace("7", "8", 1).replace("Admin", "Sales ")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + GOOD + "\n" + second + "\n" + "\t".join(GOOD.split("\t")[:17]) + "\n")
    df = read_delimited(spark, path, STAGED_FIELDS).collect()
    good = sorted((r for r in df if r._corrupt_record is None), key=lambda r: r.emp_id)
    assert [r.emp_id for r in good] == ["7", "8"]
    assert good[1].department_desc == "Sales " and good[0].salary == "1 234,56"
    assert good[0].termination_reason is None
    assert sum(1 for r in df if r._corrupt_record is not None) == 1


def test_stream_file_quality_matches_batch_summary_and_survives_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quality-")
    first = {r.source_file: r for r in streaming.stream_file_quality(spark, sf0001, root=root).collect()}
    again = {r.source_file: r for r in streaming.stream_file_quality(spark, sf0001, root=root).collect()}
    assert first == again
    summary = {r.source_file: r for r in feed_jobs.feed_file_summary(spark, sf0001).collect()}
    assert set(first) == set(summary)
    for f, r in first.items():
        assert (r.data_lines, r.rejected_lines, r.load_allowed) == (
            summary[f].data_lines, summary[f].rejected_lines, summary[f].load_allowed)


def test_stream_staged_headcount_equals_batch_trend(spark, sf0001):
    streamed = sorted(tuple(r) for r in streaming.stream_staged_headcount(spark, sf0001).collect())
    batch = sorted(tuple(r) for r in history.monthly_headcount_trend(spark, sf0001).collect())
    assert streamed == batch


def test_repeated_lines_brute_force(spark):
    lines = [HEADER, GOOD, GOOD, "", GOOD + "\r", "x\ty", HEADER, "x\ty\r", "z"]
    got = {(r.line, r.occurrences, r.first_line_no) for r in feed_jobs.repeated_lines(
        classified_feed(lines_frame(spark, lines))).collect()}
    seen = {}
    for no, line in enumerate(lines, start=1):
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        seen.setdefault(text, []).append(no)
    expected = {(t, len(nos), nos[0]) for t, nos in seen.items() if len(nos) > 1}
    assert got == expected


def test_small_files_share_a_batch(spark, tmp_path):
    spark.range(0, 40, 1, 4).write.parquet(f"{tmp_path}/numbers")

    def batches(name, **size):
        seen = []
        stream = file_stream(spark, f"{tmp_path}/numbers", spark.range(1).schema, **size)
        run_stream(stream, lambda batch, _: seen.append(batch.count()), f"{tmp_path}/{name}")
        return seen

    assert batches("together") == [40]
    assert batches("apart", batch_bytes=1) == [10] * 4

"""Quality of delivered files from what several batches of their lines left."""

from __future__ import annotations

import datetime as dt

from starloom.streaming.jobs import FILE_COUNTS, LINE_COUNTS, file_quality
from starloom.streaming.partials import write_partial


def test_first_lines_are_found_across_batches_without_a_sort(spark, tmp_path, capsys):
    root, day = f"{tmp_path}/quality", dt.date(2022, 1, 1)
    # Made-up lines: the header's text comes back as data, and another text comes twice.
    batches = [[("a", b"x", 2, 7, "data"), ("a", b"y", 1, 9, "data")], [("a", b"x", 0, 1, "header"), ("a", b"y", 1, 4, "data")]]
    for n, texts in enumerate(batches):
        write_partial(spark.createDataFrame([("a", day, sum(t[2] for t in texts), 6)], FILE_COUNTS), f"{root}/files", n)
        write_partial(spark.createDataFrame(texts, LINE_COUNTS), f"{root}/lines", n)
    quality = file_quality(spark, root)
    assert [tuple(r) for r in quality.collect()] == [("a", day, 4, 12, False, 3)]
    quality.explain()  # the text that belongs to a minimum can only be found by sorting
    assert "min_by" not in capsys.readouterr().out

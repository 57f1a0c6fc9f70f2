"""Alarms for incomplete feed files, however the two streams are split and ordered."""

import datetime as dt

import pytest

from folio.streaming import feed_stream, file_alarms

DAY = dt.datetime(2026, 10, 1)
# Made-up files: declared lines and the hours after publication at which lines arrive.
FILES = {1: (3, [1, 2, 3]), 2: (3, [1, 2]), 3: (2, [1, 6]), 4: (0, []), 5: (2, [1, 1, 4, 5]), 6: (1, [30])}
UNANNOUNCED = 9


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def write(spark, scratch, files, lines):
    """Store the given batches as one Parquet folder each."""
    for i, batch in enumerate(files):
        spark.createDataFrame([(f, f"f{f}", at(0), FILES[f][0]) for f in batch], file_alarms.FILE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/files/{i}")
    for i, batch in enumerate(lines):
        spark.createDataFrame([(n, f, n, at(h), "") for n, (f, h) in enumerate(batch)], feed_stream.LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/lines/{i}")


def follow(spark, scratch):
    file_alarms.incomplete_file_stream(
        file_alarms.file_stream(spark, f"{scratch}/files/*", f"{scratch}/files", 1),
        feed_stream.feed_line_stream(spark, f"{scratch}/lines/*", f"{scratch}/lines", 1), f"{scratch}/table", f"{scratch}/checkpoint")


ALL_LINES = sorted(((f, h) for f, (_, hours) in FILES.items() for h in hours), key=lambda line: line[1])


@pytest.mark.parametrize("files, lines", [
    ([list(FILES)], [ALL_LINES + [(UNANNOUNCED, 2)]]),
    ([[6, 5], [4, 3], [2, 1]], [ALL_LINES[i::4] for i in (3, 0, 2, 1)] + [[(UNANNOUNCED, 2)]]),
])
def test_final_rows(spark, scratch, files, lines):
    write(spark, scratch, files, lines)
    follow(spark, scratch)
    found = {r.file_id: (r.lines_in_time, r.complete_at, r.alarm) for r in file_alarms.read_file_alarms(spark, f"{scratch}/table", ended=True).collect()}
    assert found == {1: (3, at(3), False), 2: (2, None, True), 3: (1, at(6), True), 4: (0, at(0), False), 5: (3, at(1), False),
                     6: (0, at(30), True), UNANNOUNCED: (None, None, True)}


def test_alarm_needs_no_further_line_of_the_file(spark, scratch):
    """File 2 stays silent; the others' lines and a later announcement move time on."""
    write(spark, scratch, [[1, 2]], [[(1, 1), (2, 1)]])
    follow(spark, scratch)
    alarms = lambda: {r.file_id: r.alarm for r in file_alarms.read_file_alarms(spark, f"{scratch}/table").collect()}
    assert alarms() == {1: None, 2: None}
    spark.createDataFrame([(7, "f7", at(10), 1)], file_alarms.FILE_SCHEMA).write.parquet(f"{scratch}/files/later")
    spark.createDataFrame([(8, 1, 1, at(2), ""), (9, 1, 2, at(9), "")], feed_stream.LINE_SCHEMA).write.parquet(f"{scratch}/lines/later")
    follow(spark, scratch)
    assert alarms() == {1: True, 2: True, 7: None}

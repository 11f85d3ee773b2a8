"""The snapshot and daily counts kept from a status log: late and repeated rows, replays, and restarts after a stop."""

import datetime as dt

import pytest

from tallyhire.streaming import snapshot as S

T = dt.datetime

# Made-up status changes; candidate 2 was merged into 1.
FIRST = [(1, 1, 5000, T(2025, 1, 2, 9), 0, 400, T(2025, 1, 2, 9)),
         (2, 1, 5000, T(2025, 1, 9, 9), 400, 650, T(2025, 1, 9, 9))]
LATE = [(3, 2, 5000, T(2025, 1, 5, 9), 400, 500, T(2025, 3, 1, 9)),   # late, under the merged id
        (2, 1, 5000, T(2025, 1, 9, 9), 400, 650, T(2025, 1, 9, 9)),   # an earlier row again
        (4, 7, 1, T(2025, 1, 2, 11), 0, 400, T(2025, 3, 1, 9))]
AFTER_FIRST = {(1, 5000, T(2025, 1, 2, 9), None, None, None, T(2025, 1, 9, 9), 650)}
AFTER_LATE = {(1, 5000, T(2025, 1, 2, 9), T(2025, 1, 5, 9), None, None, T(2025, 1, 9, 9), 650),
              (7, 1, T(2025, 1, 2, 11), None, None, None, None, 400)}


def _log(spark, rows):
    return spark.createDataFrame(rows, S.STATUS_LOG_SCHEMA)


@pytest.fixture(scope="module")
def merges(spark):
    from tallyhire.plans.staging import candidate_merges

    return candidate_merges(spark.createDataFrame(
        [(1, "1", T(2024, 1, 1), T(2024, 1, 1), None, None), (2, "0", T(2024, 1, 1), T(2024, 1, 1), 1, T(2024, 2, 1))],
        "candidate_id bigint, can_relocate string, date_created timestamp_ntz, date_modified timestamp_ntz, "
        "merged_into_id bigint, merged_at timestamp_ntz"))


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_batches_in_any_order_and_replays(spark, tmp_path, merges):
    for name, order in (("forth", [(1, FIRST), (2, LATE)]), ("back", [(2, LATE), (1, FIRST)])):
        folder = str(tmp_path / name)
        assert _rows(S.read_snapshot(spark, folder)) == set()
        assert all(S.merge_status_batch(folder, i, _log(spark, rows), merges) for i, rows in order)
        assert not S.merge_status_batch(folder, 2, _log(spark, LATE), merges)
        assert _rows(S.read_snapshot(spark, folder)) == AFTER_LATE


def test_a_batch_stopped_while_it_was_written_is_applied_again(spark, tmp_path, merges):
    folder = str(tmp_path / "table")
    S.merge_status_batch(folder, 1, _log(spark, FIRST), merges)
    # some files of the second batch are there, but not the mark of a complete write
    rows = S._milestones(_log(spark, LATE[:1]), merges)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/batch=2")
    assert S.merge_status_batch(folder, 2, _log(spark, LATE), merges)
    assert _rows(S.read_snapshot(spark, folder)) == AFTER_LATE


def test_streams_go_on_where_they_stopped(spark, tmp_path, merges):
    landing, table, counts = (str(tmp_path / x) for x in ("landing", "table", "counts"))

    def run():
        return (_rows(S.run_snapshot_stream(spark, f"{landing}/*", merges, table, f"{table}-progress", 1)),
                _rows(S.run_daily_counts_stream(spark, f"{landing}/*", counts, f"{counts}-progress", 1)))

    _log(spark, FIRST).coalesce(1).write.parquet(f"{landing}/a")
    day = dt.date(2025, 1, 2)
    assert run() == (AFTER_FIRST, {(day, 400, 1), (dt.date(2025, 1, 9), 650, 1)})
    _log(spark, LATE).coalesce(1).write.parquet(f"{landing}/b")
    expected = AFTER_LATE, {(day, 400, 2), (dt.date(2025, 1, 5), 500, 1), (dt.date(2025, 1, 9), 650, 1)}
    assert run() == expected
    assert run() == expected  # nothing new


def test_a_micro_batch_that_failed_runs_again(spark, tmp_path, monkeypatch):
    landing, counts = str(tmp_path / "landing"), str(tmp_path / "counts")
    _log(spark, FIRST).coalesce(1).write.parquet(f"{landing}/a")
    store = S._store

    def stored_then_stopped(*args):
        store(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(S, "_store", stored_then_stopped)
    with pytest.raises(Exception, match="stopped"):
        S.run_daily_counts_stream(spark, f"{landing}/*", counts, f"{counts}-progress")
    monkeypatch.setattr(S, "_store", store)
    assert _rows(S.run_daily_counts_stream(spark, f"{landing}/*", counts, f"{counts}-progress")) == {
        (dt.date(2025, 1, 2), 400, 1), (dt.date(2025, 1, 9), 650, 1)}

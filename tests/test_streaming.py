"""Streaming jobs: a stopped stream resumes without losing or doubling rows."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epiquery.plans import country as C
from epiquery.streaming import country as stream
from epiquery.streaming.country import merge_batch, run_country_stream, streamed_current_rows, streamed_daily_deltas


def _cut(table_path: str, time_col: str, out: str, parts: int) -> list[str]:
    data = pq.read_table(table_path).sort_by(time_col)
    edges = [round(i * data.num_rows / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        f = os.path.join(out, f"batch-{i:03d}.parquet")
        pq.write_table(data.slice(edges[i], edges[i + 1] - edges[i]), f)
        files.append(f)
    return files


def test_country_stream_resumes(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    src = tmp_path / "src"
    staged.mkdir()
    src.mkdir()
    files = _cut(f"{odd}/country_days.parquet", "ingested_at", str(staged), 4)
    schema = spark.read.parquet(f"{odd}/country_days.parquet").schema
    root = str(tmp_path / "out")
    # First run sees two files, then stops; the second run sees the rest.
    for f in files[:2]:
        os.link(f, src / os.path.basename(f))
    run_country_stream(spark, str(src), schema, root)
    for f in files[2:]:
        os.link(f, src / os.path.basename(f))
    run_country_stream(spark, str(src), schema, root)
    # A third run with nothing new changes nothing.
    run_country_stream(spark, str(src), schema, root)

    cur = streamed_current_rows(spark, root, schema.fieldNames())
    want = C.current_rows_job(spark, odd)
    assert cur.count() == want.count()
    assert cur.exceptAll(want).count() == 0 and want.exceptAll(cur).count() == 0
    deltas = streamed_daily_deltas(spark, root)
    ref = C.daily_deltas_job(spark, odd)
    assert deltas.exceptAll(ref).count() == 0 and ref.exceptAll(deltas).count() == 0


def test_merging_a_batch_twice_changes_nothing(spark, odd, tmp_path):
    days = spark.read.parquet(f"{odd}/country_days.parquet")
    first = days.where("ingested_at < timestamp_ntz'2021-01-01 00:00:00'")
    rest = days.where("ingested_at >= timestamp_ntz'2021-01-01 00:00:00'")
    root = str(tmp_path / "out")
    merge_batch(spark, first, root)
    merge_batch(spark, rest, root)
    once = streamed_current_rows(spark, root, days.columns).collect()
    merge_batch(spark, rest, root)
    merge_batch(spark, first, root)
    twice = streamed_current_rows(spark, root, days.columns)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once))
    want = C.current_rows_job(spark, odd)
    assert twice.exceptAll(want).count() == 0 and want.exceptAll(twice).count() == 0


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_area_ids_of_digits_stay_text(spark, odd, tmp_path):
    days = spark.read.parquet(f"{odd}/country_days.parquet")
    area = days.first()["area_id"]
    digits = days.where(days.area_id == area).withColumn("area_id", F.lit("00401234"))
    root = str(tmp_path / "out")
    merge_batch(spark, digits, root)
    once = _sorted(streamed_current_rows(spark, root, days.columns))
    merge_batch(spark, digits, root)
    assert _sorted(streamed_current_rows(spark, root, days.columns)) == once == _sorted(C.current_rows(digits))


@pytest.mark.parametrize("step", ["daily_deltas", "map_frames", "publish"])
def test_a_merge_stopped_at_any_step_changes_nothing(spark, odd, tmp_path, monkeypatch, step):
    days = spark.read.parquet(f"{odd}/country_days.parquet")
    early = days.where("ingested_at < timestamp_ntz'2021-01-01 00:00:00'")
    root = str(tmp_path / "out")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for batch, before in ((early, None), (days, C.current_rows(early))):
        with monkeypatch.context() as patched:
            patched.setattr(stream, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                merge_batch(spark, batch, root)
        if before is not None:
            assert _sorted(streamed_current_rows(spark, root, days.columns)) == _sorted(before)
        merge_batch(spark, batch, root)
    assert _sorted(streamed_current_rows(spark, root, days.columns)) == _sorted(C.current_rows(days))
    assert _sorted(streamed_daily_deltas(spark, root)) == _sorted(C.daily_deltas(C.current_rows(days)))

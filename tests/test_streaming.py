"""Streaming jobs: restarts neither lose nor repeat rows; ends equal batch."""

import datetime as dt
import os
import threading
import time
from chartlake.schema import CHART_ROWS_SCHEMA
from chartlake.streaming.ingest import ingest_new_files
from fixtures import write


def land(folder, name, text, stamp):
    path = write(folder, name, text)
    os.utime(path, (stamp, stamp))


def test_ingest_restart_and_rewrites(spark, scratch_dir):
    folder, target, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    now = time.time() - 1000
    names = ["a.csv", "B.CSV", "f.tar.csv", "my file.csv", "c.csv.temp", "d.txt", "csv", "_e.csv", ".csv"]
    for i, name in enumerate(names):
        land(folder, name, f"img,title\n/b/{i}.jpg,T{i}\n", now + i)
    first = ingest_new_files(spark, folder, target, ckpt)
    assert sorted(r.source_file for r in first.collect()) == ["B.CSV", "a.csv", "f.tar.csv", "my file.csv"]
    assert ingest_new_files(spark, folder, target, ckpt).count() == 4
    land(folder, "a.csv", "img,title\n/b/rewritten.jpg,R\n/b/again.jpg,R\n", now + 100)
    land(folder, "g.csv", "IMG,TITLE\n/b/g.jpg,G\n", now + 101)
    final = ingest_new_files(spark, folder, target, ckpt)
    assert final.count() == 5
    assert {r.img for r in final.collect()} == {"/b/0.jpg", "/b/1.jpg", "/b/2.jpg", "/b/3.jpg", "/b/g.jpg"}


def test_many_landed_files_are_listed_by_few_tasks(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    files = 4 * cores + 60
    for i in range(files):
        land(f"{scratch_dir}/in", f"{i}.csv", f"img,title\n/b/{i}.jpg,T{i}\n", time.time() - 1000)
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(key), []
    ended = threading.Event()

    def watch():
        tracker = spark.sparkContext.statusTracker()
        while not ended.wait(0.005):
            seen.extend(info.numTasks for stage in tracker.getActiveStageIds() if (info := tracker.getStageInfo(stage)))

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        assert ingest_new_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt").count() == files
    finally:
        ended.set()
        watcher.join()
    assert seen and max(seen) <= 4 * cores
    assert spark.conf.get(key) == before


def test_many_landed_files_are_written_by_few_tasks(spark, scratch_dir):
    few = 4 * spark.sparkContext.defaultParallelism
    for i in range(few + 20):
        land(f"{scratch_dir}/in", f"{i}.csv", f"img,title\n/b/{i}.jpg,T{i}\n", time.time() - 1000)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16b")
    try:
        assert ingest_new_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt").count() == few + 20
    finally:
        spark.conf.set(size, before)
    assert len([name for name in os.listdir(f"{scratch_dir}/out") if name.endswith(".parquet")]) <= few


def chart_row(img, landed, last_update, total, year=2010, source="f.csv"):
    values = dict(
        img=img, title=f"T{img}", console="PC", genre="Action", publisher="P", developer="D",
        critic_score=None, total_sales=total, na_sales=None, jp_sales=None, pal_sales=None,
        other_sales=None, release_date=None if year is None else dt.date(year, 1, 1),
        last_update=last_update, source_file=source, landed_at=landed,
    )
    return tuple(values[f.name] for f in CHART_ROWS_SCHEMA)


def sightings():
    # Invented sightings: refreshed rows, an older refresh landing late, ties
    # in landing time, repeats and rows without refresh dates.
    t = [dt.datetime(2024, 1, d, 12, 0, 0) for d in range(1, 9)]
    d = [dt.date(2020, 1, k) for k in range(1, 9)]
    return [
        [chart_row("a", t[0], d[1], 1.0), chart_row("b", t[0], None, 2.0, None), chart_row("c", t[0], d[0], 0.5)],
        [chart_row("a", t[1], d[3], 1.5), chart_row("a", t[1], d[0], 1.1, source="g.csv"), chart_row("b", t[1], d[2], 2.5)],
        [chart_row("a", t[1], None, 1.2, source="h.csv"), chart_row("a", t[2], d[2], 0.7), chart_row("c", t[2], None, 0.1)],
        [chart_row("b", t[3], d[1], 3.0, 2011), chart_row("b", t[3], d[1], 3.0, 2011), chart_row("c", t[4], d[5], 0.2)],
    ]


def stage(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        df = spark.createDataFrame(rows, CHART_ROWS_SCHEMA).coalesce(1)
        part = f"{folder}/tmp-{i}"
        df.write.parquet(part)
        name = [n for n in os.listdir(part) if n.endswith(".parquet")][0]
        os.rename(f"{part}/{name}", f"{folder}/batch-{i}.parquet")
        os.utime(f"{folder}/batch-{i}.parquet", (time.time() - 100 + i, time.time() - 100 + i))


def brute_late(rows):
    out = []
    for r in rows:
        img, landed, upd = r[0], r[15], r[13]
        earlier = [o[13] for o in rows if o[0] == img and o[15] < landed and o[13] is not None]
        if earlier and (upd is None or upd < max(earlier)):
            out.append((img, r[14], landed.isoformat(), None if upd is None else upd.isoformat(), max(earlier).isoformat()))
    return out

"""The published changes to alert pieces: they end in the pieces of the whole topic, and a retried batch adds none."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare
from furrow.plans import streams as plans
from furrow.streaming import jobs
from test_streams import split_topic, stage


def settled(changes):
    order = Window.partitionBy("sensor_id", "piece_start").orderBy(F.desc("change"))
    last = changes.withColumn("_n", F.row_number().over(order)).where("_n = 1 and not removed")
    return last.select("sensor_id", "piece_start", "piece_end", "readings", "max_temperature", "min_humidity")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_changes_are_the_pieces(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(settled(plans.alert_episode_changes(spark, data_dir)), plans.ALERT_PIECES_SQL, data_dir)
    assert ok, message


def test_changes_over_batches_and_a_retry(spark, sf001, scratch):
    parts = split_topic(spark, sf001, "sensor_telemetry", f"{scratch}/parts", parts=4)
    topic, paths = f"{scratch}/topic", jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    stage(spark, parts, topic)
    jobs.alert_episodes(spark, topic, paths, max_files_per_trigger=1)
    read = lambda: jobs.episode_changes(spark, paths).withColumnsRenamed({"episode_start": "piece_start", "episode_end": "piece_end"}).drop("batch_id")
    before = read().collect()
    commits = sorted((int(f) for f in os.listdir(f"{paths.state('episodes')}/commits") if f.isdigit()))
    # The last batch's commit is taken away, as if the job had died between its output and the commit.
    os.makedirs(f"{scratch}/lost")
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(source := f"{paths.state('episodes')}/commits/{name}"):
            shutil.move(source, f"{scratch}/lost/{name}")
    jobs.alert_episodes(spark, topic, paths, max_files_per_trigger=1)
    assert len(os.listdir(f"{paths.sink('episodes')}/batch_id={commits[-1]}")) == 2
    assert sorted(map(str, read().collect())) == sorted(map(str, before))
    changes = read()
    keys = ["sensor_id", "piece_start"]
    firsts = changes.groupBy(*keys).agg(F.min_by("removed", "change").alias("removed"), F.count("*").alias("n"), F.countDistinct("change").alias("d"))
    assert firsts.where("removed or n != d").count() == 0 and changes.where("removed").count() > 0
    ok, message = compare(settled(changes), plans.ALERT_PIECES_SQL, sf001)
    assert ok, message

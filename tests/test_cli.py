"""The command-line runner."""

import os
import tempfile

from depthflow.__main__ import available, main


def test_every_plan_query_is_listed():
    names = set(available())
    assert {"tumbling_depth", "windowed_depth", "alert_upsert", "book_resends"} <= names
    assert "level_rows" in names and "main" not in names


def test_run_writes_the_result(spark, data_root, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "depth")
    assert main(["run", "tumbling_depth", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "tumbling_depth" in capsys.readouterr().out


def test_live_commands_carry_frames_through_the_topic_into_both_stores(spark, data_root):
    root = tempfile.mkdtemp(prefix="live-")
    topic = ["--topic-folder", f"{root}/topic", "--drain"]
    assert main(["relay", "--frames", f"{data_root}/sf0.001/feed_frames.parquet",
                 "--checkpoint", f"{root}/ck-relay", *topic]) == 0
    for job in ("alerts", "depth"):
        assert main([job, "--store", f"{root}/{job}", "--checkpoint", f"{root}/ck-{job}", *topic]) == 0
    assert spark.read.parquet(f"{root}/alerts").where("bids_q > 100000 OR asks_q > 100000").count() > 0
    assert spark.read.parquet(f"{root}/depth").select("window.start").distinct().count() > 0
    assert main(["both", "--store", f"{root}/alerts2", "--window-store", f"{root}/depth2",
                 "--checkpoint", f"{root}/ck-both", *topic]) == 0
    for one, other in (("alerts", "alerts2"), ("depth", "depth2")):
        assert spark.read.parquet(f"{root}/{one}").count() == spark.read.parquet(f"{root}/{other}").count()
    assert main(["depth", "--window", "2 minutes", "--slide", "1 minute", "--by", "lastUpdateId",
                 "--store", f"{root}/sliding", "--checkpoint", f"{root}/ck-sliding", *topic]) == 0
    assert spark.read.parquet(f"{root}/sliding").where("lastUpdateId IS NOT NULL").count() > 0
    assert main(["notices", "--store", f"{root}/notices", "--checkpoint", f"{root}/ck-notices", *topic]) == 0
    assert spark.read.parquet(f"{root}/notices").where("notice = 'ended'").count() > 0
    assert main(["clean", "--store", f"{root}/quarantine", "--clean-folder", f"{root}/clean",
                 "--checkpoint", f"{root}/ck-clean", *topic]) == 0
    assert spark.read.parquet(f"{root}/clean").count() > 0 and spark.read.parquet(f"{root}/quarantine").count() > 0
    assert main(["lost", "--frames", f"{data_root}/sf0.001/feed_frames.parquet", "--store", f"{root}/lost",
                 "--checkpoint", f"{root}/ck-lost", *topic]) == 0
    assert spark.read.parquet(f"{root}/lost").count() == 0

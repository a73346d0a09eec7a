"""The command-line runner lists and runs jobs; the session helpers pick shared folders."""

import os

from plinth.__main__ import jobs, main
from plinth.session import RECOMMENDED_CONF, recommended_builder, run_dir, work_root


def test_cli_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "spatial_point_count" in listed and "tagged_equijoin" in listed
    assert set(listed) == set(jobs())


def test_cli_runs_a_job(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    main(["column_bounds_amount", folder, "--show", "1"])
    out = capsys.readouterr().out
    assert "lo" in out and "hi" in out


def test_recommended_builder_sets_adaptive_execution():
    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, key, value):
            self.conf[key] = value
            return self

    rec = recommended_builder(Recorder(), shuffle_partitions=4000)
    assert rec.conf["spark.sql.adaptive.enabled"] == "true"
    assert rec.conf["spark.sql.shuffle.partitions"] == "4000"
    assert set(RECOMMENDED_CONF) <= set(rec.conf)


def test_run_folders_are_new_and_under_the_work_root(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark))

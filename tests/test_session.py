"""The shared checkpoint folder of a real session built with and without the setting."""

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Runs in a process of its own, as a process holds one session. Prints the folder twice.
JOB = """
import sys
from shelfscope.session import build_session, checkpoint_root, scratch_dir
spark = build_session("local[1]", conf=dict(pair.split("=", 1) for pair in sys.argv[1:]))
assert spark.range(3).count() == 3
first, second = checkpoint_root(spark), scratch_dir(spark, "job")
assert spark.range(3).checkpoint().count() == 3 and scratch_dir(spark, "job") != second
print("FOLDER", first, second)
"""


@pytest.mark.parametrize("setting", [None, "spark.checkpoint.dir"])
def test_checkpoints_with_and_without_the_setting(tmp_path, setting):
    conf = [f"spark.sql.warehouse.dir={tmp_path}/warehouse"] + ([f"{setting}={tmp_path}/shared"] if setting else [])
    env = os.environ | {"PYTHONPATH": os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])}
    ran = subprocess.run([sys.executable, "-c", JOB, *conf], env=env, cwd=tmp_path, capture_output=True, text=True)
    assert ran.returncode == 0, ran.stderr[-2000:]
    first, second = ran.stdout.rpartition("FOLDER")[2].split()
    if setting:
        assert first == f"{tmp_path}/shared"
    assert second.startswith(first.rstrip("/")) or "/shelfscope/job-" in second

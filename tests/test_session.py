"""A local session without a configured checkpoint folder gets one of its own."""

import os
import subprocess
import sys


def test_checkpoint_folder_when_unset(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from essflow.session import ensure_checkpoint_dir\n"
        "from essflow.operators.joins import join_small\n"
        "first = ensure_checkpoint_dir(spark)\n"
        "assert first == ensure_checkpoint_dir(spark)\n"
        "assert spark.sparkContext.getCheckpointDir() is not None\n"
        "print('rows', join_small(spark.range(10), spark.range(5), ['id']).count())\n"
    ) % repo
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows 5" in done.stdout

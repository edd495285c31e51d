"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from compare import data_dir


def test_cli_runs_a_job(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run(
        [sys.executable, "-m", "essflow", "latest_channel", data_dir("sf0.001"), str(out)],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.num_rows > 0
    assert table.column_names[:4] == ["family", "table_name", "data_type", "station_id"]


def test_cli_rejects_unknown_job(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run([sys.executable, "-m", "essflow", "no_such_job", "x", "y"], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode != 0


def test_streaming_cli_reads_a_stored_topic(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    topic = tmp_path / "topic"
    topic.mkdir()
    pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/reading_feed.parquet"), topic / "part.parquet")
    done = subprocess.run([sys.executable, "-m", "essflow.streaming", "reading", str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                           "--topic-files", str(topic), "--once"], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(str(tmp_path / "out" / "readings")).num_rows > 0

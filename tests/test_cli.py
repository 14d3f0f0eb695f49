"""The command line runs the file-to-file jobs and fails loudly."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=str(REPO), SPARK_LOCAL_IP="127.0.0.1")
    return subprocess.run([sys.executable, "-m", "linetally", *args], capture_output=True,
                          env=env, timeout=300, check=False)


def test_cli_word_count_and_errors(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"b a\r\nb\n")
    done = _run("word-count", str(tmp_path / "in"), str(tmp_path / "out"), "--single-file")
    assert done.returncode == 0, done.stderr[-2000:]
    parts = sorted(p for p in os.listdir(tmp_path / "out") if p.startswith("part-"))
    assert (tmp_path / "out" / parts[0]).read_bytes() == b"a\t1\nb\t2\n"
    again = _run("word-count", str(tmp_path / "in"), str(tmp_path / "out"))
    assert again.returncode != 0
    missing = _run("word-count", str(tmp_path / "none"), str(tmp_path / "out2"))
    assert missing.returncode != 0
    assert _run("word-count", str(tmp_path / "in")).returncode != 0

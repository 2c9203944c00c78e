"""The command line, run as a separate process the way a scheduler runs it."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run(
        [sys.executable, "-m", "logsift", *args], capture_output=True, text=True, env=env, timeout=600
    )


def test_summary_from_the_command_line(scratch):
    logs = f"{scratch}/logs"
    os.makedirs(logs)
    # Made-up log lines.
    with open(f"{logs}/part-1.tsv", "w", encoding="utf-8") as handle:
        handle.write("AnonID\tQuery\n42\tq\tt\t1\thttp://a.com\n42\tq\tt\n7\tr\tt\n")
    done = run("search-summary", logs, f"{scratch}/out", "2")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "Total Clicks 1" in done.stdout and "Unique Users 2" in done.stdout
    report = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/out/report/part-*"))
    assert report.startswith("Total Clicks 1 \n \nTotal Searches  3 \n \nUnique Users   2 \n \n")
    assert run("search-summary", logs).returncode == 2

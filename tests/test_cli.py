"""The command line lists the jobs."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path


def test_lists_jobs():
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root))
    out = subprocess.run([sys.executable, "-m", "countyflow", "--list"], capture_output=True, text=True, env=env, cwd=root, timeout=120)
    names = out.stdout.split()
    assert out.returncode == 0
    assert "county_population_projection" in names and "nightly_refresh" in names
    assert not any(n.startswith("_") for n in names)

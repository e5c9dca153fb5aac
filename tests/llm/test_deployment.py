"""Test that executors need only the dependencies installed, not this package."""

import os
import subprocess
import sys
from pathlib import Path

import wagelens

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from wagelens import build_session
from wagelens.llm import queries

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
names = "license_findings best_segmentations toxicity_scores archived_pages packed_pieces main_texts token_alignments"
for name in names.split():
    assert getattr(queries, name)(spark, sys.argv[2]).toArrow().num_rows
"""


def test_python_tasks_run_without_package_on_executors(small_dir, tmp_path):
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, Path(wagelens.__file__).parents[1], small_dir],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-3000:]

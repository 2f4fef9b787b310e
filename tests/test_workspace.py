"""Tests for the location and cleanup of intermediate results."""

import subprocess
import sys
from pathlib import Path

import botsieve
from botsieve.workspace import new_folder_path

TEMP_FOLDER_SCRIPT = """
from pathlib import Path
from botsieve.workspace import _temporary_folder

folder = _temporary_folder()
Path(folder, "result").touch()
print(folder)
"""


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, configure):
    new_folder_path(spark, "before-the-setting")
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert Path(new_folder_path(spark, "results")).is_relative_to(tmp_path)
    finally:
        spark.conf.unset("spark.checkpoint.dir")


def test_temp_dir_is_removed_on_process_exit():
    command = [sys.executable, "-c", TEMP_FOLDER_SCRIPT]
    repo_root = Path(botsieve.__file__).parents[1]
    temp_dir = Path(
        subprocess.check_output(command, cwd=repo_root, text=True, timeout=120).strip()
    )
    assert temp_dir.name.startswith("botsieve-") and not temp_dir.exists()

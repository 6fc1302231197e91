"""The stop-word list is read without a Spark session, however PySpark is installed."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import pyspark


def test_read_with_pyspark_in_a_zip():
    home = os.path.dirname(os.path.abspath(pyspark.__file__))
    while not os.path.isdir(os.path.join(home, "jars")):
        home = os.path.dirname(home)
    zips = glob.glob(os.path.join(home, "python", "lib", "*.zip"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = "from tessella.plans import plots_sql, tweets_sql; from tessella.functions.stop_words import english_stop_words as w; print(len(w()))"
    env = {k: v for k, v in os.environ.items() if k != "SPARK_HOME"} | {"PYTHONPATH": os.pathsep.join([*zips, root])}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip() == "181", done.stderr

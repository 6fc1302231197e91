"""Spark's default English stop-word list (181 words), as used by ``StopWordsRemover``.

The list is read from the MLlib jar that ships with PySpark, so it is exactly the list the
ML pipeline stages use; the JVM is asked only when the jar cannot be found.
"""

from __future__ import annotations

import functools
import glob
import os
import pathlib
import zipfile

_RESOURCE = "org/apache/spark/ml/feature/stopwords/english.txt"


def _jar_folders() -> list[str]:
    """Folders that can hold Spark's jars: beside the ``pyspark`` package, above it when it is
    loaded from a zip inside a Spark home, and in ``SPARK_HOME``."""
    import pyspark

    package = pathlib.Path(pyspark.__file__).resolve().parent
    homes = [package, *package.parents]
    if os.environ.get("SPARK_HOME"):
        homes.insert(0, pathlib.Path(os.environ["SPARK_HOME"]))
    return [str(home / "jars") for home in homes]


@functools.lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    for folder in _jar_folders():
        for jar in sorted(glob.glob(os.path.join(folder, "spark-mllib_*.jar"))):
            with zipfile.ZipFile(jar) as z:
                if _RESOURCE in z.namelist():
                    return tuple(z.read(_RESOURCE).decode("utf-8").split())
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def sql_string_list(words) -> str:
    """Render words as a SQL list literal body: 'a', 'b', ... (quotes doubled)."""
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)

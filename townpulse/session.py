"""A SparkSession configured the way the jobs expect.

Clusters normally provide their own session; this builder is for local runs,
tests and benchmarks. Adaptive execution re-plans joins and splits skewed
partitions at run time, which matters because one township holds about a
quarter of all rows and one placeholder ID about a tenth.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("townpulse")
    for k, val in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, val)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession, package_dir: str | None = None) -> str:
    """Zip a package folder and add it to the executors' Python path.

    Python workers need the package importable; clusters normally install it or
    pass it with ``--py-files``. This does the same for a running session: the
    zip lies on the driver, whose file server hands it to the executors.
    """
    package_dir = (package_dir or os.path.dirname(os.path.abspath(__file__))).rstrip("/")
    parent, name = os.path.split(package_dir)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name), "zip", parent, name)
    spark.sparkContext.addPyFile(archive)
    return archive

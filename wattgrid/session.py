"""Session helpers: a sensible local session for tests and a shared work folder.

Jobs that must persist intermediate or result tables take their paths as
arguments.  When a caller gives none, they fall back to a folder under the
cluster's shared ``spark.checkpoint.dir`` so that lost executors can be
recovered from a reliable store; only a session without that setting (a local
run or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC-free logic, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wattgrid")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh temporary folder.  On a cluster a
    folder of one machine would be invisible to the others, so there the
    setting is required.
    """
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        master = spark.sparkContext.master or ""
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_value = tempfile.mkdtemp(prefix="wattgrid-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_value)
    return conf_value


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), "wattgrid", name, uuid.uuid4().hex)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per SparkContext).

    Python tasks that call the package's own functions need it on the workers.
    The driver zips the package into a temporary folder of its own and
    ``addPyFile`` distributes the archive, so no shared folder is involved.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="wattgrid-lib-"), "wattgrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object stores), via Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder below ``parent`` for the steps of one merge, removed once they are done."""
    path = os.path.join(parent, uuid.uuid4().hex)
    try:
        yield path
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared work folder and read it back.

    Used where one intermediate table feeds several branches of a plan: it
    is computed in one job (an RDD checkpoint would compute it twice), the
    lineage is cut, and a lost executor costs nothing already written.
    """
    path = work_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "wattwise") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings instead;
    the library never depends on these values.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (a shared file system on a
    cluster) is used when set.  A local session without it gets a fresh folder
    under the system temporary directory; on a cluster that would be another
    folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured and not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="wattwise-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's intermediate tables inside the checkpoint folder.

    A local folder (a plain path or a ``file:`` URI) is created here; on a
    shared file system a new, uniquely named path is returned and the
    writers create it.
    """
    import uuid
    from urllib.parse import urlparse

    root = checkpoint_dir(spark)
    parsed = urlparse(root)
    if parsed.scheme in ("", "file"):
        local = parsed.path if parsed.scheme == "file" else root
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED_ATTR = "_wattwise_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``wattwise`` package importable in Python workers.

    Jobs that run Python on executors (grouped pandas functions) pickle
    references to this package.  When the package is not installed on the
    executors, it is zipped once on the driver and added with
    ``addPyFile``, the run-time equivalent of ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="wattwise-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "wattwise"), "zip", os.path.dirname(pkg_dir), "wattwise")
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)

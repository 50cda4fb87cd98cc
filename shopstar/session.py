"""Session helpers: a tuned local session for development and the shared work folder for jobs that write."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every shopstar session wants. AQE coalesces small shuffles and splits skewed joins at run time;
# the session time zone is pinned because day boundaries of NTZ timestamps must not depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shopstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the shopstar defaults. On a cluster, pass the cluster master and a larger partition count."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session without the setting gets a
    fresh folder of its own, which is then recorded in the session so later calls agree.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running jobs that write")
    root = tempfile.mkdtemp(prefix="shopstar-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def arrow_location(address: str):
    """File system and path by which Arrow reaches a folder under the shared root."""
    from pyarrow.fs import FileSystem, LocalFileSystem
    return FileSystem.from_uri(address) if re.match("[a-zA-Z0-9+.-]+:", address) else (LocalFileSystem(), address)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root unless the cluster already did."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame reading it back.

    Used where a small derived table (one row per buyer or product) feeds two passes: the source is scanned once,
    the lineage is cut, and a lost executor re-reads the checkpoint instead of recomputing the scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes the shopstar package importable by the Python workers of this application.

    Jobs that run Python on executors (file decoders, REST fetchers) need the package there. It is zipped in
    memory, written through the Hadoop file system into the shared folder, and added with ``addPyFile``, the way
    any PySpark library is shipped to a cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_root(spark)}/lib/{uuid.uuid4().hex}/shopstar.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)

"""Where jobs keep the tables they publish and the state they checkpoint.

Everything a job writes lives under one shared root, taken from the session:

1. ``tessera.output.dir`` if the user set it;
2. otherwise ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder),
   with a ``tessera`` sub-folder;
3. otherwise ``spark.sql.warehouse.dir``, if all executors can reach it.

On a cluster whose warehouse is a folder of one machine, jobs stop with an error
until a shared folder is configured.

The checkpoint directory used for ``DataFrame.checkpoint()`` is read from the
session; when none is configured it is set to a folder under the warehouse
directory, so iterative jobs can always cut their lineage on shared storage.

Output tables of one input dataset are kept apart from those of another: the
folder name carries a short digest of the input directory.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tessera.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def _warehouse(spark: SparkSession) -> str:
    folder = _conf(spark, "spark.sql.warehouse.dir").rstrip("/")
    one_machine = spark.sparkContext.master.partition("[")[0] == "local"
    if not one_machine and (folder.startswith("/") or folder.startswith("file:")):
        raise RuntimeError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to shared storage; {folder} is local to one machine")
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only when none exists."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        configured = _warehouse(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables and streaming state."""
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/tessera"
    return _warehouse(spark) + "/tessera"


def dataset_tag(tables_dir: str) -> str:
    """A readable, collision-resistant folder name for one input dataset."""
    clean = tables_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable location of the published table ``name`` derived from ``tables_dir``."""
    return f"{output_root(spark)}/{dataset_tag(tables_dir)}/{name}"


def fresh_run_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new, unique folder for one run of a job (streaming state, restart tests)."""
    return f"{output_root(spark)}/{dataset_tag(tables_dir)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what is directly in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder; one that exists stays as it is."""
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath)


def make_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and the folders above it."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()

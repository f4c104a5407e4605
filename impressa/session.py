"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "impressa", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the planner relies on.

    Time zone UTC (plan hours and epoch seconds are UTC), adaptive execution
    on, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for round state, streaming checkpoints and job output.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder of its own, so that tests run
    anywhere; on a cluster the setting is required, because a folder local
    to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="impressa-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a log) through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


def put_in_place(spark: SparkSession, new: str, target: str, aside: str) -> None:
    """Rename the finished folder ``new`` to ``target``; what was there is kept under the name ``aside``."""
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(p) for p in (new, target, aside)]
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, place in ((paths[1], paths[2]), (paths[0], paths[1])):
        if source is paths[1] and not fs.exists(source):
            continue
        fs.mkdirs(place.getParent())
        if not fs.rename(source, place):
            raise OSError(f"cannot rename {source} to {place}")


def attempt_path(base: str, name: str = "v") -> str:
    """A new folder name below ``base`` that no earlier run can have used.

    Names sort by creation time, so the newest finished attempt is the last
    one.  Writers never overwrite: a retried or repeated write goes to a new
    attempt, and readers pick a finished one.
    """
    return f"{base.rstrip('/')}/{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def finished_attempts(spark: SparkSession, base: str, name: str | None = None) -> list[str]:
    """Full paths of the finished attempts below ``base`` (those with ``_SUCCESS``), oldest first.

    With ``name`` only attempts whose name starts with ``name + '-'`` count.
    """
    out = []
    for child in list_folders(spark, base):
        if name is not None and not child.startswith(f"{name}-"):
            continue
        if path_exists(spark, f"{base.rstrip('/')}/{child}/_SUCCESS"):
            out.append(f"{base.rstrip('/')}/{child}")
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1].split("-", 1)[-1])


def latest_attempt(spark: SparkSession, base: str, name: str | None = None) -> str | None:
    """The newest finished attempt below ``base``, or None."""
    done = finished_attempts(spark, base, name)
    return done[-1] if done else None

"""Where jobs keep their tables, and how they publish them.

Jobs write under a workspace folder: the one the cluster names in `spark.checkpoint.dir`, unless
the caller passes another. A published table is a folder of versions; each write adds a new
version folder, and Spark's `_SUCCESS` marker, written at job commit, makes it visible. Readers
take the newest committed version, so a reader never sees a half-written table and a later
version replaces an earlier one without removing it. Results for people, such as the daily report, are a
single file that each run replaces.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local-mode session without one gets a fresh folder of
    its own; on a cluster the shared folder must be named in `spark.checkpoint.dir`."""
    root = checkpoint_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    root = tempfile.mkdtemp(prefix="weighyard-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_dir(spark) or root


def workspace(spark: SparkSession, override: str | None = None) -> str:
    """Root folder for written tables; defaults to the session's checkpoint folder."""
    return (override or ensure_checkpoint_dir(spark)).rstrip("/")


def job_root(spark: SparkSession, job: str, tables_dir: str, override: str | None = None, layout: int = 1) -> str:
    """The folder where `job` keeps what it writes for the tables in `tables_dir`.

    State is kept per input folder, so a job resuming over one set of tables never picks up
    progress or rows made from another, and per layout of what is stored, so a state written
    in an older layout is left alone rather than read under the new one.
    """
    fs, path = _jvm_path(spark, tables_dir.rstrip("/"))
    text = str(fs.makeQualified(path))
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", text.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
    return f"{workspace(spark, override)}/{job}/layout={layout}/source={name}-{digest}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create one small text file; fails if it exists."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def new_version_name(prefix: str = "v") -> str:
    """A version folder name that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}={stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[str]:
    """Committed version folders under `root`, oldest first."""
    names = [n for n in list_children(spark, root) if n.startswith(prefix + "=")]
    return [n for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS")]


def publish(df: DataFrame, root: str, fmt: str = "parquet", name: str | None = None) -> str:
    """Write `df` as a new version of the table at `root` and return the version's path."""
    path = f"{root.rstrip('/')}/{name or new_version_name()}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def publish_file(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write `df` as the one file `current.<fmt>` in `folder`, replacing what was published there before, and
    return the file's path.

    The file is written aside and moved into place at once, so readers see the old one or the new one, and a
    failed run leaves the old one. The finished rows pass through one task, which does nothing but write them:
    for results that people read, not for tables.
    """
    spark = df.sparkSession
    aside = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    df.repartition(1).write.format(fmt).save(aside)
    part = next(n for n in list_children(spark, aside) if n.startswith("part-"))
    target = f"{folder.rstrip('/')}/current.{fmt}"
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, source = _jvm_path(spark, f"{aside}/{part}")
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(source, jvm.org.apache.hadoop.fs.Path(target), options)
    fs.delete(jvm.org.apache.hadoop.fs.Path(aside), True)  # made by this call, now without the file
    return target


def files_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and change times of all files under the paths: it changes when data does."""
    listed, open_ = [], list(paths)
    while open_:
        fs, path = _jvm_path(spark, open_.pop())
        for status in fs.listStatus(path):
            text = re.sub(r"access_time=\d+", "", status.toString())
            listed.append(text)
            open_ += re.findall(r"path=(.+); isDirectory=true", text)
    return hashlib.sha1("\n".join(sorted(listed)).encode()).hexdigest()

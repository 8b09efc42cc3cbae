"""Outputs that are either complete or ignored.

A stage's output folder appears under its name only when it is complete (:func:`run_stage`).

Totals that are published again and again keep their versions side by side: each is written
into a fresh ``attempt-<id>`` folder, then a small marker file naming it is published (written
under a temporary name, then renamed to ``_COMMITTED-<time>-<id>``).  Readers resolve the
newest marker and never look at other attempts.  Earlier versions are not deleted.

File operations go through Hadoop's FileSystem API, so the same code works on HDFS and
object stores as on a local disk.
"""

import time
import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _markers(spark: SparkSession, folder: str):
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return fs, []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return fs, sorted(n for n in names if n.startswith(MARKER + "-"))


def committed_attempt(spark: SparkSession, folder: str):
    """Path of the newest committed attempt of ``folder``, or None if there is none."""
    fs, markers = _markers(spark, folder)
    if not markers:
        return None
    _, p = _fs(spark, f"{folder.rstrip('/')}/{markers[-1]}")
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{folder.rstrip('/')}/{name.strip()}" if name else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_attempt(folder: str) -> str:
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, attempt_path: str) -> None:
    """Mark ``attempt_path`` as the complete output of ``folder`` (the newest marker wins)."""
    name = attempt_path.rstrip("/").rsplit("/", 1)[1]
    fs, tmp = _fs(spark, f"{folder.rstrip('/')}/_committing-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray((name + "\n").encode("utf-8")))
    finally:
        out.close()
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _, final = _fs(spark, f"{folder.rstrip('/')}/{MARKER}-{stamp}")
    if not fs.rename(tmp, final):
        raise IOError(f"could not publish {attempt_path}")


def run_stage(spark: SparkSession, folder: str, write, mode: str = "error") -> str:
    """Produce the stage output ``folder`` by calling ``write(path)``; returns ``folder``.

    ``write`` fills a new folder beside ``folder``, which takes that name once every file is
    written.  So ``folder`` is complete or absent, and ``<folder>/*.csv`` finds its files.  A
    failed write removes its own files; a killed one leaves an ``_attempt-`` folder that
    nothing reads.

    If ``folder`` exists, ``"error"`` fails, ``"reuse"`` returns it if Spark marked it as
    complete and fails otherwise, and ``"overwrite"`` keeps the earlier output under the name
    ``<folder>-before-<id>``.
    """
    folder = folder.rstrip("/")
    if path_exists(spark, folder):
        if mode == "reuse" and is_complete(spark, folder):
            return folder
        if mode != "overwrite":
            raise FileExistsError(f"stage output {folder} already exists")
    parent, _, name = folder.rpartition("/")
    fs, attempt = _fs(spark, f"{parent}/_attempt-{name}-{uuid.uuid4().hex}")
    _, final = _fs(spark, folder)
    try:
        write(attempt.toString())
    except Exception:
        fs.delete(attempt, True)
        raise
    if mode == "overwrite" and fs.exists(final):
        _, before = _fs(spark, f"{folder}-before-{uuid.uuid4().hex}")
        if not fs.rename(final, before):
            raise IOError(f"could not set {folder} aside")
    if fs.exists(final) or not fs.rename(attempt, final):
        raise IOError(f"could not give {attempt.toString()} the name {folder}")
    return folder


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark finished writing ``folder``."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's written tables, under the shared checkpoint folder
    the cluster names (``spark.checkpoint.dir``).

    A local session without one uses its warehouse folder; a cluster without one is an
    error, as its machines would each write to a disk of their own.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_adpulse_work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

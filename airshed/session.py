"""Session-level helpers: where jobs keep durable state, and size-checked joins."""

from __future__ import annotations

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("airshed")

# A side of a join is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000

# Spark's setting for the largest generated method, and its default: whatever a class file can hold.
METHOD_LIMIT, LARGEST_METHOD = "spark.sql.codegen.hugeMethodLimit", 65535


def durable_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``; where that is unset, the SQL
    warehouse folder, which is the cluster's table location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder if it has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(durable_root(spark), "checkpoints"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; an unreachable store is an error, not an absence."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def input_stamp(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files under ``path``: names, sizes and modification
    times, read from file-system metadata only (no data is read)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    files = fs.listFiles(p, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, *parts: object, inputs: tuple[str, ...] = ()) -> str:
    """A folder for one job's outputs, named by the job, its settings, the library
    version (so reused outputs match the code) and, for each path in ``inputs``, a
    fingerprint of its files (so a table replaced under the same path is not
    mistaken for the old one). Streams pass no ``inputs``: their folder must stay
    the same as files are delivered."""
    from airshed import __version__

    stamps = [input_stamp(spark, path) for path in inputs]
    digest = hashlib.sha1("|".join(str(p) for p in (__version__, *parts, *stamps)).encode()).hexdigest()[:16]
    return posixpath.join(durable_root(spark), "airshed", job, digest)


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would otherwise interpret: it never compiles a
    method above 8000 bytes, and parsing all columns of a reading takes more than that. A limit
    that the session has set itself stays."""
    if int(spark.conf.get(METHOD_LIMIT)) == LARGEST_METHOD:
        spark.conf.set(METHOD_LIMIT, 8000)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably (survives executor loss) and start a fresh plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with a side that is small by construction, broadcasting it only after
    counting its rows; beyond the limit Spark's regular shuffle join is used."""
    n = small.count()
    if n <= limit:
        return big.join(F.broadcast(small), on, how)
    log.info("join side has %s rows; using a shuffle join", n)
    return big.join(small, on, how)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the session's parallelism when its source came in
    fewer partitions (one large file or row group); otherwise leave it as it is."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df

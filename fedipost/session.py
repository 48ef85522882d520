"""Session-level helpers: table loading, shared work folders and bounded lookups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest lookup table that is ever pulled into a plan as a literal or
# broadcast.  Word lists and emoji tables are far below it; anything larger
# takes the shuffle-join path instead.
MAX_LITERAL_ROWS = 50_000
# Broadcast a resource table only when its estimated size is below this.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Inputs above this size are never repartitioned only to occupy more cores.
MAX_SPREAD_BYTES = 1024 * 1024 * 1024


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path.  Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    global _LOCAL_FALLBACK
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        if _LOCAL_FALLBACK is None:
            _LOCAL_FALLBACK = tempfile.mkdtemp(prefix="fedipost-")
        base = _LOCAL_FALLBACK
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


_LOCAL_FALLBACK: str | None = None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/fedipost/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For rows that a job uses more than once: they are computed once, their size is known
    to the joins after, and a lost executor costs a reread.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    shared_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its file system; errors other than its absence are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def bounded_rows(df: DataFrame, limit: int | None = None) -> list:
    """Collect a small resource table, refusing when it exceeds ``limit`` rows.

    Used only for fixed word lists (stop words, emoji names) that are embedded
    in expressions; the check makes the size bound explicit instead of assumed.
    """
    limit = MAX_LITERAL_ROWS if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"resource table has more than {limit} rows")
    return rows


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the optimizer's size estimate of ``df`` is below ``max_bytes``."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size)) <= max_bytes
    except Exception:
        return False


def spread(df: DataFrame) -> DataFrame:
    """Give narrow inputs enough partitions for the cores before heavy text work.

    A small file stored as one row group scans as one task; inputs of more than
    ``MAX_SPREAD_BYTES`` are returned untouched, with no shuffle.  Only for direct
    table scans: counting the partitions of a join or aggregate would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if fits_broadcast(df, MAX_SPREAD_BYTES) and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

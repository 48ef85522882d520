"""A stored table in hash buckets of a key, for merges that rewrite only what they change."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.session import stored


@dataclass(frozen=True)
class KeyedTable:
    """Rows under ``path``, dealt to ``buckets`` folders by a hash of ``key``.

    Choose the number of buckets for about a gigabyte each; it can't change later.  A merge
    writes new folders for the buckets it changes and then a list of all current folders.
    Only complete lists count, so a merge that is cut off changes nothing, and readers keep
    the folders they began with.  One writer at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("_bucket")

    def _lists(self) -> list[str]:
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/lists/*/_SUCCESS")
        found = root.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(root) or []
        return sorted(f.getPath().getParent().toString() for f in found)

    def _folders(self) -> dict[int, str]:
        lists = self._lists()
        return {r["bucket"]: r["folder"] for r in self.spark.read.parquet(lists[-1]).collect()} if lists else {}

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{f}" for f in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        """All rows as of now."""
        return self._read(list(self._folders().values()))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Add ``rows`` and return the number of buckets that changed.

        ``combine`` gets the old and new rows of some keys together and returns what is to be
        stored for them.  If it is idempotent, merging the same rows again changes no file.
        """
        incoming = stored(rows.select(*self._read([]).columns), "incoming-rows")
        touched = {r[0] for r in incoming.select(self._bucket()).distinct().collect()}
        folders = self._folders()
        old = self._read([f for b, f in folders.items() if b in touched])
        merged = stored(combine(old.unionByName(incoming)).select(*old.columns), "merged-rows")
        before, after = self._digests(old), self._digests(merged)
        changed = [b for b in after if after[b] != before.get(b)]
        if changed:
            folder, lists = f"data/{uuid.uuid4().hex}", self._lists()
            mine = merged.withColumn("_bucket", self._bucket()).where(F.col("_bucket").isin(changed))
            mine.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
            folders |= {b: f"{folder}/_bucket={b}" for b in changed}
            number = int(lists[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if lists else 0
            current = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
            current.write.parquet(f"{self.path}/lists/{number:012}-{uuid.uuid4().hex}")
        return len(changed)

    def _digests(self, rows: DataFrame) -> dict[int, tuple]:
        """Number of rows and sum of their hashes by bucket."""
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        return {r[0]: (r[1], r[2]) for r in rows.groupBy(self._bucket()).agg(F.count("*"), total).collect()}

"""One cleaned, labelled English dataset that grows with new export files and late stance replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import language as G
from fedipost.operators import replies as R
from fedipost.plans.post_text import drop_stop_words
from fedipost.session import fresh_dir, path_exists, stored, table
from fedipost.sources.keyed import KeyedTable

POST_COLUMNS = ["export_file", "line_no", "created_at", "username", "sentiment_text", "url"]
RECORD = (
    "export_file: string, line_no: bigint, created_at: string, username: string, sentiment_text: string, url: string, "
    "lang: string, subject_tag: string, request_key: string, final_text: string"
)


def post_identity() -> Column:
    """Digest of what makes two records one post: the url, else author, time and text, nulls equal to nulls."""
    rest = F.to_json(F.struct("username", "created_at", "sentiment_text"))
    return F.sha2(F.when(F.col("url").isNotNull(), F.concat(F.lit("url "), "url")).otherwise(rest), 256)


class LabelledDataset:
    """The dataset stored under ``path``; any order and grouping of arrivals gives the same rows.

    Each post keeps its first record in file order and its number of records by file.  Both
    merge to the same result however often a file is merged, so a run that stops between
    storing a file's posts and noting the file does no harm.
    """

    def __init__(self, spark: SparkSession, path: str, profiles: DataFrame, stop_words: DataFrame, model: str = L.DEFAULT_STANCE_MODEL) -> None:
        self.spark, self.profiles, self.stop_words, self.model = spark, profiles, stop_words, model
        self.files = f"{path}/files"
        posts = f"identity string, first struct<{RECORD}>, files array<struct<export_file: string, copies: bigint>>"
        self.posts = KeyedTable(spark, f"{path}/posts", posts, ("identity",))
        self.replies = KeyedTable(spark, f"{path}/replies", R.STANCE_REPLY_SCHEMA, ("request_key",))

    def add_posts(self, exports: DataFrame) -> int:
        """Take in the export files not seen before and return their number.  A file must arrive whole."""
        names = exports.select("export_file").distinct()
        if path_exists(self.spark, self.files):
            names = names.join(self.spark.read.parquet(self.files), "export_file", "left_anti")
        names = stored(names, "new-files")
        count = names.count()
        if count:
            self.posts.merge(self._prepared(exports.join(names, "export_file", "left_semi")), merged_posts)
            names.write.mode("append").parquet(self.files)
        return count

    def _prepared(self, records: DataFrame) -> DataFrame:
        """One row per post of the new files, with its first record labelled and cleaned."""
        per_file = records.groupBy(post_identity().alias("identity"), "export_file").agg(
            F.min(F.struct(*POST_COLUMNS)).alias("record"), F.count("*").alias("copies")
        )
        posts = per_file.groupBy("identity").agg(
            F.min("record").alias("record"), F.array_sort(F.collect_list(F.struct("export_file", "copies"))).alias("files")
        )
        posts = stored(posts.select("identity", "record.*", "files"), "new-posts")
        labelled = G.with_language(posts, self.profiles, ["identity"], "sentiment_text", "lang")
        labelled = labelled.select(
            "*",
            L.subject_tag("sentiment_text").alias("subject_tag"),
            L.stance_request_key("sentiment_text", self.model).alias("request_key"),
            T.clean_patterns("sentiment_text").alias("final_text"),
        )
        cleaned = drop_stop_words(labelled, "final_text", self.stop_words)
        first = F.struct(*POST_COLUMNS, "lang", "subject_tag", "request_key", "final_text")
        return cleaned.select("identity", first.alias("first"), "files")

    def add_replies(self, replies: DataFrame) -> int:
        """Store new stance replies and return the number of buckets they changed."""
        return self.replies.merge(replies.where(F.col("model") == self.model), DataFrame.distinct)

    def _english(self) -> DataFrame:
        copies = F.aggregate("files", F.lit(0).cast("long"), lambda n, f: n + f["copies"])
        return self.posts.rows().where("first.lang = 'en'").select("first.*", copies.alias("copies"))

    def rows(self) -> DataFrame:
        """The dataset: one row per English post, with its stance by all replies so far."""
        stances = R.resolve_stance(self.replies.rows()).select("request_key", "stance_category")
        labelled = R.join_by_request(self._english(), stances, "request_key")
        return labelled.select(*POST_COLUMNS, "copies", "subject_tag", "stance_category", "final_text")

    def pending(self) -> DataFrame:
        """Stance requests of the dataset's posts that no reply has answered yet."""
        requests = self._english().select("request_key", L.stance_request_text("sentiment_text").alias("request_text"))
        return R.pending_requests(requests, self.replies.rows(), "request_text")


def merged_posts(rows: DataFrame) -> DataFrame:
    """One row per post: its first record of all, and its records by file."""
    files = F.array_sort(F.array_distinct(F.flatten(F.collect_list("files"))))
    return rows.groupBy("identity").agg(F.min("first").alias("first"), files.alias("files"))


def update_labelled_dataset(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The dataset under ``path`` (a new one by default) once the exports and stance replies under ``base`` are taken in."""
    profiles = G.store_profiles(G.fit_profiles(table(spark, base, "language_samples")))
    dataset = LabelledDataset(spark, path or fresh_dir(spark, "labelled-dataset"), profiles, table(spark, base, "stop_words"))
    dataset.add_posts(table(spark, base, "post_exports"))
    dataset.add_replies(table(spark, base, "stance_replies"))
    return dataset.rows()

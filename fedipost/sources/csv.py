"""Post CSV files: reading exports with awkward text intact, writing deliverables.

Spark's CSV defaults would corrupt post text (split quoted line breaks,
backslash escapes, trimmed spaces), so every read and write here sets the
options explicitly: quotes are doubled, never backslash-escaped, and values
keep their edge spaces, CR and LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedipost.session import fresh_dir

POST_CSV_COLUMNS = ["created_at", "username", "sentiment_text", "url"]

# A field without any text is null; one written as "" is an empty text.  Spark tells them
# apart only if null is given a spelling of its own, which no text file holds.
READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "quote": '"', "encoding": "UTF-8", "nullValue": "\0"}


def read_posts_csv(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of every CSV file under ``root``, all columns as text.

    ``export_file`` is the file's path relative to ``root`` and ``line_no``
    the record's position in it (1 = first after the header), both taken
    straight after the scan.  A quoted line break stays inside its record,
    an empty field reads as null (a quoted one as empty text) and the text 'NA' stays 'NA'.
    """
    columns = columns or POST_CSV_COLUMNS
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    raw = spark.read.options(**READ_OPTIONS).option("recursiveFileLookup", True).schema(schema).csv(root)
    jvm = spark._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    qualified = root_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root_path).toString()
    prefix = qualified.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rel = F.when(path.startswith(prefix), F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})")).otherwise(path)
    with_pos = raw.select(rel.alias("export_file"), F.monotonically_increasing_id().alias("_order"), *columns)
    # A multiLine file is one unsplittable record stream read by one task, so
    # its rows carry increasing ids in file order.
    w = Window.partitionBy("export_file").orderBy("_order")
    return with_pos.select("export_file", F.row_number().over(w).cast("bigint").alias("line_no"), *columns)


def write_csv_folder(df: DataFrame, path: str, overwrite: bool = True, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV parts with a header each under ``path``, in ``order_by`` order from part to part.

    Fields are quoted as ``csv_field`` does, so edge spaces survive any reader.

    With ``overwrite`` (the default for result files) Spark replaces what the
    folder held; otherwise an existing folder is an error.  An empty frame
    still gets one part holding only the header.
    """
    header = ",".join(csv_name(c) for c in df.columns)
    rows = df.orderBy(*order_by) if order_by else df
    line = F.concat_ws(",", *(csv_field(c) for c in df.columns))
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0  # of its part
    lines = rows.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    lines.write.mode("overwrite" if overwrite else "errorifexists").option("lineSep", "\n").text(path)
    # Spark's text writer ends the names of its parts in .txt.
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    for part in fs.listStatus(folder):
        name = part.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(part.getPath(), folder.suffix(f"/{name.removesuffix('.txt')}.csv"))


# A field is quoted when it holds a comma, a quote, CR or LF, or starts or ends with a space or tab.
NEEDS_QUOTES = r'[,"\r\n]|^[ \t]|[ \t]$'


def csv_name(column: str) -> str:
    """A column name as a header field."""
    return column if not any(ch in column for ch in ',"\r\n') else '"' + column.replace('"', '""') + '"'


def csv_field(c: Column | str) -> Column:
    """One CSV field: quoted (quotes doubled) only when needed; null and empty both give ''."""
    c = F.col(c) if isinstance(c, str) else c
    v = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike(NEEDS_QUOTES), quoted).otherwise(v)


def write_single_csv(
    df: DataFrame, path: str, order_by: list[str] | None = None, columns: list[str] | None = None
) -> bool:
    """Write ``columns`` of ``df`` (default all) as one CSV file at ``path``, rows in ``order_by`` order.

    Without ``order_by`` the rows keep the frame's own order.  Lines are
    formatted by Spark expressions (header first, then the rows), so quoting is
    exactly: fields holding a comma, quote, CR, LF or edge spaces are quoted
    with quotes doubled, and nothing else is escaped.  Nothing is written and
    False is returned when ``df`` is empty.  The rows are gathered into one
    task, so use this for deliverables of bounded size (collected posts are
    capped); large results belong in ``write_csv_folder``.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return False
    staging = fresh_dir(spark, "csv-staging")
    cols = columns or df.columns
    header = ",".join(csv_name(c) for c in cols)
    keys = [F.col(c) for c in (order_by or [])] + [F.monotonically_increasing_id()]
    body = df.select(F.lit(1).alias("_part"), F.struct(*keys).alias("_key"),
                     F.concat_ws(",", *[csv_field(c) for c in cols]).alias("value"))
    head = body.limit(1).select(F.lit(0).alias("_part"), "_key", F.lit(header).alias("value"))
    lines = head.unionByName(body).orderBy("_part", "_key").select("value")
    lines.coalesce(1).write.option("lineSep", "\n").text(staging)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    fs.rename(parts[0], target)
    fs.delete(src_dir, True)
    return True


def read_single_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a single CSV file written by ``write_single_csv``, with record positions."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    raw = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    w = Window.orderBy("_order")
    return raw.select(F.monotonically_increasing_id().alias("_order"), *columns).select(
        F.row_number().over(w).cast("bigint").alias("line_no"), *columns
    )

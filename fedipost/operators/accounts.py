"""What accounts have to do with each other: coordinated posting and mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.operators.graph import components, influence
from fedipost.operators.passages import PASSAGE_WORDS, message_words, shared_passages
from fedipost.operators.statuses import parse_instant
from fedipost.session import stored

WINDOW_MINUTES = 60

LINK_TAG = r"(<[aA]\s[^<]*?>)"
MENTION_CLASS = r"""\s(?i:class)\s*=\s*["']([^"']*\s)?mention(\s[^"']*)?["']"""
MENTION_TARGET = r"""\s(?i:href)\s*=\s*["']https://[^/"']+/@([^/"']+)["']"""


def coordinated_accounts(current: DataFrame, length: int = PASSAGE_WORDS, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Accounts that post the same passages within ``minutes`` of each other, and their groups.

    ``current`` holds current versions of statuses; those without content, account id or a
    valid creation time are left out.  Returns account_id, group_id (the smallest account id
    connected through any links), group_size, linked_accounts (direct links) and
    shared_passages.  Accounts without a link have no row.

    Passages that occur in exactly the same statuses, as nearly all of a copied message do,
    are compared once.  Time is cut into slots of the window's length: accounts in one slot
    are always linked, and for those in neighbouring slots their last and first times decide.
    """
    created, span = parse_instant("created_at"), minutes * 60_000_000
    rows = current.where(F.col("content").isNotNull() & F.col("account.id").isNotNull() & created.isNotNull())
    words = message_words("content").alias("words")
    messages = stored(rows.select("id", F.col("account.id").alias("account_id"), F.unix_micros(created).alias("at"), words), "messages")
    # From here on passages are only compared, so their digests do, which take less room.
    shared = shared_passages(messages, length, 2).withColumn("passage", F.unhex(F.md5("passage")))
    shared = stored(shared, "shared-passages")
    same = shared.groupBy("passage").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    compared = same.groupBy("n", "ids").agg(F.min("passage").alias("passage"), F.count("*").alias("passages"))
    slot = F.floor((F.col("at") - F.pmod("at", F.lit(span))) / span)
    posted = shared.join(compared.select("passage", "passages"), "passage").groupBy("passage", "passages", "account_id", slot.alias("slot"))
    posted = stored(posted.agg(F.min("at").alias("first"), F.max("at").alias("last")), "postings")
    earlier = posted.select("passage", F.col("account_id").alias("other"), F.col("last").alias("other_last"), F.explode(F.array(
        F.struct(F.col("slot"), F.lit(True).alias("same")), F.struct((F.col("slot") + 1).alias("slot"), F.lit(False).alias("same")))).alias("s"))
    near = F.when(F.col("same"), F.col("account_id") < F.col("other")).otherwise(
        (F.col("account_id") != F.col("other")) & (F.col("first") - F.col("other_last") <= span)
    )
    found = posted.join(earlier.select("passage", "other", "other_last", "s.*"), ["passage", "slot"]).where(near)
    found = stored(found.select("passage", "passages", "account_id", "other"), "links")
    ways = F.array(F.struct(F.col("account_id").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("account_id").alias("b")))
    links = found.select("passage", "passages", F.explode(ways).alias("w")).select("passage", "passages", "w.*")
    linked = found.select(F.least("account_id", "other").alias("a"), F.greatest("account_id", "other").alias("b")).distinct()
    linked = stored(linked, "linked-accounts")
    pairs = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    passages = links.select("a", "passage", "passages").distinct().groupBy("a").agg(F.sum("passages").alias("shared_passages"))
    groups = components(linked)
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return (
        groups.join(sizes, "root")
        .withColumnRenamed("node", "a")
        .join(pairs.groupBy("a").agg(F.count("*").alias("linked_accounts")), "a")
        .join(passages, "a")
        .select(F.col("a").alias("account_id"), F.col("root").alias("group_id"), "group_size", "linked_accounts", "shared_passages")
    )


def mentioned_names(content: Column | str) -> Column:
    """Distinct lower-cased user names that a status links to as mentions."""
    tags = F.filter(F.regexp_extract_all(content, F.lit(LINK_TAG), 1), lambda t: t.rlike(MENTION_CLASS) & t.rlike(MENTION_TARGET))
    return F.array_distinct(F.transform(tags, lambda t: F.lower(F.regexp_extract(t, MENTION_TARGET, 1))))


def influential_accounts(current: DataFrame) -> DataFrame:
    """Accounts by who mentions them: username, mentions, mentioned_by and score.

    ``current`` holds current versions of statuses; those without a user name are left out.
    Names are compared in lower case whatever the server.  A mention of oneself counts
    nothing.  The score weighs mentions by accounts that are mentioned themselves higher.
    """
    rows = current.where(F.col("account.username").isNotNull())
    statuses = stored(rows.select(F.lower("account.username").alias("source"), mentioned_names("content").alias("names")), "mentions")
    mentions = statuses.select("source", F.explode("names").alias("target")).where("source != target")
    # Per pair first, so an account that everyone mentions is summed up before the shuffle.
    pairs = stored(mentions.groupBy("source", "target").agg(F.count("*").alias("n")), "mention-pairs")
    named = statuses.select(F.explode(F.concat(F.array("source"), F.coalesce("names", F.array().cast("array<string>")))).alias("node"))
    counts = pairs.groupBy(F.col("target").alias("node")).agg(F.sum("n").alias("mentions"), F.count("*").alias("mentioned_by"))
    scored = influence(pairs.select("source", "target"), named).join(counts, "node", "left")
    return scored.fillna(0, ["mentions", "mentioned_by"]).select(F.col("node").alias("username"), "mentions", "mentioned_by", "score")

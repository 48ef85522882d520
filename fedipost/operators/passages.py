"""Passages that several accounts posted word for word.

Passages are compared by hash first, and only the positions whose hash enough accounts
share are written out as text, so the many overlapping passages of ordinary posts never
cross the network as strings.  The final counts group by the text itself, so a hash
collision changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.functions import text as T
from fedipost.operators.collection import collected_text
from fedipost.session import stored

PASSAGE_WORDS = 8
MIN_ACCOUNTS = 3


def message_words(content: Column | str) -> Column:
    """Words of a status as copies are compared: markup, links, mentions, hashtags, digits, punctuation and case removed."""
    return F.filter(F.split(T.clean_patterns(collected_text(content)), " "), lambda w: w != "")


def _passage_starts(words: Column, length: int) -> Column:
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))


def shared_passages(messages: DataFrame, length: int = PASSAGE_WORDS, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Each passage of ``length`` words that at least ``min_accounts`` accounts may share, once per message.

    ``messages`` holds one row per message with ``id``, ``account_id`` and ``words``; its
    other columns are kept, and ``passage`` is added.  Hash collisions may let a few
    passages of fewer accounts through.
    """
    words = F.col("words")
    hashes = F.transform(_passage_starts(words, length), lambda i: F.struct(F.xxhash64(F.slice(words, i, length)).alias("hash"), i.alias("start")))
    places = messages.select("id", "account_id", F.explode(hashes).alias("p")).select("id", "account_id", "p.*")
    # Per account first, so a passage that one account repeats is reduced before the shuffle.
    per_account = places.select("hash", "account_id").distinct()
    common = stored(per_account.groupBy("hash").count().where(F.col("count") >= min_accounts).select("hash"), "common-passages")
    starts = places.join(common, "hash").groupBy("id").agg(F.collect_list("start").alias("starts"))
    passages = F.array_distinct(F.transform("starts", lambda i: F.array_join(F.slice(words, i, length), " ")))
    return messages.join(starts, "id").select(*[c for c in messages.columns if c != "words"], F.explode(passages).alias("passage"))


def copied_messages(current: DataFrame, length: int = PASSAGE_WORDS, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Passages found in statuses of at least ``min_accounts`` accounts: accounts, statuses and when first seen.

    ``current`` holds current versions of statuses.  Those without content or account id are
    left out, and so are those shorter than a passage.
    """
    rows = current.where(F.col("content").isNotNull() & F.col("account.id").isNotNull())
    messages = stored(rows.select("id", F.col("account.id").alias("account_id"), "first_fetched_at", message_words("content").alias("words")), "messages")
    shared = shared_passages(messages, length, min_accounts)
    per_account = shared.groupBy("passage", "account_id").agg(F.count(F.lit(1)).alias("n"), F.min("first_fetched_at").alias("first"))
    counts = per_account.groupBy("passage").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("statuses"), F.min("first").alias("first_seen")
    )
    return counts.where(F.col("accounts") >= min_accounts)

"""DataFrame -> DataFrame jobs: collection, status upkeep, replies, language and tokens."""

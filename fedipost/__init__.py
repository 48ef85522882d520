"""fedipost: Spark jobs that collect, clean and label social-media posts.

The package turns saved timeline statuses (JSON pages) and exported post
CSV files into cleaned, labelled post tables.  Every operator is either a
``Column -> Column`` expression (``fedipost.functions``) or a
``DataFrame -> DataFrame`` job (``fedipost.operators``); ``fedipost.plans``
composes them into the runs a data team schedules, and
``fedipost.streaming`` runs the stateless and stateful parts on streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

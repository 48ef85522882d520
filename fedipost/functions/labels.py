"""Column expressions for topic labels, stance requests and stance replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic rules in priority order: (keywords, label).  A keyword hits when it
# occurs anywhere in the lower-cased text, inside words too.
DEFAULT_TOPIC_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("protest", "embassy", "rally"), "Protest/Activism"),
    (("drone", "missile", "attack"), "Military Action"),
)
DEFAULT_TOPIC = "General Conflict"

# Stance labels in canonical spelling.
STANCE_LABELS = ("Pro-Iran", "Anti-Iran", "Neutral")
STANCE_UNKNOWN = "Unknown"
STANCE_RETRY = "Retry_Needed"

DEFAULT_STANCE_MODEL = "stance-model-a"
DEFAULT_STANCE_TEMPLATE = (
    "Analyze the post stance: 'Pro-Iran', 'Anti-Iran', or 'Neutral'. "
    "Return only the label.\n\nPost: {post}"
)
STANCE_HEAD_CHARS = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subject_tag(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = DEFAULT_TOPIC_RULES,
    default: str = DEFAULT_TOPIC,
) -> Column:
    """First rule whose keyword occurs in the lower-cased text; null for null."""
    text = F.lower(_col(c))
    out = None
    for words, label in rules:
        hit = None
        for w in words:
            cond = text.contains(w.lower())
            hit = cond if hit is None else hit | cond
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    out = F.lit(default) if out is None else out.otherwise(F.lit(default))
    return F.when(text.isNotNull(), out)


def text_key(c: Column | str) -> Column:
    """Request key of a text: lower-case hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def stance_head(c: Column | str) -> Column:
    """The first 500 code points of the text, the part a stance request sends."""
    return F.substring(_col(c), 1, STANCE_HEAD_CHARS)


def stance_request_key(c: Column | str, model: str = DEFAULT_STANCE_MODEL) -> Column:
    """SHA-256 hex of model, one LF and the text head; null for null text."""
    return F.sha2(F.concat(F.lit(model + "\n"), stance_head(c)), 256)


def stance_request_text(c: Column | str, template: str = DEFAULT_STANCE_TEMPLATE) -> Column:
    """The template with ``{post}`` replaced by the text head."""
    before, marker, after = template.partition("{post}")
    if not marker:
        return F.when(_col(c).isNotNull(), F.lit(template))
    return F.concat(F.lit(before), stance_head(c), F.lit(after))


def normalize_stance(reply: Column | str) -> Column:
    """Canonical label of the leftmost stance word in a reply, ignoring case.

    'Unknown' when no label word occurs; null for a null reply.
    """
    hit = F.lower(F.regexp_extract(_col(reply), r"(?i)(anti-iran|pro-iran|neutral)", 1))
    return (
        F.when(_col(reply).isNull(), F.lit(None).cast("string"))
        .when(hit == "anti-iran", F.lit("Anti-Iran"))
        .when(hit == "pro-iran", F.lit("Pro-Iran"))
        .when(hit == "neutral", F.lit("Neutral"))
        .otherwise(F.lit(STANCE_UNKNOWN))
    )


def failure_stance(error: Column | str) -> Column:
    """Stance category of a failed request: rate limits can be retried."""
    return F.when(_col(error).contains("429"), F.lit(STANCE_RETRY)).otherwise(F.lit(STANCE_UNKNOWN))

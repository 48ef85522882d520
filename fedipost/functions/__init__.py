"""Column -> Column expressions: cleaning steps, labels and request keys."""

from fedipost.functions.labels import (
    normalize_stance,
    stance_request_key,
    stance_request_text,
    subject_tag,
    text_key,
)
from fedipost.functions.text import (
    clean_patterns,
    flatten_newlines,
    lowercase,
    normalize_whitespace,
    remove_artifacts,
    remove_html_tags,
    remove_numbers,
    remove_punctuation,
    remove_social_tags,
    remove_stopwords,
    remove_urls,
    strip_markup,
)

__all__ = [
    "clean_patterns",
    "flatten_newlines",
    "lowercase",
    "normalize_whitespace",
    "remove_artifacts",
    "remove_html_tags",
    "remove_numbers",
    "remove_punctuation",
    "remove_social_tags",
    "remove_stopwords",
    "remove_urls",
    "stance_request_key",
    "stance_request_text",
    "strip_markup",
    "subject_tag",
    "text_key",
]

"""The visible text of web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkloom.llm.common import text_or_empty

_HIDDEN = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|aside|title|head|body|html|blockquote|pre|form|option)\b[^>]*|br\b[^>]*|hr\b[^>]*)>"
_TAGS = r"<[^>]*>"


def html_lines(html: str | Column) -> Column:
    """The visible lines of a page: text between block tags and line breaks, trimmed, none empty."""
    text = F.regexp_replace(text_or_empty(html), _HIDDEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), _TAGS, "")
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]*\n[\x20\x09-\x0D]*|^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"), "")

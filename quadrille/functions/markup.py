"""Column expressions for wiki markup: link targets, redirects, canonical page names and namespaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.text import as_column, trimmed

# Group 1 captures the text between "[[" and the next "]]" on the same line. If the link is unclosed, the
# second alternative consumes the rest of the line, which keeps matching linear on runs of opening brackets.
LINK_PATTERN = r"\[\[(?:(.*?)\]\]|.*+)"

NAMESPACES = ("Category", "Template", "File", "Portal", "Help")
MAIN_NAMESPACE = "Main"


def extract_link_targets(body: Column | str, pattern: str = LINK_PATTERN) -> Column:
    """Extract trimmed, non-empty link targets in order, preserving duplicates, labels and section anchors."""
    raw_targets = F.regexp_extract_all(body, F.lit(pattern), 1)
    return F.array_remove(F.transform(raw_targets, trimmed), "")


def is_redirect(body: Column | str) -> Column:
    """Return whether the page body starts with ``#REDIRECT``, ignoring case."""
    return as_column(body).rlike(r"(?i)\A#REDIRECT")


def canonical_name(name: Column | str) -> Column:
    """Normalize a page name: strip the label and section, replace underscores with spaces, uppercase a leading a-z."""
    base_name = F.substring_index(F.substring_index(name, "|", 1), "#", 1)
    normalized = trimmed(F.replace(base_name, F.lit("_"), F.lit(" ")))
    first_char = F.substring(normalized, 1, 1)
    first_char_upper = F.when(
        first_char.between("a", "z"), F.upper(first_char)
    ).otherwise(first_char)
    return F.concat(first_char_upper, F.substr(normalized, F.lit(2)))


def namespace_of(name: Column | str) -> Column:
    """Return the namespace prefix of a page name, defaulting to ``Main``."""
    prefix = F.substring_index(name, ":", 1)
    return F.when(
        prefix.isin(*NAMESPACES) & (prefix != as_column(name)), prefix
    ).otherwise(MAIN_NAMESPACE)

"""Parse and format lines of the adjacency, page count and rank text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literals defined by the file formats.
FIELD_SEPARATOR = "    "
PLACEHOLDER_RANK = "1.0"
COUNT_PREFIX = "N=\t"

_PADDING = r"[\x00-\x20]"
_OUTER_PADDING = rf"\A{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z"
_PADDED_SEPARATOR = rf"(?<!{_PADDING}){_PADDING}*?{FIELD_SEPARATOR}{_PADDING}*+"
_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def has_content(line: Column | str) -> Column:
    """Check whether a line contains anything other than spaces and control characters."""
    return F.regexp_like(line, F.lit(r"[^\x00-\x20]"))


def strip_padding(field: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters from a field."""
    return F.regexp_replace(field, _OUTER_PADDING, "")


def parse_adjacency_fields(line: Column | str) -> Column:
    """Split a non-blank adjacency line (either layout) into non-empty title, rank and links."""
    return F.split(strip_padding(line), _PADDED_SEPARATOR)


def parse_rank(field: Column) -> Column:
    """Parse a field as a finite, unsigned decimal number, returning null if it is invalid."""
    number = field.try_cast("double")
    return F.when(field.rlike(_NUMBER_PATTERN) & (number < float("inf")), number)


def join_link_fields(links: Column | str) -> Column:
    """Join links with the field separator used in adjacency lines."""
    return F.array_join(links, FIELD_SEPARATOR)


def format_initial_line(title: Column | str, links: Column | str) -> Column:
    """Format an adjacency line with the placeholder rank used before the first iteration."""
    rank = F.lit(f"{FIELD_SEPARATOR}{PLACEHOLDER_RANK}{FIELD_SEPARATOR}\t")
    return F.concat(title, rank, join_link_fields(links), F.lit(FIELD_SEPARATOR))


def format_state_line(title: Column | str, rank: Column, links: Column | str) -> Column:
    """Format an adjacency line with the title's current rank."""
    return F.concat_ws(FIELD_SEPARATOR, title, rank.cast("string"), links)


def format_rank_line(title: Column | str, rank: Column) -> Column:
    """Format a snapshot or report line. The rank round-trips to exactly the same double."""
    return F.concat_ws("\t", title, rank.cast("string"))


def format_count_line(page_count: Column) -> Column:
    """Format the single line of a page count file."""
    return F.concat(F.lit(COUNT_PREFIX), page_count.cast("string"))

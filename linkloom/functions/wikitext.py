"""Extract, validate and rewrite links in wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.columns import bind_once
from linkloom.functions.titles import to_page_name

# A link spans from "[[" to the nearest "]]" on the same line. If there is none, the second
# alternative consumes the rest of the line, keeping the scan linear on many unclosed brackets.
_LINK_OR_UNCLOSED = r"\[\[(?:(.*?\]\])|.*)"
_INVALID_TARGET_CHARS = r"[\[\]|\n\r\x{85}\x{2028}\x{2029}]"

# Characters that invalidate a target: the namespace or interwiki delimiter, the section marker,
# and the field separator of rank files.
BANNED_IN_TARGET = {"colon": ":", "section": "#", "tab": "\t"}
LINK_STATUSES = ("empty", *BANNED_IN_TARGET, "self", "kept")


def extract_link_spans(text: Column | str) -> Column:
    """Extract all links in order, each excluding its ``[[`` but including its ``]]``."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_LINK_OR_UNCLOSED), 1), "")


def extract_link_body(span: Column | str) -> Column:
    """Return the raw text between the brackets of a span from ``extract_link_spans``."""
    return F.substring_index(span, "]]", 1)


def parse_link_target(link_body: Column | str) -> Column:
    """Return the target page name of the innermost link, without its label."""
    # Links never contain a newline, so it is a safe sentinel for each nested "[[".
    nested = F.btrim(F.replace(link_body, F.lit("[["), F.lit("\n")), F.lit("\n"))
    return to_page_name(F.substring_index(F.substring_index(nested, "\n", -1), "|", 1))


def is_valid_target(src: Column, dst: Column) -> Column:
    """Check that ``dst`` is non-empty, differs from ``src`` and has no banned characters."""
    is_valid = (dst != "") & (dst != src)
    for character in BANNED_IN_TARGET.values():
        is_valid &= ~dst.contains(character)
    return is_valid


def classify_link(src: Column, dst: Column) -> Column:
    """Return the first status in ``LINK_STATUSES`` that applies to a link."""
    status = F.when(dst == "", "empty")
    for name, character in BANNED_IN_TARGET.items():
        status = status.when(dst.contains(character), name)
    return status.when(dst == src, "self").otherwise("kept")


def extract_link_targets(text: Column | str) -> Column:
    """Extract all link targets, unfiltered and in order. Null text yields an empty array."""
    targets = F.transform(
        extract_link_spans(text),
        lambda span: parse_link_target(extract_link_body(span)),
    )
    return F.coalesce(targets, F.array())


def filter_valid_targets(src: Column, targets: Column | str) -> Column:
    """Return the distinct ``targets`` that are valid edges from ``src``, sorted by code point."""
    return F.sort_array(
        F.filter(F.array_distinct(targets), lambda dst: is_valid_target(src, dst))
    )


def mask_links(text: Column | str, marker: str) -> Column:
    """Replace each link in the text with ``marker``."""

    def append_masked(prefix: Column, match: Column) -> Column:
        return F.concat_ws(
            "", prefix, F.when(match.endswith("]]"), marker).otherwise(match)
        )

    matches = F.regexp_extract_all(text, F.lit(_LINK_OR_UNCLOSED), 0)
    return F.array_join(
        F.zip_with(F.split(text, _LINK_OR_UNCLOSED), matches, append_masked), ""
    )


def is_linkable_name(name: Column) -> Column:
    """Check whether a link targeting ``name`` would parse back as a single link to that name."""
    return ~name.rlike(_INVALID_TARGET_CHARS)


def retarget_link(link_body: Column | str, name: Column) -> Column:
    """Rewrite a link body to target ``name``. If it has no label, the old target becomes one."""
    nested = F.replace(link_body, F.lit("[["), F.lit("\n"))
    trimmed = F.rtrim(nested, F.lit("\n"))
    innermost = F.substring_index(trimmed, "\n", -1)
    start = F.length(trimmed) - F.length(innermost)
    label = F.substr(nested, start + F.instr(innermost, "|") + 1)
    rewritten = F.concat(F.left(nested, start), name, F.lit("|"), label)
    return F.replace(rewritten, F.lit("\n"), F.lit("[["))


def relinked(text: Column | str, changes: Column | str) -> Column:
    """Replace the links listed in ``changes``, each a 1-based ``link_no`` and a new ``raw`` body.

    Text segments and changes are merged by sorting, so the cost per link stays about the same
    even on pages with thousands of links.
    """

    def index_segments(segments: Column, offset: int) -> Column:
        return F.transform(
            segments, lambda segment, i: _text_segment(2 * i + offset, False, segment)
        )

    def build_replacements(links: Column) -> Column:
        def build_replacement(change: Column) -> Column:
            span = F.concat(F.lit("[["), change["raw"], F.lit("]]"))
            return _text_segment(links[change["link_no"] - 1]["place"], True, span)

        return F.transform(changes, build_replacement)

    def drop_replaced(segments: Column) -> Column:
        return F.filter(
            segments, lambda _, i: ~F.get(segments, i + 1)["is_new"].eqNullSafe(True)
        )

    plain_text = index_segments(F.split(text, _LINK_OR_UNCLOSED), 0)
    matches = index_segments(F.regexp_extract_all(text, F.lit(_LINK_OR_UNCLOSED), 0), 1)
    replacements = bind_once(
        F.filter(matches, lambda segment: segment["text"].endswith("]]")),
        build_replacements,
    )
    return F.array_join(
        bind_once(
            F.sort_array(F.concat(plain_text, matches, replacements)), drop_replaced
        )["text"],
        "",
    )


def _text_segment(position: Column, is_new: bool, text: Column) -> Column:
    return F.struct(
        position.alias("place"), F.lit(is_new).alias("is_new"), text.alias("text")
    )

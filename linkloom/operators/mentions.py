"""Find mentions of article titles in the plain text of pages.

The set of titles grows with the wiki, so it cannot be held in memory by each task, and the texts
have too many words to shuffle. Texts and titles are therefore tokenized, and a phrase (a word
n-gram) is joined to the titles only if it passes their Bloom filter. Title prefixes of 1, 2, 4,
... words are indexed too, so most text positions are pruned before longer phrases are built.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import wikitext
from linkloom.functions.columns import evaluate_once
from linkloom.functions.titles import to_page_name
from linkloom.operators.lineage import staged
from linkloom.operators.links import canonicalize_links, extract_links
from linkloom.operators.sieve import BloomFilter
from linkloom.operators.skew import skew_join

_WORD_CHARACTER = r"\p{L}\p{M}\p{N}"
# Matches a possibly empty word followed by one delimiter character.
_WORD = f"([{_WORD_CHARACTER}]*+)[^{_WORD_CHARACTER}]"
# Texts are searched in sections of this many words to keep rows small.
SECTION_WORDS = 512


def unlinked_mentions(pages: DataFrame) -> DataFrame:
    """Count each ``page_id``'s mentions (``n_mentions``) of every ``target`` it doesn't link to.

    The targets are articles and their redirects. Mentions of a page's own title are excluded.
    """
    targets = (
        pages.filter("ns = 0").select(to_page_name("title").alias("target")).distinct()
    )
    links = canonicalize_links(extract_links(pages.select("page_id", "title", "text")))
    linked = links.selectExpr("page_id", "dst AS target")
    return mentions(pages, targets).join(linked, ["page_id", "target"], "left_anti")


def mentions(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``target`` in each page's ``text``, outside links.

    Matching is case-insensitive and treats underscores as spaces. A mention must not be adjacent
    to a letter, mark or number, and a target containing none of those never matches. Mentions may
    overlap, and targets that differ only in case are each counted. The page's own ``title`` is
    excluded.
    """
    targets = targets.filter(F.col("target").rlike(f"[{_WORD_CHARACTER}]"))
    targets = staged(
        _with_words(targets.withColumn("phrase", _normalize_title("target")), "phrase")
    )
    lengths = sorted(
        n for (n,) in targets.select(F.size("words")).distinct().collect()
    ) or [1]
    prefix_lengths = [1 << level for level in range(lengths[-1].bit_length())]
    prefixes = targets.withColumn("n", F.explode(F.lit(prefix_lengths))).filter(
        "n < size(words)"
    )
    prefixes = prefixes.select(_phrase(F.lit(0), F.col("n")).alias("phrase"))
    prefix_filter = BloomFilter.of(prefixes.union(targets.select("phrase")), "phrase")

    # At each position, try only title lengths below twice the longest prefix passing the filter.
    offset = F.col("at")
    positions = prefix_filter.passing(
        _places(pages, lengths[-1]), _phrase(offset, F.lit(1))
    )
    positions = positions.withColumn("level", F.lit(0))
    for level, prefix_length in enumerate(prefix_lengths[1:]):
        can_extend = (F.col("level") == level) & (
            offset + prefix_length <= F.size("words")
        )
        positions = prefix_filter.marked(
            positions,
            F.when(can_extend, _phrase(offset, F.lit(prefix_length))),
            "passes",
        )
        prefix_matches = can_extend & F.col("passes")
        positions = positions.withColumn(
            "level", F.col("level") + prefix_matches.cast("int")
        )
    n_lengths = F.lit(
        [bisect_left(lengths, 2 * prefix_length) for prefix_length in prefix_lengths]
    )[F.col("level")]
    spans = positions.withColumn("n", F.explode(F.slice(F.lit(lengths), 1, n_lengths)))
    phrase = evaluate_once(_phrase(offset, F.col("n"))).alias("phrase")
    phrases = spans.filter("at + n <= size(words)").select("page_id", "own", phrase)

    candidates = BloomFilter.of(targets, "phrase").passing(
        phrases.filter("phrase != own"), "phrase"
    )
    counts = staged(
        candidates.groupBy("page_id", "phrase").agg(F.count("*").alias("n_mentions"))
    )
    matches = skew_join(
        counts, targets.select("phrase", "target"), "phrase", ["page_id"]
    )
    return matches.select("page_id", "target", "n_mentions")


def _places(pages: DataFrame, max_words: int) -> DataFrame:
    """Return one row per word, with its offset (``at``) in a section of the text.

    Sections overlap by ``max_words`` so that phrases can cross section boundaries.
    """
    # Normalization removes underscores, so masking links with one stops matches from spanning them.
    masked_text = wikitext.mask_links(F.replace("text", F.lit("_"), F.lit(" ")), "_")
    texts = pages.select(
        "page_id",
        _normalize_title("title").alias("own"),
        evaluate_once(F.lower(masked_text)).alias("text"),
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(SECTION_WORDS)))
    length = SECTION_WORDS + max_words
    sliced_cols = {
        name: F.slice(name, F.col("start"), length) for name in ("words", "ended")
    }
    sections = (
        _with_words(texts, "text")
        .drop("text")
        .withColumn("start", starts)
        .withColumns(sliced_cols)
    )
    n_positions = F.least(F.size("words"), F.lit(SECTION_WORDS))
    return sections.withColumn("at", F.explode(F.sequence(F.lit(0), n_positions - 1)))


def _normalize_title(title_col: str) -> Column:
    return F.lower(F.replace(title_col, F.lit("_"), F.lit(" ")))


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize ``text_col`` into ``words`` and ``ended`` (each word with its delimiter)."""
    padded_text = F.concat(text_col, F.lit(" "))
    delimited_words, words = (
        F.regexp_extract_all(padded_text, F.lit(_WORD), group) for group in (0, 1)
    )
    return df.withColumns({"words": words, "ended": delimited_words})


def _phrase(offset: Column, n_words: Column) -> Column:
    prefix = F.concat_ws("", F.slice("ended", offset + 1, n_words - 1))
    return F.concat(prefix, F.get("words", offset + n_words - 1))

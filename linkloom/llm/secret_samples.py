"""Synthetic training samples for the secret scanner, for teams without their own labelled data.

Real credentials must not end up in a training table. Since they are random, hash digests in common
encodings serve as positive samples instead. Negative samples are drawn from the corpus, so that long
words in its languages aren't classified as random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.sampling import sample_excerpts

# Common tokens in source code identifiers and paths, which a prose corpus lacks.
CODE_WORDS = """
    abstract access account action adapter add address api application args array async attribute
    auth background base batch bin block body buffer build builder button bytes cache callback
    channel check child class click client close code collection column com command common component
    config configuration connection container content context controller convert copy core count
    create current custom data database date debug default delete dependency description dev device
    directory display docs document download element empty enable encode end engine entry
    environment error event example exception execute export expression extension factory field
    file filter find first format frame function generate get global graph group handler hash header
    height helper home html http image implementation import index info init input install instance
    interface internal invalid item java job json key label last layout length level lib library
    line link list listener load local location lock log main manager map max memory message method
    min model module name network new next node null number object offset open operation options
    order org output package page parameter parent parse path policy pool position process product
    project property provider proxy public python query queue range read record reference register
    release remove render repository request resource response result retry return route row run
    schema search security select send server service session set settings share size socket source
    src start state static status storage stream string support sync system table target task
    template test text thread time timeout tools transaction type update url user usr utf utils
    valid value variable version view web widget width window with worker wrapper write xml zone
""".split()
_WORDS_PER_SAMPLE = 4


def generate_seed_samples(documents: DataFrame, max_excerpts: int = 2000) -> DataFrame:
    """Generate ``text`` and ``is_random`` samples using up to ``max_excerpts`` corpus excerpts."""
    ids = documents.sparkSession.range(20_000, numPartitions=2)
    code_words = [
        F.get(F.lit(CODE_WORDS), F.pmod(F.hash("id", F.lit(i)), F.lit(len(CODE_WORDS))))
        for i in range(_WORDS_PER_SAMPLE)
    ]
    phrases = _extract_phrases(sample_excerpts(documents, max_excerpts)).unionByName(
        ids.select(F.array(*code_words).alias("words"))
    )
    negatives = phrases.select(
        _generate_identifier(F.col("words")).alias("text"), F.lit(False)
    )
    positives = ids.select(
        F.explode(_generate_random_strings(F.col("id").cast("string"))), F.lit(True)
    )
    return negatives.union(positives).toDF("text", "is_random")


def _extract_phrases(excerpts: DataFrame) -> DataFrame:
    """Split excerpts into arrays of consecutive alphabetic ``words``."""
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![\w+/])[a-z]+(?![\w+/])"), 0
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(_WORDS_PER_SAMPLE)))
    return (
        excerpts.select(words.alias("words"))
        .filter(F.size("words") > 0)
        .select("words", starts.alias("start"))
        .select(F.slice("words", F.col("start"), _WORDS_PER_SAMPLE).alias("words"))
    )


def _generate_identifier(words: Column) -> Column:
    """Join the words in a common identifier or path style, or hash them to a numeric ID."""
    number = F.pmod(F.hash(words, F.lit("number")), F.lit(3000))
    date_str = F.date_add(F.lit("2018-01-01").cast("date"), number).cast("string")
    capitalized = F.transform(words, lambda word: F.initcap(word))
    styles = [
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.concat(F.lit("__"), F.array_join(words, "_"), F.lit("__")),
        F.array_join(words, "-"),
        F.array_join(words, "/"),
        F.xxhash64(words).cast("string"),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        F.initcap(F.array_join(words, "")),
        F.array_join(capitalized, ""),
        F.concat(
            words[0],
            F.array_join(F.slice(capitalized, 2, _WORDS_PER_SAMPLE), ""),
            number,
        ),
        F.concat(
            F.array_join(words, "_"), F.lit("_v"), number % 10, F.lit("_"), number
        ),
        F.concat_ws("/", F.lit(""), words[0], date_str, F.array_join(capitalized, "-")),
    ]
    return F.array(*styles)[F.pmod(F.hash(words), F.lit(len(styles)))]


def _generate_random_strings(seed: Column) -> Column:
    """Generate hex and alphanumeric strings in both cases, plus standard and URL-safe Base64."""
    digest = F.sha2(seed, 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 42)
    alphanumeric = F.translate(base64, "+/", "")
    short_hex = F.substring(digest, 1, 16)
    return F.array(
        short_hex,
        F.upper(short_hex),
        base64,
        F.translate(base64, "+/", "-_"),
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )

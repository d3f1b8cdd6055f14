"""Seed training data for the personal data tagger, for teams without labelled data of their own.

Synthetic names and numbers are inserted into excerpts of the corpus. The tagger thus learns what
ordinary text in that corpus looks like, and the table contains no real personal data.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.sampling import sample_excerpts
from linkloom.llm.spans import SPANS_TYPE, Span
from linkloom.llm.tasks import map_text_batches

Phrases = Mapping[str, Sequence[str]]

# Phrase templates by kind. Braces mark the personal data span. Placeholders: # is a digit, ^ an
# uppercase letter, ~ a word and & a capitalised word.
PHRASE_TEMPLATES = {
    "account": (
        "card {################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
        "IBAN {^^## #### #### #### #### ##}",
        "{^^####################}",
        "account number {##########}",
    ),
    "address": (
        "{### & Street}",
        "{## & Road}",
        "{#### & Avenue}",
        "{# & Lane}",
        "{### & Drive}",
        "lives at {## & Street}",
        "{#### & Boulevard}",
        "PO Box {####}",
    ),
    "birth_date": (
        "born {####-##-##}",
        "born on {##/##/####}",
        "DOB: {##/##/####}",
        "DOB {####-##-##}",
        "date of birth: {##.##.####}",
        "born on {## & ####}",
        "geboren am {##.##.####}",
    ),
    "id_number": (
        "{###-##-####}",
        "SSN {###-##-####}",
        "SSN: {#########}",
        "passport {^########}",
        "passport number {^^#######}",
    ),
    "mailbox": (
        "{~@~.com}",
        "{~.##@~#.~.org}",
        "{~.~@~.net}",
        "{~ [at] ~ [dot] com}",
        "{~(at)~.org}",
        "{~.~ (at) ~ (dot) net}",
        "{~[at]~[dot]org}",
    ),
    "name": (
        "Mr. {& &}",
        "Mr {&}",
        "Mrs. {& &}",
        "Mrs {&}",
        "Ms. {& &}",
        "Dr. {& &}",
        "Dr {& ^. &}",
        "Prof. {& &}",
        "Herr {& &}",
        "Frau {& &}",
        "Madame {& &}",
        "Monsieur {& &}",
        "Señora {& &}",
        "Dear {& &},",
        "my name is {& &}",
        "Name: {& &}",
        "contact {& &}",
        "Please contact {& &}",
        "Contact: {& &}",
        "signed by {& &}",
        "Regards, {& &}",
        "Sincerely, {& &}",
        "Attn: {& &}",
    ),
    "telephone": (
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "Tel. {#### ######}",
        "phone: {##########}",
        "call {###-####}",
    ),
}
# Hard negatives: text that resembles personal data but identifies no one.
NEGATIVE_TEMPLATES = (
    "in ####",
    "#",
    "##",
    "###",
    "#####",
    "######",
    "#.#",
    "version #.#.",
    "Version #.#.#",
    "version #.",
    "^^ ^^-^^ #.#.",
    "####-##-##",
    "on ##/##/####",
    "##.##.####",
    "## & ####",
    "##:##",
    "##:##:##",
    "####-####",
    "pages ###-###",
    "#,###,###",
    "$###.##",
    "##%",
    "(####)",
    "& &",
    "& & &",
    "& ^. &",
    "## & &",
    "### ~",
    "##########",
    "#.########",
    "## ## ## ##",
    "www.~.com",
    "https://~.org/~/####",
    "~.~",
    "~-~",
    "@~",
    "[~]",
    "(~)",
    "^^^",
    "^#",
    "~#~##~#",
    '~ = "#~##~###~#"',
    '"##^#^^###^####^#"',
    "the street",
    "a road",
    "drive",
    "the name of &",
    "call &",
    "phone",
    "was born in &",
    "a box",
    "the dot",
    "at",
    "passport",
    "dear ~",
    "account",
    "------------",
    "............",
    "=-=-=-=-",
    "|---|---|",
    "- - - -",
    "////",
    "~ -- ~",
    "((~))",
    "#############",
    "################",
    "order ################",
    "a card",
    "contact ~",
    "please ~",
)
EXAMPLES_PER_EXCERPT = 4
_CONTEXT_WORDS = 7
_PUNCTUATION = (
    "_",
    "_",
    "_",
    "_",
    "_.",
    "_.",
    "_,",
    "_!",
    "_;",
    "(_)",
    "(_),",
    "<_>",
    '"_"',
)
_FILLER_WORDS = (
    "the report of this week was read and it is with our team for a second look".split()
)


def generate_seed_examples(
    documents: DataFrame, max_excerpts: int = 1500, phrases: Phrases = PHRASE_TEMPLATES
) -> DataFrame:
    """Generate labelled ``text`` and ``spans`` from up to ``max_excerpts`` excerpts plus filler.

    To train on other formats or kinds, pass ``phrases`` in the same syntax as ``PHRASE_TEMPLATES``.
    """
    filler = documents.sparkSession.range(500, numPartitions=1).select(
        F.col("id").cast("string")
    )
    excerpts = sample_excerpts(documents, max_excerpts).union(filler)
    return map_text_batches(
        excerpts, partial(_label_batch, phrases), f"text string, spans {SPANS_TYPE}"
    )


def _label_batch(phrases: Phrases, batch: pa.RecordBatch) -> dict:
    examples = []
    templates = [
        (kind, template)
        for kind, kind_templates in phrases.items()
        for template in kind_templates
    ]
    for excerpt in batch["text"].to_pylist():
        rng = Random(excerpt)
        # Drop words containing a digit or an @, since they could be unlabelled personal data.
        words = [word[:30] for word in excerpt.split() if not re.search(r"[\d@]", word)]
        examples += [
            _generate_example(words or _FILLER_WORDS, templates, rng)
            for _ in range(EXAMPLES_PER_EXCERPT)
        ]
    return dict(zip(("text", "spans"), zip(*examples)))


def _generate_example(
    words: list[str], templates: list[tuple], rng: Random
) -> tuple[str, list[Span]]:
    insert_at = rng.randrange(len(words))
    n_before, n_after = rng.choices(range(_CONTEXT_WORDS + 1), k=2)
    opening, closing = rng.choice(_PUNCTUATION).split("_")
    left_context = " ".join([*words[max(insert_at - n_before, 0) : insert_at], opening])
    right_context = " ".join([closing, *words[insert_at : insert_at + n_after]])
    if rng.random() < 0.5:
        negatives = [rng.choice(NEGATIVE_TEMPLATES)] * rng.choice([1, 1, 1, 5])
        return (
            left_context + _fill_template(" ".join(negatives), rng) + right_context,
            [],
        )
    kind, template = rng.choice(templates)
    cue, span_text, suffix = re.split("[{}]", _fill_template(template, rng))
    start = len(left_context + cue)
    return left_context + cue + span_text + suffix + right_context, [
        Span(start, start + len(span_text), kind)
    ]


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] in "#^":
            return rng.choice(
                string.digits if placeholder[0] == "#" else string.ascii_uppercase
            )
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.title() if placeholder[0] == "&" else word

    return re.sub("[#^~&]", fill_placeholder, template)

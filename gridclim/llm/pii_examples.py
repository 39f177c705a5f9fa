"""Generate training sentences by injecting synthetic PII into excerpts of an unlabelled corpus.

All names, numbers and keys are randomly generated, not real personal data. Hard negatives
(versions, prices, ordinary dates) are also injected so the model learns not to flag them.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from gridclim.llm.pii_patterns import Span
from gridclim.llm.tables import bounded_sample
from gridclim.llm.tasks import select_id_and_text

# Common English, German, French and Spanish words used to fill the templates below.
_WORDS = {
    "given": "Anna Ben Carlos Chloé David Elena Emma Fatima Hans James Jane Jean John José Julia "
    "Laura Lucas Maria Marie Mary Michael Omar Paul Peter Pierre Priya Robert Sarah Sofía Wei",
    "family": "Becker Bernard Brown Chen Davis Doe Dubois Fischer García Johnson Jones Khan Kim "
    "López Martin Martínez Miller Moreau Müller Nguyen Patel Pérez Schmidt Smith Taylor Wilson",
    "place": "Baker Church Elm High Lake Main Maple Market Mill Oak Park Station Victoria",
    "way": "Avenue Ave Boulevard Drive Lane Rd Road St Street",
    "month": "January February March April May June July August September October November "
    "December",
}

# Format placeholders: # is a digit, ^ an uppercase letter or digit, ~ a hex digit, ? alphanumeric.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
_DATES = [
    "19##-0#-1#",
    "1#/0#/19##",
    "2#.0#.19##",
    "1# {month} 19##",
    "{month} 2#, 19##",
]

# Each entry is (entity kind, value formats, surrounding contexts). The kind is None for non-PII.
_TEMPLATES = [
    (
        "name",
        ["{given} {family}"] * 3
        + ["{given} {given} {family}", "{given} {family}-{family}"],
        [
            "%s",
            "%s",
            "my name is %s",
            "Name: %s",
            "contact %s",
            "signed by %s",
            "Dear %s,",
        ]
        + ["ich heiße %s", "je m'appelle %s", "me llamo %s"],
    ),
    (
        "name",
        ["{family}", "{given} {family}"],
        [
            "Mr. %s",
            "Mrs. %s",
            "Ms. %s",
            "Dr. %s",
            "Herr %s",
            "Frau %s",
            "Mme %s",
            "Sra. %s",
        ],
    ),
    (
        "address",
        [
            "## {place} {way}",
            "### {place} {way}",
            "#### {family} {way}",
            "{family}straße ##",
        ]
        + ["## rue {family}", "Calle {family} ##"],
        ["%s", "lives at %s", "Address: %s", "ship to %s,", "wohnt in der %s"],
    ),
    (
        "telephone",
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0### #######",
            "0# ## ## ## ##",
        ],
        ["%s", "call %s", "Tel: %s", "phone %s", "mobile: %s"],
    ),
    (
        "birthdate",
        _DATES,
        ["born %s", "born on %s", "DOB: %s", "date of birth: %s", "geboren am %s"],
    ),
    ("ssn", ["###-##-####"], ["%s", "SSN %s", "SSN: %s", "social security number %s"]),
    ("secret", ["AKIA" + "^" * 16], ["%s", "%s", "key %s"]),
    (
        "secret",
        [
            placeholder * length + "#" + placeholder * 2
            for placeholder in "~?"
            for length in (7, 15, 29, 37)
        ],
        [
            "password=%s",
            "password: %s",
            'token = "%s"',
            "token=%s",
            "api_key=%s",
            "secret: %s",
        ]
        + ["Bearer %s", "ghp_%s"],
    ),
    (None, _DATES, ["%s", "published on %s", "updated %s", "Date: %s"]),
    (
        None,
        ["#", "##", "19##", "20##", "#.#", "#.##.#", "##,###", "##:##"]
        + ["#" * length for length in (6, 10, 16)]
        + ["3##.###.#.##", "##-##", "#### #### ####"],
        [
            "%s",
            "%s",
            "version %s",
            "order %s",
            "page %s",
            "$%s",
            "Chapter %s",
            "ISBN %s",
            "(%s)",
        ],
    ),
    (None, ["~" * 7, "~" * 40], ["commit %s", "checksum %s", "id=%s"]),
    (
        None,
        [
            "New York",
            "United Nations",
            "General Public License",
            "CC BY #.0",
            "{month}",
            "HTTP",
        ]
        + ["{place} {place}", "INTERNATIONALIZATION"],
        ["%s", "the %s", "in %s"],
    ),
]

_EXCERPT_CHARACTERS = 140
_FALLBACK_PROSE = "The meeting ended early. Nobody asked about it, and we went home."
_POSSIBLE_PII_PATTERN = r"[0-9@]|[A-Z]{12}"


class LabelledSentence(NamedTuple):
    """A short text annotated with all of its PII spans, as code point offsets."""

    text: str
    spans: list[Span]


def generate_training_sentences(
    documents: DataFrame, size: int = 5000
) -> list[LabelledSentence]:
    """Generate ``size`` sentences from excerpts of at most ``size`` randomly sampled documents.

    Excerpts that may contain real PII are skipped, since that PII would be unlabelled.
    """
    n_starts = greatest(F.length("text") - _EXCERPT_CHARACTERS, lit(1))
    start = pmod(xxhash64("doc_id"), n_starts)
    excerpt = substring("text", start.cast("int") + 1, _EXCERPT_CHARACTERS).alias(
        "excerpt"
    )
    sample = bounded_sample(
        select_id_and_text(documents).select("doc_id", excerpt), col("doc_id"), size
    )
    clean_excerpts = (
        row.excerpt
        for row in sample.collect()
        if not re.search(_POSSIBLE_PII_PATTERN, row.excerpt)
    )
    excerpts = [_FALLBACK_PROSE, *sorted(clean_excerpts)]
    rng = random.Random(0)
    return [inject_entity(excerpts[i % len(excerpts)], rng) for i in range(size)]


def inject_entity(text: str, rng: random.Random) -> LabelledSentence:
    """Insert one random entity or hard negative into the text at a word boundary."""
    kind, formats, contexts = rng.choice(_TEMPLATES)
    value = re.sub(
        r"[#^~?]", lambda match: rng.choice(_ALPHABETS[match[0]]), rng.choice(formats)
    )
    value = re.sub(
        r"{(\w+)}", lambda match: rng.choice(_WORDS[match[1]].split()), value
    )
    prefix, _, suffix = rng.choice(contexts).partition("%s")
    words = text.split(" ")
    insert_at = rng.randrange(len(words) + 1)
    head = " ".join([*words[max(insert_at - 8, 0) : insert_at], prefix])
    tail = " ".join([suffix, *words[insert_at : insert_at + 8]])
    return LabelledSentence(
        head + value + tail, [Span(kind, len(head), len(head + value))] if kind else []
    )

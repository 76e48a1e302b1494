"""Synthetic PII training data for an unlabelled corpus, using the corpus's own text as context.

Each example contains one value: either PII or a hard negative such as an order number, a version
or a date. Some values are identifiable by format alone, others only by a preceding cue word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.llm.bounded import bounded_sample
from tillback.llm.pii_features import PII_CUES, NON_PII_CUES
from tillback.llm.pii_spans import (
    MONTHS,
    STREET_SUFFIXES,
    TITLES,
    iban_remainder,
    passes_luhn,
)
from tillback.llm.tasks import map_batches

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_EXAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(SPAN_FIELDS))}
)
_EXCERPTS, _EXCERPT_CHARS = 200, 600
# Oversample the kinds with the most formats and hard negatives.
_KIND_WEIGHTS = {
    "phone": 6,
    "card": 5,
    "email": 3,
    "ip": 2,
    "birth_date": 4,
    "national_id": 2,
}

# Template syntax: # is any digit, ! is a digit from 2 to 9, ^ is a hexadecimal digit, and <...>
# is a key of _PLACEHOLDER_GENERATORS.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "<word>@<word>.<ending>",
        "<word>.<word>##@<word>.<word>.<ending>",
        "<word>(at)<word>.<ending>",
        "<word><at><word><dot><ending>",
        "<word>.<word><at><word><dot><ending>",
        "<word><dot><word>#<at><word><dot><word><dot><ending>",
    ],
    "ip": [
        "<byte>.<byte>.<byte>.<byte>",
        "2001:^^^:^^^^::^^^",
        "2^^^:^^^^:^^^^:^^:^^^^:^^^:^^^^:^^^^",
    ],
    "card": ["<card>"],
    "phone": [
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "1-!##-!##-####",
        "+1 (!##) !##-####",
        "+1-!##-!##-####",
        "+!# ## #### ####",
        "+!# # ## ## ## ##",
        "+!###########",
        "0!# #### ####",
        "0!### ######",
        "0! ## ## ## ##",
    ],
    "iban": ["<iban>"],
    "national_id": ["###-##-####"],
    "address": [
        "!# <name> <street>",
        "!### <name> <name> <street>",
        "! <name> <street>",
    ],
    "name": ["<name>", "<name> <name>"],
}
_CUE_DEPENDENT_FORMATS = {
    "phone": ["!#########", "!##-####", "!## !## ####", "!## ### ###"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": [
        "19##-0!-1#",
        "1#/0!/19##",
        "2#.0!.200#",
        "1# <month> 19##",
        "<month> !, 20##",
    ],
}
_HARD_NEGATIVE_FORMATS = [
    *(
        template
        for templates in _CUE_DEPENDENT_FORMATS.values()
        for template in templates
    ),
    *("#" * num_digits for num_digits in range(7, 21)),
    "#### #### #### ####",
    "####-####-####-####",
    "978-#-###-#####-#",
    "17###########",
    "19##-20##",
    "19## 19## 20## 20##",
    "20##-0!-1# 1#:0#:0#",
    "!#.######",
    "!.###.###",
    "! ### ###",
    "$!#####.##",
    "## ### # #### ## ###",
    "!# !# !# !# !# !#",
    "#####-####",
    "!#(!) ###-###",
    "!##.!##.9##.###",
    "#.#.#.#.##.#",
    "^^:^^:^^:^^:^^:^^",
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "^" * 40,
    "a#########f##############e",
    "AB################",
    "<word> @ #.##",
    "<word> at <word> dot <word>",
    "<word> at <word>.<ending> @<word>",
]


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int, text_col: str = "text"
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` with ground-truth ``spans``.

    Context words are sampled from up to 200 of the documents.
    """
    excerpts = docs.select(
        F.left(text_col, F.lit(_EXCERPT_CHARS)).alias("excerpt")
    ).dropna()
    sample = bounded_sample(excerpts, "excerpt", _EXCERPTS, docs.count()).collect()
    word_pattern = re.compile(r"[^\W\d_]{1,20}[.,]?")
    words = [
        w for row in sample for w in row.excerpt.split() if word_pattern.fullmatch(w)
    ] or ["and"]

    def generate_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        examples = (
            _generate_example(Random(seed), words) for seed in batch["id"].to_pylist()
        )
        texts, spans = zip(*examples, strict=True)
        yield {"text": texts, "spans": spans}

    return map_batches(
        docs.sparkSession.range(num_examples, numPartitions=4),
        generate_batch,
        _EXAMPLE_SCHEMA,
    )


def _generate_example(random: Random, words: list[str]) -> tuple[str, list[tuple]]:
    def sample_context() -> str:
        start = random.randrange(len(words))
        return " ".join(words[start : start + random.randrange(12)])

    draw = random.random()
    if draw < 0.5:
        kind, template = None, random.choice(_HARD_NEGATIVE_FORMATS)
    else:
        templates = _CUE_DEPENDENT_FORMATS if draw < 0.65 else _UNAMBIGUOUS_FORMATS
        kind = random.choices(
            list(templates), [_KIND_WEIGHTS.get(kind, 1) for kind in templates]
        )[0]
        template = random.choice(templates[kind])
    prefix = ""
    if 0.5 <= draw < 0.65 or random.random() < 0.35:
        prefix = random.choice(PII_CUES.get(kind, NON_PII_CUES))
        prefix += random.choice([" ", ": ", " is ", " me on "])
    if kind == "name":
        title = random.choice(TITLES)
        prefix += random.choice([f"{title}. ", f"{title} ", "name is "])
    suffixes = [" ", " ", " ", ". ", ", ", "\n"]
    # The base rules miss a value adjacent to another number, so only its format can identify it.
    if kind in ("card", "ip") or "-####" in template:
        suffixes += [" ##/## ", " ### ", f" {'#' * 20} ", " <byte>.<byte> "]
        prefix = prefix or _fill_format(
            random, random.choice(["", "", "", "", "#.<byte> ", "#-#### "])
        )
    before = f"{sample_context()} {prefix}".lstrip()
    value = _fill_format(random, template)
    text = (
        before
        + value
        + _fill_format(random, random.choice(suffixes))
        + sample_context()
    )
    return text, [(kind, len(before), len(before) + len(value))] if kind else []


def _fill_format(random: Random, template: str) -> str:
    charsets = {"#": string.digits, "!": string.digits[2:], "^": string.hexdigits[:16]}

    def fill_placeholder(match: re.Match) -> str:
        return (
            _PLACEHOLDER_GENERATORS[match[1]](random)
            if match[1]
            else random.choice(charsets[match[0]])
        )

    return re.sub(r"[#!^]|<(\w+)>", fill_placeholder, template)


def _random_word(random: Random) -> str:
    return "".join(
        random.choices(string.ascii_lowercase + "éü", k=random.randint(2, 11))
    )


def _random_card_number(random: Random) -> str:
    templates = ["4### #### #### ###", "#### #### #### ###", "4###########"]
    templates += ["37## ###### ####", "30## ###### ###"]
    number = _fill_format(random, random.choice(templates))
    check_digit = next(
        digit for digit in string.digits if passes_luhn(number.replace(" ", "") + digit)
    )
    return (number + check_digit).replace(" ", random.choice(["", " ", "-"]))


def _random_iban(random: Random) -> str:
    country, template = random.choice(
        [("DE", "#" * 18), ("FR", "#" * 23), ("GB", "BANK" + "#" * 14)]
    )
    account = _fill_format(random, template)
    iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    return random.choice(["", " "]).join(re.findall(".{1,4}", iban))


_PLACEHOLDER_GENERATORS = {
    "word": _random_word,
    "name": lambda random: _random_word(random).capitalize(),
    "at": lambda random: random.choice(
        [" @ ", " at ", " [at] ", "[at]", "(at)", " (AT) "]
    ),
    "dot": lambda random: random.choice([" dot ", " [dot] ", "[dot]", " (dot) "]),
    "ending": lambda random: random.choice(["com", "org", "net", "de", "fr", "es"]),
    "byte": lambda random: str(random.randrange(256)),
    "month": lambda random: random.choice(MONTHS),
    "street": lambda random: random.choice(STREET_SUFFIXES),
    "card": _random_card_number,
    "iban": _random_iban,
}

"""Generate labelled training data for the PII tagger from an unlabelled corpus.

Excerpts from a bounded sample of the corpus are labelled with the regexes. They are then augmented
with synthetic PII, in formats the regexes match and formats they miss, and with similar-looking
non-PII values as hard negatives. The synthetic values are random, not real personal data.
"""

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, make_valid_utf8, substring

from aidsift.functions.expressions import deterministic_uniform
from aidsift.llm.pii_patterns import Span, luhn_remainder, find_pattern_spans

_EXCERPT_CHARS = 300
# Placeholders: 9 = digit, X = hex digit, Z = letter or digit, B = integer up to 255, W = word.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.99@W9.W.com",
        "W_W9@W.W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W[at]W.net",
        "W (at) W (dot) org",
        "W @ W.com",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "2001:XXXX:XXX:XXXX:XXXX:XX:XXXX:XXXX",
        "fe80::XXXX:XXXX:XXX:XXXX",
    ),
    "card": (
        "4999999999999999",
        "5999 9999 9999 9999",
        "4999-9999-9999-9999",
        "3799 999999 99999",
        "349999999999999",
    ),
    "phone": (
        "+1 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "0999 9999999",
        "099 9999 9999",
    ),
    "secret": ("X" * 32, "X" * 40, "Z" * 24, "Z" * 40, "sk_" + "Z" * 28),
    None: (
        "9",
        "99",
        "1999",
        "9.9",
        "v9.9.9",
        "2029-09-19",
        "19.09.2019",
        "99:99",
        "9,999.99",
        "99%",
        "#99999",
        "99-99",
        "@W",
        "W.com",
        "(W)",
        "(99)",
        "W9",
        "W-W 9.0.",
    ),
}
_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "({})",
    "contact: {}",
    "<{}>",
    "{}!!",
    "{}\n",
)
_SECRET_CONTEXT_TEMPLATES = (
    'token = "{}"',
    "api_key={}",
    "password: {}",
    "'secret': '{}'",
    "Bearer {}",
    "{}",
)
_FILLER_TEXT = "Please write to us if you have any questions about the order, and we will call you back."


class LabelledText(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def sample_labelled_texts(
    docs: DataFrame, max_documents: int = 1000, num_synthetic: int = 4000, seed: int = 0
) -> list[LabelledText]:
    """Sample up to ``max_documents`` labelled excerpts and add ``num_synthetic`` augmented copies."""
    sample_key = deterministic_uniform(seed, "doc_id")
    text = make_valid_utf8("text")
    max_offset = greatest(length(text) - _EXCERPT_CHARS, lit(0))
    start = (deterministic_uniform(seed + 1, "doc_id") * max_offset).cast("int") + 1
    sample_df = (
        docs.filter(sample_key * docs.count() < 2 * max_documents)
        .select(
            sample_key.alias("draw"),
            substring(text, start, _EXCERPT_CHARS).alias("excerpt"),
        )
        .filter("excerpt <> ''")
        .orderBy("draw", "excerpt")
    )
    excerpts = [row.excerpt for row in sample_df.take(max_documents)]
    return augment_with_synthetic_pii(excerpts, num_synthetic, random.Random(seed))


def augment_with_synthetic_pii(
    excerpts: list[str], num_synthetic: int, rng: random.Random
) -> list[LabelledText]:
    """Label excerpts by regex and append ``num_synthetic`` copies with one synthetic value each."""
    examples = [
        LabelledText(text, find_pattern_spans(text))
        for text in [*excerpts, _FILLER_TEXT]
    ]
    clean_word_lists = [
        example.text.split(" ") for example in examples if not example.spans
    ]
    for _ in range(num_synthetic):
        words = rng.choice(clean_word_lists)
        kind = rng.choice(list(_VALUE_TEMPLATES))
        value = _generate_synthetic_value(rng.choice(_VALUE_TEMPLATES[kind]), kind, rng)
        prefix, suffix = rng.choice(
            _SECRET_CONTEXT_TEMPLATES if kind == "secret" else _CONTEXT_TEMPLATES
        ).split("{}")
        insert_idx = rng.randrange(len(words) + 1)
        head = " ".join([*words[:insert_idx], prefix])
        tail = " ".join([suffix, *words[insert_idx:]])
        spans = [Span(kind, len(head), len(head) + len(value))] if kind else []
        examples.append(LabelledText(head + value + tail, spans))
    return examples


def _generate_synthetic_value(
    template: str, kind: str | None, rng: random.Random
) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "X": lambda: rng.choice("0123456789abcdef"),
        "Z": lambda: rng.choice(string.ascii_letters + 2 * string.digits),
        "B": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        value = value[:-1] + str(-luhn_remainder(payload + "0") % 10)
    return value

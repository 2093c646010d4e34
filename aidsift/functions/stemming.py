"""English stemming with the Porter2 algorithm (Snowball English, before version 3).

The input must be normalised text: lowercase and without apostrophes.
"""

import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Porter2 exception lists and suffix tables.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = frozenset("sky news howe atlas cosmos bias andes".split())
INVARIANT_SINGULARS = frozenset(
    "inning outing canning herring earring proceed exceed succeed".split()
)
VERB_SUFFIXES = frozenset("eed eedly ed edly ing ingly".split())
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_STEM_CACHE_SIZE = 200_000

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_FIRST_REGION = re.compile("gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*")
_NEXT_REGION = re.compile(".*?[aeiouy][^aeiouy]|.*")
_SHORT_SYLLABLE = re.compile("([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
_DOUBLE_CONSONANT = re.compile(r"([bdfgmnprt])\1$")


def stem_words(text: Column) -> Column:
    """Replace each space-separated word with its stem."""
    return arrow_udf(_stem_batches, StringType())(text)


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem each batch, splitting and joining in Arrow so Python only processes distinct words."""
    for texts in batches:
        word_lists = pc.split_pattern(texts, " ")
        encoded = word_lists.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        stems = pa.array(map(stem, distinct_words), texts.type)
        stem_lists = pa.ListArray.from_arrays(
            word_lists.offsets, stems.take(encoded.indices), mask=texts.is_null()
        )
        yield pc.binary_join(stem_lists, pa.scalar(" ", texts.type))


@lru_cache(_STEM_CACHE_SIZE)
def stem(word: str) -> str:
    """Return the stem of a word, treating digits and punctuation as consonants."""
    if len(word) <= 2 or word in INVARIANT_WORDS:
        return word
    if word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[word]
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1_start = _FIRST_REGION.match(word).end()
    r2_start = _NEXT_REGION.match(word, r1_start).end()

    word = _singular(word)
    if word in INVARIANT_SINGULARS:
        return word
    word = _strip_verb_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, COMPOUND_SUFFIXES, r1_start)
    word = _replace_suffix(
        word, DERIVATIONAL_SUFFIXES, r2_start if word.endswith("ative") else r1_start
    )
    word = _replace_suffix(word, RESIDUAL_SUFFIXES, r2_start)
    return _strip_silent_letter(word, r1_start, r2_start).replace("Y", "y")


def _split_longest_suffix(word: str, suffixes: Collection[str]) -> tuple[str, str]:
    if not word.endswith(tuple(suffixes)):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _singular(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1_start: int) -> str:
    base, suffix = _split_longest_suffix(word, VERB_SUFFIXES)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not _VOWEL.search(base):
        return word
    if _DOUBLE_CONSONANT.search(base):
        return base[:-1]
    is_short = len(base) == r1_start and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    base, suffix = _split_longest_suffix(word, replacements)
    if not suffix or len(base) < region_start:
        return word
    if (
        suffix in REQUIRED_PRECEDING_LETTERS
        and base[-1] not in REQUIRED_PRECEDING_LETTERS[suffix]
    ):
        return word
    return base + replacements[suffix]


def _strip_silent_letter(word: str, r1_start: int, r2_start: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2_start:
        return base
    if (
        word.endswith("e")
        and len(base) >= r1_start
        and not _SHORT_SYLLABLE.search(base)
    ):
        return base
    return word

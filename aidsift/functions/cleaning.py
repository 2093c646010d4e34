"""Text normalisation, shared by storage, training and classification.

Most rules apply to a single word, so they run in Arrow once per distinct word in a batch.
Spark's interpreted higher-order functions would scan every text once per rule.
"""

import string
from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, translate, when
from pyspark.sql.types import StringType

from aidsift.functions.stemming import stem_words

MIN_WORD_LENGTH = 3

# Control characters map to ASCII punctuation by position, so a newline becomes "+".
CONTROL_CHARACTERS = "".join(map(chr, range(32)))

# Matches punctuation that carries no meaning in a short message, and all non-ASCII characters.
NOISE_PATTERN = r'["#$%&()*>?@\[\\\]_`{|}~\x7f-\x{10ffff}]'

# Matches the "k" suffix in amounts such as 10k. This is the only regex in REPLACEMENTS.
THOUSANDS_PATTERN = "([0-9])k"

# Replacement rules for contractions, punctuation and abbreviations.
# Order matters: each rule is applied to the output of the previous one.
REPLACEMENTS = (
    ("what's", "what is "),
    ("'s", " "),
    ("'ve", " have "),
    ("n't", " not "),
    ("i'm", "i am "),
    ("'re", " are "),
    ("'d", " would "),
    ("'ll", " will "),
    (",", " "),
    (".", " "),
    ("!", " ! "),
    ("/", " "),
    ("^", " ^ "),
    ("+", " + "),
    ("-", " - "),
    ("=", " = "),
    ("'", " "),
    (THOUSANDS_PATTERN, "000"),
    (":", " : "),
    (" e g ", " eg "),
    (" b g ", " bg "),
    (" u s ", " american "),
    (" 9 11 ", "911"),
    ("e - mail", "email"),
    ("j k", "jk"),
)

# Patterns before this index contain no spaces, so they cannot match across words.
_FIRST_MULTIWORD_INDEX = next(
    i for i, (pattern, _) in enumerate(REPLACEMENTS) if " " in pattern
)


def normalize_text(text: Column, stop_words: Collection[str]) -> Column:
    """Lowercase text, drop stop words and short words, expand contractions and pad punctuation.

    Words are filtered before punctuation is stripped, so "the," is kept as "the".
    Null is treated as an empty string.
    """
    stop_word_array = pa.array(list(stop_words), pa.string())

    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            filtered = _filter_and_rewrite_words(texts.fill_null(""), stop_word_array)
            rewritten = reduce(
                _rewrite, REPLACEMENTS[_FIRST_MULTIWORD_INDEX:], filtered
            )
            yield _join_words(
                pc.ascii_split_whitespace(pc.ascii_trim_whitespace(rewritten))
            )

    return arrow_udf(normalize, StringType())(lower(_replace_control_chars(text)))


def clean_message(text: Column, stop_words: Collection[str]) -> Column:
    """Normalise the text and stem each word; return an empty string if no words remain."""
    return stem_words(normalize_text(text, stop_words))


def _rewrite(texts: pa.Array, rewrite: tuple[str, str]) -> pa.Array:
    pattern, replacement = rewrite
    if pattern == THOUSANDS_PATTERN:
        return pc.replace_substring_regex(texts, pattern, rf"\1{replacement}")
    return pc.replace_substring(texts, pattern, replacement)


def _replace_control_chars(text: Column) -> Column:
    translated = translate(text, CONTROL_CHARACTERS, string.punctuation)
    # Check first: translate is several times slower than rlike, and few texts need it.
    return when(text.rlike(r"\A[ -\x{10ffff}]*+\z"), text).otherwise(translated)


def _filter_and_rewrite_words(texts: pa.Array, stop_words: pa.Array) -> pa.Array:
    """Remove stop words and short words, then strip noise and apply the single-word rules."""
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    words = encoded.dictionary
    is_long_enough = pc.greater_equal(pc.utf8_length(words), MIN_WORD_LENGTH)
    keep_mask = pc.and_not(is_long_enough, pc.is_in(words, stop_words)).take(
        encoded.indices
    )
    denoised = pc.replace_substring_regex(words, NOISE_PATTERN, " ")
    rewritten = reduce(_rewrite, REPLACEMENTS[:_FIRST_MULTIWORD_INDEX], denoised)
    keep_cumsum = np.append(0, np.cumsum(keep_mask.to_numpy(zero_copy_only=False)))
    offsets = keep_cumsum[word_lists.offsets.to_numpy()]
    return _join_words(
        pa.ListArray.from_arrays(
            offsets, rewritten.take(encoded.indices.filter(keep_mask))
        )
    )


def _join_words(words: pa.ListArray) -> pa.Array:
    return pc.binary_join(words, pa.scalar(" ", words.type.value_type))

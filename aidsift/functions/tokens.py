"""Tokenisation, lemmatisation and sentence splitting for cleaned messages."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    trim,
)

from aidsift.functions.expressions import make_constant_lookup

# Matches an alphanumeric run or a single punctuation mark that remains after cleaning.
TOKEN_PATTERN = "([a-z0-9]+|[!^+=:;<-])"


def words(cleaned_text: Column) -> Column:
    """Split text on spaces, returning an empty array for empty text."""
    return array_remove(split(cleaned_text, " "), "")


def extract_raw_tokens(cleaned_text: Column) -> Column:
    """Extract the tokens of a text in order, without any dictionary lookup."""
    return regexp_extract_all(cleaned_text, lit(TOKEN_PATTERN))


def lemmatize(tokens: Column, lemmas: Mapping[str, str]) -> Column:
    """Replace each token with its lemma in a single pass, leaving unknown tokens unchanged."""
    lookup_lemma = make_constant_lookup(lemmas, "string")
    return transform(tokens, lambda token: coalesce(lookup_lemma(token), token))


def split_sentences(cleaned_text: Column) -> Column:
    """Split text into sentences on "!", the only sentence terminator left after cleaning."""
    sentences = transform(split(cleaned_text, "!"), lambda sentence: trim(sentence))
    return array_remove(sentences, "")


def first_token(sentence: Column) -> Column:
    """Return the first raw token of a sentence."""
    return regexp_extract(sentence, TOKEN_PATTERN, 1)


def any_sentence_starts_with(cleaned_text: Column, tokens: Collection[str]) -> Column:
    """Return whether any sentence starts with one of the raw ``tokens``."""
    lookup = make_constant_lookup(dict.fromkeys(tokens, True), "boolean")
    return exists(
        split_sentences(cleaned_text),
        lambda sentence: lookup(first_token(sentence)).isNotNull(),
    )

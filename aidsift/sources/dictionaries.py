"""Dictionaries used for text preprocessing.

Their size depends on the language, not on message volume, so they are collected to the driver
after a size check and embedded in the query plan as literals. Larger ones are joined as tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, regexp_replace

from aidsift.cluster import collect_bounded
from aidsift.sources.tables import Tables

MAX_DICTIONARY_WORDS = 1_000_000

# Part-of-speech tags for base-form and present-tense verbs.
VERB_TAGS = ("VB", "VBP")


@dataclass(frozen=True)
class Lexicon:
    """Stop words, a word-to-lemma mapping, and the raw tokens treated as verbs."""

    stop_words: list[str]
    lemmas: dict[str, str]
    verbs: list[str]


def fits_in_memory(tables: Tables, *names: str) -> bool:
    """Return whether each named dictionary is small enough to collect to the driver."""
    return all(tables.read(name).count() <= MAX_DICTIONARY_WORDS for name in names)


def lemma_table(tables: Tables) -> DataFrame:
    """Return each inflected ``word`` with its lower-cased, trimmed ``lemma``."""
    lemma = regexp_replace(lower("lemma"), r"(?U)\A\s+|\s+\z", "")
    return tables.read("lemmas").select("word", lemma.alias("lemma"))


def load_stop_words(tables: Tables) -> list[str]:
    """Load the stop words that are removed during cleaning."""
    return sorted(row.word for row in _collect_entries(tables, "stop_words"))


def load_lemmas(tables: Tables) -> dict[str, str]:
    """Load the mapping from each inflected word to its lower-cased, trimmed lemma."""
    return {
        row.word: row.lemma.lower().strip()
        for row in _collect_entries(tables, "lemmas")
    }


def load_word_tags(tables: Tables) -> dict[str, str]:
    """Load the mapping from each word to its most common part-of-speech tag."""
    return {row.word: row.tag for row in _collect_entries(tables, "word_tags")}


def load_lexicon(tables: Tables) -> Lexicon:
    """Load all dictionaries a model needs. A token is a verb if its lemma has a verb tag."""
    lemmas = load_lemmas(tables)
    tags = load_word_tags(tables)
    verbs = [
        word
        for word in {*lemmas, *tags}
        if tags.get(lemmas.get(word, word)) in VERB_TAGS
    ]
    return Lexicon(load_stop_words(tables), lemmas, sorted(verbs))


def _collect_entries(tables: Tables, name: str) -> list:
    return collect_bounded(tables.read(name), MAX_DICTIONARY_WORDS, f"rows in {name}")

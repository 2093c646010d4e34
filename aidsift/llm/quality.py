"""Score document quality with weak supervision. All text processing runs in the JVM.

Each rule is a labelling function that votes on per-document counts or abstains. A label model
estimates each rule's accuracy from the whole corpus, so a single outlier metric does not cause a
good document to be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.llm.corpus import WORD_PATTERN, expand_struct
from aidsift.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that checks a SQL expression over the text counts against two ranges."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 within ``good``, -1 outside ``tolerated``, and 0 in between or for nulls."""
        value = expr(self.measure)
        is_good = value.between(*self.good)
        is_bad = ~value.between(*self.tolerated)
        return when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    QualityRule("letters", "try_divide(n_letters, word_chars)", (0.92, 1), (0.88, 1)),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.5)),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", (0, 0.05), (0, 0.3)
    ),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (4, 6.5), (3, 7.5)),
    QualityRule(
        "short_words", "try_divide(n_short_words, n_words)", (0.2, 0.7), (0.1, 0.85)
    ),
    QualityRule(
        "variety", "try_divide(ln(n_distinct_words), ln(n_words))", (0.85, 1), (0.75, 1)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_word_lines)", (0, 0.1), (0, 0.3)
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.2)
    ),
    QualityRule(
        "closed_lines", "try_divide(n_closed_lines, n_word_lines)", (0.9, 1), (0.5, 1)
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the :func:`compute_text_counts` columns, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that a document is good. ``base_failed`` flags texts
    with fewer than 10 words or with over 20% of their words in duplicate n-grams. A document is
    ``kept`` if it is not flagged and its quality is at least ``min_quality``. The counts are
    computed once and only vote counts are shuffled. If ``keep_text`` is false, the text is dropped
    before materializing.

    Returns one row per input row. Each row is scored on its full text only, so duplicate rows get
    identical results and nulls in other columns have no effect. Null or empty text has no words
    and fails. Other columns pass through, unless they share a name with an output column.
    """
    counts_df = expand_struct(docs, compute_text_counts(col("text")))
    counts_df = materialize(counts_df if keep_text else counts_df.drop("text"))
    votes = [rule.vote() for rule in rules]
    quality = LabelModel.fit(counts_df, votes).posterior(votes)
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    scored_df = counts_df.withColumns({"base_failed": base_failed, "quality": quality})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace."""
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column, residual_chars: Column) -> Column:
        word_chars = length(concat_ws("", words))
        fields = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": _count_chars(residual_chars, "#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let_bind(_count_repeated_words, _window_hashes(words)),
            "n_letters": word_chars
            - length(residual_chars)
            + _count_chars(residual_chars, r"\p{L}\p{M}"),
            "n_capitals": _count_chars(residual_chars, r"\p{Lu}"),
            "n_exclamations": _count_chars(residual_chars, "!"),
            "n_short_words": size(
                F.filter(words, lambda word: length(word).isin(2, 3))
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_word_lines": size(lines),
            "n_closed_lines": size(F.filter(lines, _has_terminal_punctuation)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    return _let_bind(
        build_counts,
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Stripping a-z and whitespace leaves few characters, so counting them by class is cheap.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""),
    )


def _let_bind(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate each value once, no matter how often ``body`` references it, even inside lambdas."""
    bindings = struct(*(value.alias(f"value_{i}") for i, value in enumerate(values)))
    return transform(
        array(bindings),
        lambda bound: body(*(bound[f"value_{i}"] for i in range(len(values)))),
    )[0]


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _has_terminal_punctuation(line: Column) -> Column:
    """Check whether a line ends with sentence-final punctuation."""
    return line.substr(-4, 4).rlike(r"""[.!?"')\]…»”。！？।]\s*\z""")


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each n-gram of ``WINDOW_WORDS`` consecutive words."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts,
        lambda start: xxhash64(*(get(words, start + i) for i in range(WINDOW_WORDS))),
    )
    return when(size(words) >= WINDOW_WORDS, hashes).otherwise(
        array().cast("array<bigint>")
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.hash.isin(get(ngrams, i - 1).hash, get(ngrams, i + 1).hash)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_hashes = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    count = _let_bind(
        count_covered_words,
        _let_bind(find_duplicate_starts, sort_array(indexed_hashes)),
    )
    return when(size(array_distinct(hashes)) < size(hashes), count).otherwise(0)

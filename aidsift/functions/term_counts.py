"""Per-row term counts for unigrams and, optionally, bigrams.

Arrow hashes a whole batch of rows at once, which is several times faster than Spark's
interpreted higher-order functions and needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from aidsift.functions.arrow_lists import (
    build_struct_lists,
    lookup_indices,
    get_parent_indices,
)


class TermCounts(NamedTuple):
    """A COO matrix sorted by row: ``terms[term[i]]`` occurs ``count[i]`` times in ``row[i]``."""

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def count_terms_in_batch(
    tokens: pa.ListArray, max_ngram: int, vocabulary: pa.Array | None = None
) -> TermCounts:
    """Count the terms in a batch of token lists. A bigram is two adjacent tokens joined by a space.

    If ``vocabulary`` is given, count only its tokens and the bigrams with both tokens in it.
    """
    if max_ngram not in (1, 2):
        raise ValueError(f"max_ngram must be 1 or 2, not {max_ngram}.")
    flat_terms = tokens.flatten()
    row_indices = get_parent_indices(tokens)
    is_adjacent = row_indices[:-1] == row_indices[1:]
    if vocabulary is not None:
        keep_indices = np.flatnonzero(lookup_indices(flat_terms, vocabulary) >= 0)
        flat_terms = flat_terms.take(keep_indices)
        row_indices = row_indices[keep_indices]
        is_adjacent = (row_indices[:-1] == row_indices[1:]) & (
            np.diff(keep_indices) == 1
        )
    if max_ngram == 2 and len(row_indices):
        separator = pa.scalar(" ", flat_terms.type)
        bigrams = pc.binary_join_element_wise(
            flat_terms[:-1], flat_terms[1:], separator
        )
        flat_terms = pa.concat_arrays([flat_terms, bigrams.filter(is_adjacent)])
        row_indices = np.concatenate([row_indices, row_indices[1:][is_adjacent]])
    encoded = flat_terms.dictionary_encode()
    num_terms = max(len(encoded.dictionary), 1)
    flat_indices, counts = np.unique(
        row_indices * num_terms + encoded.indices.to_numpy(), return_counts=True
    )
    return TermCounts(encoded.dictionary, *np.divmod(flat_indices, num_terms), counts)


def term_counts(tokens: Column | str, max_ngram: int = 2) -> Column:
    """Return the distinct terms of a token array as ``(term, term_count)`` structs."""

    def count_terms(batch: pa.Array) -> pa.Array:
        counts = count_terms_in_batch(batch, max_ngram)
        terms = counts.terms.take(counts.term)
        return build_struct_lists(
            counts.row, len(batch), term=terms, term_count=counts.count
        )

    return arrow_udf(count_terms, "array<struct<term:string,term_count:bigint>>")(
        tokens
    )

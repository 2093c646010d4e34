"""Packed label strings such as ``water-1;meals-0`` and the sorted name arrays made from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    isnan,
    lit,
    sort_array,
    split,
    substring_index,
    transform,
)

from aidsift.functions.expressions import constant_array

COLUMN_PREFIX = "Cat_"

# A valid item is a name, a dash and one digit. Nothing is trimmed or case-folded.
VALID_ITEM_PATTERN = r"\A[a-z0-9_]+-[0-9]\z"

# A label is flagged only if its score is strictly greater than this threshold.
FLAG_THRESHOLD = 0.5


def label_array(labels: Sequence[str] = ()) -> Column:
    """Return the label names as an array literal."""
    return constant_array(labels, "string")


def items(packed: Column | str) -> Column:
    """Split a packed label string into items, keeping empty ones."""
    return split(packed, ";")


def is_valid_item(item: Column) -> Column:
    """Return whether an item consists of exactly a name, a dash and one digit."""
    return item.rlike(VALID_ITEM_PATTERN)


def item_name(item: Column) -> Column:
    """Extract the label name from a valid item."""
    return substring_index(item, "-", 1)


def parse_labels_strict(packed: Column) -> Column:
    """Return the sorted, distinct names of items that are exactly ``name-1``; empty for null."""
    # Check the suffix first so that most items skip the much slower regex.
    candidates = items(coalesce(packed, lit("")))
    positive_items = F.filter(
        candidates, lambda item: item.endswith("-1") & is_valid_item(item)
    )
    return sort_array(array_distinct(transform(positive_items, item_name)))


def join_labels(labels: Column) -> Column:
    """Join label names into one string, which is half the size of an array in a sort or shuffle."""
    return array_join(labels, ";")


def split_labels(joined: Column) -> Column:
    """Split the output of ``join_labels`` back into an array of names; empty for null."""
    return array_remove(items(coalesce(joined, lit(""))), "")


def parse_labels_loose(packed: Column, labels: Sequence[str]) -> Column:
    """Return the labels whose ``name-1`` is a substring of ``packed``, or all labels if it is null.

    This is the CSV loader's matching rule, under which ``high_water-1`` also sets ``water``.
    """
    # A match cannot span items, so only the few items containing "-1" need to be searched.
    search_text = array_join(
        F.filter(items(packed), lambda item: item.contains("-1")), ";"
    )

    def match_labels(text: Column) -> Column:
        return F.filter(
            label_array(labels),
            lambda label: text.isNull() | text.contains(concat(label, lit("-1"))),
        )

    return transform(array(search_text), match_labels)[0]


def multi_hot_encode(row_labels: Column, labels: Sequence[str]) -> Column:
    """Encode ``row_labels`` as a 0/1 array with one element per entry of ``labels``, in order."""
    return transform(
        label_array(labels), lambda label: array_contains(row_labels, label).cast("int")
    )


def filter_valid_scores(scores: Column) -> Column:
    """Drop ``(label, score)`` entries with a null label or a null or NaN score."""
    return F.filter(
        scores,
        lambda entry: entry.label.isNotNull()
        & entry.score.isNotNull()
        & ~isnan(entry.score),
    )


def labels_above_threshold(scores: Column) -> Column:
    """Return the sorted, distinct labels with a score above ``FLAG_THRESHOLD``."""
    flagged = F.filter(
        filter_valid_scores(scores), lambda entry: entry.score > FLAG_THRESHOLD
    )
    return sort_array(array_distinct(flagged.label))


def column_name(label: str) -> str:
    """Return the name of a label's 0/1 indicator column in wide tables."""
    return COLUMN_PREFIX + label


def format_label_title(label: str) -> str:
    """Format a label for display, e.g. ``high_water`` becomes "Cat High Water"."""
    return column_name(label).replace("_", " ").title()

r"""Split texts into pre-tokens, the units within which BPE merges are applied.

The splits match ``SPLIT_PATTERN``. They depend only on the classes of adjacent characters, so they
are computed with vectorized array operations, which is many times faster than regex matching.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from aidsift.llm.text_bytes import to_binary_array, to_utf8_buffer

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, unicode_property in (
        (_LETTER, "L"),
        (_NUMBER, "N"),
        (_SPACE, "White_Space"),
    ):
        for match in regex.finditer(rf"\p{{{unicode_property}}}+", all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def split_pretokens(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts and return the pre-tokens in order, plus the count per text."""
    data, offsets = to_utf8_buffer(texts)
    byte_classes = _classify_bytes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True

    # A run of one class includes a preceding space. Any other whitespace character directly before
    # the run becomes its own pre-token.
    is_whitespace_end = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(is_whitespace_end)
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_split[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_split[matches + 1] = False
        is_split[matches + len(contraction)] = True

    split_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, offsets)
    )


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class of the UTF-8 character that each byte belongs to."""
    byte_classes = class_table.take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = class_table[code_points][
            :, None
        ]
    return byte_classes

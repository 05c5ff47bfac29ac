r"""Split texts into pre-tokens, the spans that BPE merges never cross.

The boundaries match those of the byte-level regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole batch at once, from character class transitions.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from routewarden.llm.batches import unflatten_bytes, flatten_bytes

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A letter, a digit and a symbol. A character sharing a pre-token with none of them is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def split_pretokens(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened pre-tokens of all texts and the offsets that delimit each text.

    Every occurrence of a special token becomes its own pre-token and splits the surrounding text.
    """
    data, offsets = flatten_bytes(texts)
    special_spans = _find_special_tokens(special_tokens, data, offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[data[matches + step] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    splits = np.flatnonzero(is_start)
    return unflatten_bytes(data, splits).dictionary_encode(), splits.searchsorted(
        offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    char_classes = np.pad(_classify_code_points(range(128)), (0, 128))[data]
    non_ascii = data >= 128
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(distinct)[inverse], widths
    )
    return char_classes


def _classify_code_points(code_points: Collection[int]) -> np.ndarray:
    """Classify code points with ``tokenizers``, since regex engines differ in Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        matches = (
            len(split(example + character)) == 1 for example in _CHAR_CLASS_SAMPLES
        )
        return next(
            (index for index, matched in enumerate(matches) if matched),
            _WHITESPACE_CLASS,
        )

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)


def _find_special_tokens(
    tokens: Collection[bytes], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    spans = []
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, stop in pairwise(offsets):
            spans += [
                match.span() for match in pattern.finditer(data.data, start, stop)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)

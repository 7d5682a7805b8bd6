"""Split batches of texts into the pre-tokens of a byte-level BPE tokenizer.

A pre-token is a run of letters, digits or other symbols, each with at most one leading space; a run
of whitespace; an English contraction; or a special token. Merges never cross pre-token boundaries.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import to_byte_buffer, from_byte_buffer
from tillhouse.llm.terms import Terms

_LETTER, _DIGIT, _SIGN, _WHITE = range(4)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# This byte never occurs in valid UTF-8, so matches cannot span texts separated by it.
_TEXT_SEPARATOR = 0xFF


def parse_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens in a tokenizer's JSON; raise ValueError for unsupported tokenizers."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "expected a plain byte-level tokenizer, which does not alter its input"
        )
    return [token["content"] for token in added_tokens]


def split_pre_tokens(texts: pa.Array, special: list[str]) -> Terms:
    """Split each text into pre-tokens that concatenate back to the original text."""
    data, offsets = to_byte_buffer(texts)
    special_spans = _find_special_tokens(data, offsets, special)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_whitespace = char_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    contraction_spans = [
        (start, end)
        for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(data.data))
        if is_start[start] and not is_boundary[start + 1 : end].any()
    ]
    for start, end in [*contraction_spans, *special_spans]:
        is_start[start + 1 : end] = False
        is_start[end] = True

    starts = np.flatnonzero(is_start)
    return Terms.of(from_byte_buffer(data, starts), np.searchsorted(starts, offsets))


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special: list[str]
) -> np.ndarray:
    """Return the (start, end) byte spans of special tokens, using leftmost-longest matching."""
    if not special:
        return np.empty((0, 2), np.int64)
    sorted_tokens = sorted(map(str.encode, special), key=len, reverse=True)
    delimited_data = np.insert(data, offsets, _TEXT_SEPARATOR)
    matches = re.finditer(b"|".join(map(re.escape, sorted_tokens)), delimited_data.data)
    spans = np.array([match.span() for match in matches], np.int64).reshape(-1, 2)
    return spans - np.searchsorted(offsets + np.arange(len(offsets)), spans)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    char_classes = np.resize(_classify_code_points(np.arange(128)), 256)[data]
    non_ascii_indices = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[unique_code_points] = _classify_code_points(unique_code_points)
    char_classes[non_ascii_indices] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using ``tokenizers``, as its Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify_char(char: str) -> int:
        matches = (
            char_class
            for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
            if len(pre_tokenize(sample + char)) == 1
        )
        return next(matches, _WHITE)

    return np.array(
        [classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )

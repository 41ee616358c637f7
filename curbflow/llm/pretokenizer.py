r"""Vectorized pre-tokenizer that splits texts into the pieces that byte-level BPE merges independently.

The pieces are the matches of the standard split regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex is run. Each code point maps to a character class, and each class defines a transition function
of a small finite automaton. Function composition is associative, so a prefix scan gives the state at every position.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np


class CharClass(IntEnum):
    """The character class of a code point. The last four require lookahead."""

    LETTER, NUMBER, OTHER, WHITE = range(4)
    LAST_SPACE, LAST_WHITE, SHORT_SUFFIX, LONG_SUFFIX = range(4, 8)


class State(IntEnum):
    """Automaton states. The first four represent a run of the :class:`CharClass` with the same value."""

    LETTERS, NUMBERS, OTHERS, WHITES = range(4)
    AFTER_SPACE, BETWEEN_PIECES, ONE_MORE, TWO_MORE = range(4, 8)


# The White_Space characters outside Unicode's separator categories.
WHITESPACE_CONTROLS = "9-D 85"

# Letters and numbers added in Unicode 16.0. Python 3.13 ships with Unicode 15.1.
NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


@cache
def class_table() -> np.ndarray:
    """Build a lookup table from each code point to its base :class:`CharClass`."""
    class_by_category = {
        "L": CharClass.LETTER,
        "N": CharClass.NUMBER,
        "Z": CharClass.WHITE,
    }
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories[::2].encode(), np.uint8)
    table = np.full(len(major_categories), CharClass.OTHER, np.uint8)
    for category, char_class in class_by_category.items():
        table[major_categories == ord(category)] = char_class
    for char_class, spans in (
        (CharClass.WHITE, WHITESPACE_CONTROLS),
        (CharClass.LETTER, NEW_LETTERS),
        (CharClass.NUMBER, NEW_NUMBERS),
    ):
        for first, _, last in (span.partition("-") for span in spans.split()):
            table[int(first, 16) : int(last or first, 16) + 1] = char_class
    return table


def _next_state(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the state after consuming a code point, and whether that code point starts a piece."""
    if state == State.TWO_MORE:
        return State.ONE_MORE, False
    if state == State.ONE_MORE:
        return State.BETWEEN_PIECES, False
    if char_class in (CharClass.SHORT_SUFFIX, CharClass.LONG_SUFFIX):
        if state in (State.AFTER_SPACE, State.OTHERS):
            return State.OTHERS, False
        return (
            State.ONE_MORE if char_class == CharClass.SHORT_SUFFIX else State.TWO_MORE
        ), True
    if char_class in (CharClass.LAST_SPACE, CharClass.LAST_WHITE):
        return (
            State.AFTER_SPACE
            if char_class == CharClass.LAST_SPACE
            else State.BETWEEN_PIECES
        ), True
    return State(char_class), state not in (State(char_class), State.AFTER_SPACE)


class _Transitions(NamedTuple):
    """All reachable transition functions, encoded as integer ids so that composition is a table lookup."""

    of_kind: np.ndarray
    at_text_start: np.ndarray
    then: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_transitions() -> _Transitions:
    class_funcs = [
        tuple(_next_state(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    start_funcs = [(func[State.BETWEEN_PIECES],) * len(State) for func in class_funcs]
    func_ids, worklist = {}, class_funcs + start_funcs
    while worklist:
        if (func := worklist.pop()) not in func_ids:
            func_ids[func] = len(func_ids)
            worklist += [
                tuple(next_func[state] for state in func) for next_func in class_funcs
            ]

    funcs = np.array(list(func_ids))
    radix_powers = len(State) ** np.arange(len(State))
    order = np.argsort(funcs @ radix_powers)
    composed = (funcs[:, funcs] @ radix_powers).T
    starts_piece = np.array(
        [
            [_next_state(state, char_class)[1] for char_class in CharClass]
            for state in State
        ]
    )
    return _Transitions(
        np.array([func_ids[func] for func in class_funcs], np.int32),
        np.array([func_ids[func] for func in start_funcs], np.int32),
        np.ascontiguousarray(
            order[np.searchsorted(funcs @ radix_powers, composed, sorter=order)],
            np.int32,
        ),
        starts_piece[funcs[:, State.BETWEEN_PIECES]],
    )


def _prefix_scan(func_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix: combine adjacent pairs, scan them recursively, then fill in the remaining positions."""
    if len(func_ids) < 2:
        return func_ids
    prefixes = func_ids.copy()
    prefixes[1::2] = _prefix_scan(
        composition_table.take(
            func_ids[:-1:2] * len(composition_table) + func_ids[1::2]
        ),
        composition_table,
    )
    prefixes[2::2] = composition_table.take(
        prefixes[1:-1:2] * len(composition_table) + func_ids[2::2]
    )
    return prefixes


def _classify(
    code_points: np.ndarray, is_text_start: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Classify code points using lookahead. ``is_text_start`` must extend two positions past the end."""
    char_classes = class_lookup.take(code_points)
    is_whitespace = char_classes == CharClass.WHITE.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    char_classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), CharClass.LAST_SPACE, CharClass.LAST_WHITE
    )

    quotes = np.flatnonzero(code_points == ord("'"))
    first, second = (
        code_points.take(quotes + offset, mode="clip") * ~is_text_start[quotes + offset]
        for offset in (1, 2)
    )
    char_classes[quotes[np.isin(first, list(b"stmd"))]] = CharClass.SHORT_SUFFIX
    for suffix in (b"re", b"ve", b"ll"):
        char_classes[quotes[(first == suffix[0]) & (second == suffix[1])]] = (
            CharClass.LONG_SUFFIX
        )
    return char_classes


def piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the n + 1 byte offsets of the n pieces of the UTF-8 texts in ``data``, given the :func:`class_table`."""
    if not len(data):
        return np.zeros(1, np.int64)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
    char_classes = _classify(code_points, is_text_start, class_lookup)

    # Each text starts with a constant function that resets the state, so a single scan covers all texts.
    transitions = _build_transitions()
    text_starts = np.flatnonzero(is_text_start[:-2])
    func_ids = transitions.of_kind.take(char_classes)
    func_ids[text_starts] = transitions.at_text_start.take(char_classes[text_starts])
    prefixes = _prefix_scan(func_ids, transitions.then)[:-1]
    is_piece_start = is_text_start[:-2]
    is_piece_start[1:] |= transitions.starts_piece.take(
        prefixes * len(CharClass) + char_classes[1:]
    )
    return np.append(byte_offsets[is_piece_start], len(data))

"""Cutting texts into pre-tokens without regular expressions.

The cuts are those of the split pattern of byte-level BPE vocabularies:
English contractions, runs of letters, of numbers and of other marks (each
with one space before it, if there is one), and runs of white space.

Every character maps to a transition function over ten scanner states.
Composing such functions is associative and the functions that can arise are
few, so each gets a number and composition is a table look-up. A prefix scan
over these numbers gives the state after every character, many at a time, and
a character's state and its neighbours' states say whether a pre-token starts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

# Kinds of characters. Some letters matter after an apostrophe: 's 't 'm 'd 're 've 'll.
LETTER_KIND, ENDING, R_OR_V, SMALL_L, SMALL_E, NUMBER_KIND, MARK_KIND, APOSTROPHE, SPACE_KIND, BLANK_KIND = range(10)
# States after a character.
NOTHING, LETTER, NUMBER, MARK, QUOTE, NEEDS_E, NEEDS_L, CONTRACTED, SPACE, BLANK = STATES = range(10)
SCAN_ROWS = 64


def _matched(pattern: str, text: str) -> np.ndarray:
    """Code points of `text` that the pattern matches, by the vocabulary library's own Unicode tables."""
    matcher = tiktoken.Encoding("characters", pat_str=pattern, special_tokens={},
                                mergeable_ranks={bytes([i]): i for i in range(256)})
    found = b"".join(map(matcher.decode_single_token_bytes, matcher.encode_ordinary(text)))
    return np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, MARK_KIND, np.uint8)
    for first in range(0, 0x110000, 0x8000):
        text = "".join(chr(c) for c in range(first, first + 0x8000) if not 0xD800 <= c < 0xE000)
        for pattern, kind in ((r"\p{L}", LETTER_KIND), (r"\p{N}", NUMBER_KIND), (r"\s", BLANK_KIND)):
            kinds[_matched(pattern, text)] = kind
    for characters, kind in (("stmd", ENDING), ("rv", R_OR_V), ("l", SMALL_L), ("e", SMALL_E), ("'", APOSTROPHE), (" ", SPACE_KIND)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def _step(state: int, kind: int) -> int:
    if kind == SPACE_KIND:
        return SPACE
    if kind == BLANK_KIND:
        return BLANK
    if kind == NUMBER_KIND:
        return NUMBER
    if kind == MARK_KIND:
        return MARK
    if kind == APOSTROPHE:
        return MARK if state in (MARK, QUOTE, SPACE) else QUOTE
    if state == QUOTE:
        return {ENDING: CONTRACTED, R_OR_V: NEEDS_E, SMALL_L: NEEDS_L}.get(kind, LETTER)
    if (state, kind) in ((NEEDS_E, SMALL_E), (NEEDS_L, SMALL_L)):
        return CONTRACTED
    return LETTER


def _starts(before: int, state: int, after: int) -> bool:
    """Whether a pre-token starts at a character, by the states before, at and after it."""
    if state in (SPACE, BLANK):
        return before not in (SPACE, BLANK) or after not in (SPACE, BLANK, NOTHING)
    if state in (NEEDS_E, NEEDS_L):
        return after != CONTRACTED
    joins = {LETTER: (LETTER, SPACE, NEEDS_E, NEEDS_L), NUMBER: (NUMBER, SPACE), MARK: (MARK, QUOTE, SPACE)}
    return state == QUOTE or state in joins and before not in joins[state]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each kind, composition, result of function and state, pre-token starts)."""
    steps = [tuple(_step(s, k) for s in STATES) for k in range(10)]
    known = {tuple(STATES): 0}
    queue = list(known)
    for f in queue:
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    then = np.array([[known[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint8)
    starts = np.array([[[_starts(b, s, a) for a in STATES] for s in STATES] for b in STATES])
    return np.array([known[f] for f in steps], np.uint8), then, np.array(queue, np.uint8), starts


def _scan(functions: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place."""
    n = len(functions)
    out = functions.copy()
    if n <= SCAN_ROWS:
        for i in range(1, n):
            out[i] = then[out[i - 1], out[i]]
        return out
    columns = -(-n // SCAN_ROWS)
    grid = np.zeros(columns * SCAN_ROWS, np.uint8)
    grid[:n] = functions
    grid = grid.reshape(columns, SCAN_ROWS).T.copy()
    for i in range(1, SCAN_ROWS):
        grid[i] = then[grid[i - 1], grid[i]]
    before = np.zeros(columns, np.uint8)
    before[1:] = _scan(grid[-1], then)[:-1]
    return then[before[None, :], grid].T.reshape(-1)[:n]


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in UTF-8 `data` at which pre-tokens start; rows never share one."""
    if not len(data):
        return np.zeros(0, np.int64)
    of_kind, then, results, starts = _tables()
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    functions = of_kind[character_kinds()[characters]]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first = np.searchsorted(at, filled)
    # A row's first character forgets what came before: a function with the same result for every state.
    forget = {int(r[0]): i for i, r in reversed(list(enumerate(results))) if (r == r[0]).all()}
    alone = results[functions[first], NOTHING]
    reset = np.array([forget.get(s, 255) for s in STATES], np.uint8)
    functions[first] = reset[alone]
    state = results[_scan(functions, then), NOTHING]
    before, after = np.roll(state, 1), np.roll(state, -1)
    before[first] = NOTHING
    after[first - 1] = NOTHING
    return at[starts[before, state, after]]

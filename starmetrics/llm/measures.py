"""Counts that describe how a text is written: words, symbols, lines, repetition, letter case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmetrics.llm.textscan import BY_SPACE, blocks, find_words, mix, running_sum, windows

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
         "n_stops", "n_echoes", "n_bars")

_CLASSES = {name: np.isin(np.arange(256), list(members)) for name, members in {
    "n_symbols": b"#*$%&|<>",
    "n_upper": range(65, 91),
    "n_digits": range(48, 58),
    "n_stops": b".!?",
    "n_bars": b"|{}[]=_\\",
}.items()}
_NOT_NEWLINE = np.arange(256) != 10
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80   # of a character in UTF-8


def _repeats(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Places of the values that their text holds twice or more."""
    low = 64 - max(1, n.bit_length())    # the text's number goes into the bits above
    keys = np.sort((text.astype(np.uint64) << np.uint64(low)) | (hashes >> np.uint64(64 - low)))
    again = np.zeros(n, bool)
    again[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(low)).astype(np.int64)] = True
    at = np.flatnonzero(again[text])     # only these texts need their places sorted
    own = hashes[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    found = np.zeros(len(at), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return at[found]


def measure(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The counts of ``NAMES`` for each text (null counts as empty).

    ``n_repeat_words`` are the words inside runs of ``window`` words that the text holds more
    than once, the first run included; ``n_dup_lines`` the lines with a word that equal an
    earlier line of the text.
    """
    found: dict[str, list[np.ndarray]] = {name: [] for name in NAMES}
    for block in blocks(column):
        data, n = block.data, block.n
        total = running_sum(data)
        words = find_words(block, lower=False, total=total)
        found["n_words"].append(words.counts)
        chars = np.zeros(len(data) + 1, np.int64)
        np.cumsum((BY_SPACE & _FIRST_BYTE)[data], out=chars[1:])
        found["word_chars"].append(np.diff(chars[block.starts]))
        for name, table in _CLASSES.items():
            found[name].append(np.diff(np.searchsorted(np.flatnonzero(table[data]), block.starts)))

        echo = words.doc[1:][(words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])]
        found["n_echoes"].append(np.bincount(echo, minlength=n))

        runs = windows(words.hash, window)
        at = np.flatnonzero(words.doc[:len(runs)] == words.doc[len(words.doc) - len(runs):])
        again = at[_repeats(runs[at], words.doc[at], n)]
        change = np.zeros(len(words.hash) + 1, np.int64)
        change[again] += 1
        change[again + window] -= 1
        inside = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
        found["n_repeat_words"].append(np.diff(inside[np.concatenate([[0], np.cumsum(words.counts)])]))

        lines = find_words(block, _NOT_NEWLINE, total=total)
        worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        text, line = lines.doc[worded], lines.hash[worded]
        _, first = np.unique(line ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
        found["n_lines"].append(np.bincount(text, minlength=n))
        found["n_dup_lines"].append(found["n_lines"][-1] - np.bincount(text[first], minlength=n))
    return {name: np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64) for name, parts in found.items()}

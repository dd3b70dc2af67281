"""Plain-Python statements of what the corpus operators compute."""

from __future__ import annotations

import re
from collections import Counter


def plain_words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def lower(text):
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def measures(text):
    """Words, their characters, symbols, lines with a word, repeated lines, and words in repeated runs of eight."""
    found, lines = plain_words(text), [x for x in (text or "").split("\n") if plain_words(x)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        covered |= set(range(i, i + 8)) if often[window] > 1 else set()
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered))


def components(texts):
    """By position: shingles, smallest position reachable over links, and whether it is the text's own."""
    sets = []
    for text in texts:
        found = plain_words(lower(text))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label] if old != new else label
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def kept_words(texts):
    """Per text: words, how many lie in runs of 35 that come again anywhere, and the others joined by spaces."""
    found = [plain_words(text) for text in texts]
    often = Counter(tuple(w[i:i + 35]) for w in found for i in range(len(w) - 34))
    out = []
    for w in found:
        gone = set()
        for i in range(len(w) - 34):
            gone |= set(range(i, i + 35)) if often[tuple(w[i:i + 35])] > 1 else set()
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out

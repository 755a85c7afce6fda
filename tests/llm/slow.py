"""Brute-force reference implementations used to verify operator output."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(documents, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and b
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            groups.update(dict.fromkeys(merged := groups[id_a] | groups[id_b], merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def reference_periodic_runs(
    text: str | None, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every run, found by comparing the text with itself at every shift."""
    word_ids = np.unique(
        np.array(split_on_whitespace(text), object), return_inverse=True
    )[1]
    periods = {}
    for period in range(1, len(word_ids) // min_repeats + 1):
        breaks = np.array(
            [
                -1,
                *np.flatnonzero(word_ids[period:] != word_ids[:-period]).tolist(),
                len(word_ids) - period,
            ]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(breaks[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(
        word
        for i, word in enumerate(split_on_whitespace(text))
        if i not in dropped_indices
    )


def extract_lowercase_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}


def reference_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` per word, trying every single-letter deletion and wildcard."""
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                neighbours[word].add(shorter)
                neighbours[shorter].add(word)
    for words in words_by_pattern.values():
        for word in words:
            neighbours[word] |= words - {word}
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]

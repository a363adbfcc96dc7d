"""Brute-force reference implementations of the corpus operators."""

import math
import os
import re
import string
from collections import Counter
from functools import cache

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def remove_repeated_spans(texts, window):
    """Return each text's words with previously seen spans removed, processing the texts in order."""
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        removed = set()
        for start in range(len(tokens) - window + 1):
            span = " ".join(tokens[start : start + window])
            if span in seen:
                removed.update(range(start, start + window))
            seen.add(span)
        deduplicated.append(
            [word for position, word in enumerate(tokens) if position not in removed]
        )
    return deduplicated


def simhash(text, length=3):
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - length + 1, min(len(tokens), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[n : n + length]).encode(), 42)
        for n in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    hashes = np.array(fingerprints, np.uint64)
    labels = np.full(len(hashes), -1)
    for root in range(len(hashes)):
        frontier = [root] if labels[root] < 0 else []
        while frontier:
            neighbour_mask = (
                np.bitwise_count(hashes ^ hashes[frontier.pop()]) <= max_distance
            ) & (labels < 0)
            labels[neighbour_mask] = root
            frontier += np.flatnonzero(neighbour_mask).tolist()
    return labels.tolist()


def benchmark_hits(text, items, window):
    """Return a text's tokens, the contaminated token positions and the matching benchmark item ids."""

    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = (
            [item[n : n + size] for n in range(len(item) - size + 1)] if item else []
        )
        for start in range(len(tokens) - size + 1):
            if tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return tokens, sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@cache
def _segmentations(data, pieces):
    if not data:
        return [()]
    prefixes = (
        data[:size] for size in range(1, len(data) + 1) if data[:size] in pieces
    )
    return [
        (prefix, *rest)
        for prefix in prefixes
        for rest in _segmentations(data[len(prefix) :], pieces)
    ]


def enumerate_segmentation_stats(data, probabilities):
    """Return the total probability of all segmentations and the expected count of each piece."""
    paths = _segmentations(data, frozenset(probabilities))
    weights = [math.prod(map(probabilities.get, path)) for path in paths]
    expected_counts = Counter()
    for path, weight in zip(paths, weights):
        for piece in path:
            expected_counts[piece] += weight / sum(weights)
    return sum(weights), expected_counts


def allocate_budget(budget, children):
    """Allocate the budget by weight across {name: (weight, capacity)}, redistributing any overflow."""
    allocations, active = {}, dict(children)
    while active:
        unit_share = (budget - sum(allocations.values())) / sum(
            weight for weight, _ in active.values()
        )
        capped = {
            name: capacity
            for name, (weight, capacity) in active.items()
            if capacity <= unit_share * weight
        }
        if not capped:
            return allocations | {
                name: unit_share * weight for name, (weight, _) in active.items()
            }
        allocations |= capped
        active = {name: child for name, child in active.items() if name not in capped}
    return allocations


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_length = len(os.path.commonprefix([a, b]))
    return len(b) == len(a) + 1 and a[prefix_length:] == b[prefix_length + 1 :]


def spelling_variants(occurrences, min_length=5, min_count=3):
    """Return (word, form, root, n, n_near, form_n) for each word using all-pairs comparison."""
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if form and counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def phrase_counts(rows, max_words):
    """Count each (lang, n-gram) in (lang, text) rows. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(tokens)):
                sizes = range(min(max_words, len(tokens) - start) + 1)
                counts.update(
                    ("und" if lang is None else lang, tokens[start : start + size])
                    for size in sizes
                )
    return counts


def collocations(rows, min_count, limit, max_words=4):
    counts = phrase_counts(rows, max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        candidates = {
            gram: n
            for (code, gram), n in counts.items()
            if code == lang and len(gram) > 1 and n >= min_count
        }
        scored = []
        for gram, count in candidates.items():
            split_counts = [
                (counts[lang, gram[:k]], counts[lang, gram[k:]])
                for k in range(1, len(gram))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            phrase, score = " ".join(gram), 2_000_000 * count // (left + right)
            enclosing_counts = (
                n
                for other, n in candidates.items()
                if other != gram and f" {phrase} " in f" {' '.join(other)} "
            )
            if 100 * max(enclosing_counts, default=0) < 80 * count:
                scored.append(
                    (
                        -score,
                        -count,
                        phrase.encode(),
                        (phrase, count, left, right, counts[lang, ()], score),
                    )
                )
        result += [
            (lang, rank, *row[-1]) for rank, row in enumerate(sorted(scored)[:limit], 1)
        ]
    return result

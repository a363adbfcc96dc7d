"""Reference implementations of similarity scoring, role tagging and abbreviation for single labels."""

import re
import unicodedata
from functools import cache
from itertools import combinations

from waymark.functions.lexical import ARTICLES
from waymark.functions.text import ACCENTED


def words(label):
    return [word for word in label.split(" ") if word]


def clean(label):
    upper = label.upper().replace("Œ", "OE").replace("Æ", "AE")
    unaccented = "".join(
        unicodedata.normalize("NFD", c)[0] if c in ACCENTED else c for c in upper
    )
    return " ".join(re.findall("[A-Z0-9]+", unaccented))


def trigram(a, b):
    trigrams_a, trigrams_b = (
        {f"  {word} "[i : i + 3] for word in words(label) for i in range(len(word) + 1)}
        for label in (a, b)
    )
    return len(trigrams_a & trigrams_b) / max(len(trigrams_a | trigrams_b), 1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@cache
def spelling(a, b):
    distance = edits(a, b)
    mean_length = (len(a) + len(b)) // 2
    return max(
        trigram(a, b),
        (1 - distance / mean_length) ** 2 if distance < mean_length else 0.0,
    )


def content_words(label):
    return [word for word in words(label) if word not in ARTICLES]


def label_score(a, b):
    scores = [[spelling(x, y) for y in content_words(b)] for x in content_words(a)]
    column_maxima = [max(column) for column in zip(*scores)]
    mutual_best_scores = (
        score
        for row in scores
        for score, column_max in zip(row, column_maxima)
        if round(score, 6) == round(max(row), 6) == round(column_max, 6)
    )
    return sum(mutual_best_scores, 0.0)


def threshold(label, default_roles):
    role_thresholds = {"A": 0, "P": 0.5, "T": 0.6} | dict.fromkeys("EVGHI", 0.3)
    return sum(
        (
            role_thresholds.get(default_roles.get(word), 0.7)
            for word in content_words(label)
        ),
        0.0,
    )


def tag_street(label, classes, default_roles, keywords, exceptions):
    tokens, item_tags = words(label), []
    while (i := sum(map(len, item_tags))) < len(tokens):
        roles = _street_item_role(tokens, i, classes, default_roles, keywords)
        rest = tokens[i + 1 :]
        n_articles = next(
            (n for n in (2, 1) if len(rest) > n and set(rest[:n]) <= {*ARTICLES}), 0
        )
        if roles in ("P", "T", "A"):
            roles = exceptions.get((tokens[i], " ".join(rest[: n_articles + 1])), roles)
        item_tags.append(roles)

    tags = "".join(item_tags)
    non_numeric_indexes = [n for n, tag in enumerate(item_tags) if tag != "C"]
    if non_numeric_indexes and item_tags[non_numeric_indexes[-1]][0] == "T":
        item_tags[non_numeric_indexes[-1]] = item_tags[non_numeric_indexes[-1]].replace(
            "T", "N"
        )
        return "".join(item_tags)
    if suffix_match := re.search("V+[CE]*$", tags):
        return tags[: suffix_match.start()] + suffix_match[0].replace("V", "N")
    return tags.replace("P", "N") if tags in ("VPC", "VPCE") else tags


def _street_item_role(tokens, i, classes, default_roles, keywords):
    word, rest = tokens[i], tokens[i + 1 :]
    if classes[word]["number_family"] and word not in ARTICLES:
        default = default_roles.get(word, "C")
        return default if rest or default == "C" else "N"
    if not rest:
        return "E" if classes[word]["is_reserved"] else "N"

    groups = ["TYPE", "TITLE", "NAME"] if i == 0 else ["TITLE", "NAME", "TYPE"]
    for length in range(len(rest) + 1, 0, -1):
        for group in groups:
            if (group, tuple(tokens[i : i + length])) in keywords:
                if group == "NAME" or length > len(rest):
                    return "N" * length
                return ("V" if group == "TYPE" and i == 0 else "T") * length

    final_family = classes[rest[0]]["number_family"] if len(rest) == 1 else None
    if classes[word]["is_firstname"]:
        prev_word = tokens[i - 1] if i else None
        article_allowed = prev_word in ("DE", "ET") or (
            prev_word == "D" and word[0] in "AEIOUY"
        )
        return (
            "N"
            if final_family or (prev_word in ARTICLES and not article_allowed)
            else "P"
        )
    is_road = word in ("A", "D") and final_family == "ARABIC"
    return "A" if word in ARTICLES and not is_road else "N"


def items_of(segments):
    """Convert a label's ``split_by_role`` rows to (text, role) items."""
    ordered = sorted(segments, key=lambda segment: segment["segment_no"])
    pairs = [(segment["segment_text"], segment["word_role"]) for segment in ordered]
    return [
        (item, role)
        for text, role in pairs
        for item in ([text] if role in "VT" else words(text))
    ]


def possible_edits(items, abbreviations):
    """Map each editable item's index to its replacement text, or to None for a deletion."""
    replacements = {}
    for i, (text, role) in enumerate(items):
        after_saint = i and words(items[i - 1][0])[-1] in (
            "SAINT",
            "SAINTE",
            "ST",
            "STE",
        )
        before_number = i + 1 < len(items) and items[i + 1][1] == "C"
        abbreviation = abbreviations.get((role, text))
        if role == "P" and not after_saint and not before_number:
            abbreviation = text[0]
        if role == "A" or (abbreviation is not None and len(abbreviation) < len(text)):
            replacements[i] = abbreviation
    return replacements


def best_plan(items, abbreviations, width=32):
    """Search all subsets of edits and return the best plan's indexes, characters saved and score."""
    replacements = possible_edits(items, abbreviations)
    savings = {
        i: len(items[i][0]) - (-1 if new is None else len(new))
        for i, new in replacements.items()
    }
    plans = []
    for size in range(1, len(replacements) + 1):
        for plan in combinations(replacements, size):
            chars_saved = sum(savings[i] for i in plan)
            slack = width - len(" ".join(text for text, _ in items)) + chars_saved
            if slack >= 0:
                score = (
                    chars_saved / (size * size * slack) if slack else chars_saved / size
                )
                plans.append(
                    (
                        plan,
                        chars_saved,
                        score * (0.95 if any(items[i][1] == "N" for i in plan) else 1),
                    )
                )
    fallback_plan = (tuple(replacements), sum(savings.values()), None)
    return min(
        plans, key=lambda plan: (-round(plan[2], 9), plan[0]), default=fallback_plan
    )


def shorten(items, abbreviations, width=32):
    """Return the shortened label, its descriptors and whether it fits within ``width``."""

    def join_parts(parts):
        return " ".join(part for part in parts if part is not None)

    texts = [text for text, _ in items]
    replacements = possible_edits(items, abbreviations)
    for i in best_plan(items, abbreviations, width)[0]:
        if len(join_parts(texts)) > width:
            texts[i] = replacements[i]
    for i in range(1, len(items)):
        if items[i][1] == "N" and len(join_parts(texts)) > width:
            texts[i] = texts[i][:1]
    if items[0][1] in "VT" and len(join_parts([items[0][0], *texts[1:]])) <= width:
        texts[0] = items[0][0]
    roles = "".join(
        role * len(words(text or "")) for text, (_, role) in zip(texts, items)
    )
    return join_parts(texts), roles, len(join_parts(texts)) <= width


def fates(items, abbreviations, short_label):
    rest = words(short_label)
    for text, role in items:
        expected = words(
            text[0] if role in "NP" else abbreviations.get((role, text)) or ""
        )
        actual = " ".join(rest[: len(expected)])
        if rest[: len(words(text))] == words(text):
            rest = rest[len(words(text)) :]
            yield "KEPT"
        elif len(expected) <= len(rest) and trigram(actual, " ".join(expected)) >= 0.3:
            rest = rest[len(expected) :]
            yield "ABBREVIATED"
        else:
            yield "DROPPED"

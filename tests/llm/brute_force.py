"""Brute-force reference implementations of the operators, for single rows and small tables."""

import math
import re
from collections import Counter
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> frozenset:
    lowercase_words = [word.encode().lower() for word in words(text)]
    starts = range(max(len(lowercase_words) - width, 0) + 1) if lowercase_words else ()
    return frozenset(tuple(lowercase_words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: float = 0.75
) -> list[tuple[int, int, float]]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    scored_pairs = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(str(threshold))
    ]


def components(
    texts: dict[int, str | None], threshold: float = 0.75, width: int = 5
) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in find_similar_pairs(sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = (
            {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
            if min_label != max_label
            else labels
        )
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(
            doubled[digit] if index % 2 else digit
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PatternRules = dict[str, tuple[str, Callable[[re.Match], bool]]]

SECRET_PATTERNS: PatternRules = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS: PatternRules = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
# Without these characters the patterns cannot match, and take quadratic time to fail.
_REQUIRED_CHARS = {"email": "@", "ip": "."}


def spans(text: str | None, rules: PatternRules) -> list[tuple[int, int, str]]:
    matched_spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        if _REQUIRED_CHARS.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[0])


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_passes: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    remaining, allocations = budget * sum(sizes.values()), {}
    caps = {source: max_passes * size for source, size in sizes.items()}
    while pending_weights := {
        source: weight
        for source, weight in weights.items()
        if source not in allocations
    }:
        shares = {
            source: remaining * weight / sum(pending_weights.values())
            for source, weight in pending_weights.items()
        }
        capped = {
            source: caps[source] for source in shares if shares[source] > caps[source]
        }
        allocations |= capped or shares
        remaining -= sum(capped.values())
    return allocations


def quantize_vectors(rows: list[dict]) -> dict[int, list[int]]:
    def is_valid(vector: list | None) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    return {
        r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
        for r in rows
        if is_valid(r["embedding"])
    }


def find_top_matches(
    queries: dict[int, list], vectors: dict[int, list], k: int, skip_own: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        candidate_ids = (
            vec_id for vec_id in vectors if not (skip_own and vec_id == query_id)
        )
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows

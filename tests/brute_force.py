"""Brute-force reference implementations of the name matching functions, used to verify the optimized ones."""

import re
from functools import cache


def normalize(name: str) -> str:
    return re.sub(r"\W", " ", name).lower().strip(" ")


@cache
def score(a: str, b: str) -> int:
    """Compute name similarity with the standard longest common subsequence (LCS) dynamic programming table."""
    if a == b:
        return 100
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    return round(100 * (2 * row[-1] / (len(a) + len(b))))


def name_score(a: str, b: str) -> int:
    return score(normalize(a), normalize(b))


def greedy_match(candidates: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """Select pairs in descending score order, skipping any with a name that is already matched."""
    matches = []
    matched_left = set()
    matched_right = set()
    for left, right, similarity in sorted(
        candidates, key=lambda candidate: (-candidate[2], *candidate[:2])
    ):
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matches.append((left, right, similarity))
    return matches

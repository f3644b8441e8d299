"""Plain single-machine versions of what the corpus jobs compute, for small inputs."""

from __future__ import annotations

import itertools
import re


def words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    found = words(text)
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def groups(ids: list[int], linked) -> dict[int, tuple[int, int]]:
    """Per id its number of links and the smallest id of its group; ``linked(i, j)`` takes positions."""
    parent, links = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(ids)), 2):
        if linked(i, j):
            links[ids[i]] += 1
            links[ids[j]] += 1
            low, high = sorted((root(ids[i]), root(ids[j])))
            parent[high] = low
    return {i: (links[i], root(i)) for i in ids}

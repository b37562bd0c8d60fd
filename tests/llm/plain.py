"""Plain single-text versions of the corpus operators, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

SPACES = " \t\n\v\f\r"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def overlap(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, int, str, bool]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = pattern.findall(lower(text or ""))
    hit: set[int] = set()
    found = set()
    for item, item_text in items:
        own = pattern.findall(lower(item_text or ""))
        width = min(10, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if width else set()
        for at in range(len(words) - width + 1):
            if width and tuple(words[at : at + width]) in windows:
                hit.update(range(at, at + width))
                found.add(str(item))
    joined = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def rule_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    earlier: set[str] = set()
    duplicates = 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in earlier
            earlier.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def format_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""

    def luhn(digits: str) -> bool:
        total = 0
        for at, d in enumerate(reversed(digits)):
            n = int(d) * (1 + at % 2)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    ]
    return [
        (kind, m.start(), m.end())
        for kind, pattern, valid in rules
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids: list[int], prints: list[int], max_bits: int = 2) -> dict[int, int]:
    """Each id with the least id reachable over fingerprints within ``max_bits``."""
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, p in zip(ids, prints, strict=True):
        for b, q in zip(ids, prints, strict=True):
            if a < b and (p ^ q).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}

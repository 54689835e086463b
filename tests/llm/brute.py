"""Plain models of the text operators: slow, whole-table, without Spark."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import combinations

ROW = "doc_id long, text string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = SPACED.findall(lower(text))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def similar(documents: list[tuple], n: int, percent: int) -> list[tuple]:
    """(doc_id, set size, smallest linked doc_id) of every row."""
    sets = [shingles(text, n) for _, text in documents]
    found: dict[tuple, list[int]] = {}
    for k, own in enumerate(sets):
        for gram in own:
            found.setdefault(gram, []).append(k)
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in {pair for rows in found.values() for pair in combinations(rows, 2)}:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            parent[root(a)] = root(b)
    least: dict[int, int] = {}
    for k, (own, _) in enumerate(documents):
        if own is not None:
            least[root(k)] = min(own, least.get(root(k), own))
    return [(own, len(sets[k]), least.get(root(k))) for k, (own, _) in enumerate(documents)]


def contaminated(documents: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """(doc_id, words, words inside item windows, items found) of every row."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for own, text in documents:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= items_here
        out.append((own, len(words), len(hit), sorted(x for x in found if x is not None)))
    return out


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    places: dict[tuple, list[int]] = {}
    for k in range(len(words) - 4):
        places.setdefault(tuple(words[k:k + 5]), []).append(k)
    repeated = {k + i for rows in places.values() if len(rows) > 1 for k in rows for i in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) that the patterns find, by start and then kind."""
    spans, text = [], text or ""
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, "phone", m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()

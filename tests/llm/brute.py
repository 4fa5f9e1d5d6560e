"""Plain restatements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    found = WORD.findall(text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found] if lower else found


def measures(text):
    found = words(text)
    windows = defaultdict(list)
    for i in range(len(found) - 7):
        windows[tuple(found[i:i + 8])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    n = len(found)
    return (n, sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
            n < 20 or 100 * len(repeated) > 30 * n)


def shingles(text, width):
    found = words(text, lower=True)
    if len(found) < width:
        return frozenset([tuple(found)]) if found else frozenset()
    return frozenset(zip(*(found[i:] for i in range(width))))


def near_groups(texts, width, percent):
    sets = {d: shingles(t, width) for d, t in texts.items()}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    parent = {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, s in sets.items():
        for b in {b for x in s for b in holders[x] if b > a}:
            shared = len(s & sets[b])
            if 100 * shared >= percent * (len(s) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in texts}


def exact_groups(texts):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[t or ""].append(d)
    return {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}


def without_repeats(texts, length=100):
    seen, out = set(), {}
    for d in sorted(texts):
        data = (texts[d] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[d] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def without_shared_blocks(texts, min_chars=80):
    seen, out = set(), {}
    for d in sorted(texts):
        lines = texts[d]
        blocks = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1) if sum(map(len, lines[i:j])) >= min_chars]
        gone = {k for i, j in blocks if tuple(lines[i:j]) in seen for k in range(i, j)}
        seen.update(tuple(lines[i:j]) for i, j in blocks)
        out[d] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def unigram_scores(texts, training):
    tokens = {d: [*words(t, lower=True), None] for d, t in texts.items()}
    counts = Counter(w for d in training for w in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    return {d: (len(ts), sum(counts[w] > 0 for w in ts), total,
                sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ts)) for d, ts in tokens.items()}

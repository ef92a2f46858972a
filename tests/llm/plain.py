"""Plain-Python versions of what the operators compute, for comparison on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(docs, percent=75, width=5):
    """Smallest reachable id for each ``(id, text)`` row, by comparing all pairs."""
    sets = [shingles(text, width) for _, text in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    lowest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            lowest[find(i)] = min(lowest.get(find(i), doc), doc)
    return [lowest.get(find(i)) if sets[i] else docs[i][0] for i in range(len(docs))]


def phrase_hits(text, items, size=13):
    """``(words, hit words, items found)`` by looking up every run of words."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))

    own, hit, found = words(text), set(), set()
    for item, phrase_text in items:
        phrase = words(phrase_text)
        n = min(size, len(phrase))
        for i in range(len(phrase) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == phrase[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def without_repeats(docs, min_words):
    """Texts without lines in runs of ``min_words`` words that occurred in an earlier row or place."""
    seen, out = set(), []
    for _, text in docs:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        full = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(full)):
            words, runs = 0, []
            for b in range(a, len(full)):
                words += full[b][1].count(" ") + 1
                if words >= min_words:
                    runs.append(tuple(line for _, line in full[a:b + 1]))
                    if runs[-1] in seen:
                        gone.update(range(full[a][0], full[b][0] + 1))
            seen.update(runs)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def address_scores(urls, labelled, order=5):
    """Log-likelihood differences per character under two models that count every string of ``(url, accepted)`` rows."""
    def strings(address):
        s = "\x02" * (order - 1) + address + "\x03"
        return [s[i:i + order] for i in range(len(address) + 1)]

    counts = [Counter(g[order - k:] for u, accepted in labelled if accepted == kind for g in strings(u)
                      for k in range(order + 1)) for kind in (True, False)]

    def ratio(gram):
        p = [1 / 256, 1 / 256]
        for k in range(1, order + 1):
            context = gram[order - k:-1]
            if any(c[context] for c in counts):
                p = [(c[gram[order - k:]] + 2 * q) / (c[context] + 2) for c, q in zip(counts, p)]
        return math.log(p[0] / p[1])

    return [sum(map(ratio, strings(url))) / (len(url) + 1) for url in urls]


ASCII_SPACES = {c: " " for c in range(9, 14)}


def periodic_runs(words):
    """``(start, length, period)`` of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))

"""Plain single-process versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def judge(url, rules, default="allow"):
    """(host, path, rule, verdict) by trying every rule."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = lower(re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def targets(sizes, weights=(5, 2, 1), most=3):
    """Target of each source by sharing out again and again what is above the limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] >= most * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
            full.add(s)


def passages(documents, items, size=10):
    """{doc_id: (words, hit words, item ids)} by sliding every window over every text."""
    cut = {i: BENCHMARK_WORD.findall(lower(t)) for i, t in items}
    found = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} for i, w in cut.items() if w}
    out = {}
    for doc, text in documents:
        words, hit, ids = BENCHMARK_WORD.findall(lower(text)), set(), set()
        for item, windows in found.items():
            for window in windows:
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        ids.add(str(item))
        out[doc] = (len(words), len(hit), sorted(ids))
    return out


def shingle_set(text, n=3):
    words = SPACED_WORD.findall(lower(text))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def smallest_reachable(nodes, links):
    """{node: smallest node reachable}."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_groups(documents, percent=90):
    """{doc_id: (set size, smallest reachable doc_id)} from all pairs that share a shingle."""
    sets = {d: shingle_set(t) for d, t in documents}
    holders = defaultdict(list)
    for d, s in sets.items():
        for gram in s:
            holders[gram].append(d)
    shared = Counter((a, b) for ds in holders.values() for i, a in enumerate(ds) for b in ds[i + 1:])
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    reach = smallest_reachable(sets, links)
    return {d: (len(s), reach[d]) for d, s in sets.items()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()

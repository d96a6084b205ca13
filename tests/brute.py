"""Direct, single-machine restatements of the definitions, for small test inputs."""

import re
from collections import Counter
from itertools import combinations


def parse(line):
    """(user, [ids]) for a valid adjacency line, else the rejection reason."""
    v = line[:-1] if line.endswith("\r") else line
    fields = v.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) != 2:
        return "field_count"
    if set(fields[1]) == {","}:
        return "no_friends"

    def num(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        n = int(t)
        return n if -(2**63) <= n < 2**63 else None

    user = num(fields[0])
    ids = [num(t) for t in fields[1].rstrip(",").split(",")]
    if user is None or any(i is None for i in ids):
        return "bad_id"
    return user, ids


def sets(parsed):
    n = {}
    for u, ids in parsed:
        n.setdefault(u, set()).update(ids)
    return n


def mutual_set(parsed):
    n = sets(parsed)
    out = {}
    for u, fs in n.items():
        for f in fs:
            a, b = min(u, f), max(u, f)
            recip = a != b and b in n.get(a, set()) and a in n.get(b, set())
            out[(a, b)] = sorted(n[a] & n[b]) if recip else []
    return out


def _received(parsed):
    got = {}
    for u, ids in parsed:
        for f in ids:
            got.setdefault((min(u, f), max(u, f)), []).append(ids)
    return got


def mutual_multiset(parsed):
    out = {}
    for pair, lists in _received(parsed).items():
        if len(lists) < 2:
            out[pair] = []
            continue
        counts = [Counter(l) for l in lists]
        keep = counts[0]
        for c in counts[1:]:
            keep = keep & c
        out[pair] = sorted(keep.elements())
    return out


def mutual_repeats(parsed):
    out = {}
    for pair, lists in _received(parsed).items():
        total = Counter()
        for l in lists:
            total.update(l)
        out[pair] = sorted(x for x, k in total.items() for _ in range(k - 1))
    return out


def mutual_graph(arc_pairs):
    arcs = {(u, f) for u, f in arc_pairs if f is not None and u != f}
    return {(min(u, f), max(u, f)) for u, f in arcs if (f, u) in arcs}


def neighbours(edges):
    n = {}
    for a, b in edges:
        n.setdefault(a, set()).add(b)
        n.setdefault(b, set()).add(a)
    return n


def triangles(edges):
    n = neighbours(edges)
    return {tuple(sorted((a, b, c))) for a, b in edges for c in n[a] & n[b]}


def core_numbers(edges):
    n = {u: set(v) for u, v in neighbours(edges).items()}
    core, k = {}, 0
    while n:
        k = max(k, min(len(v) for v in n.values()))
        drop = [u for u, v in n.items() if len(v) <= k]
        while drop:
            for u in drop:
                core[u] = k
                for v in n.pop(u):
                    if v in n:
                        n[v].discard(u)
            drop = [u for u, v in n.items() if len(v) <= k]
    return core


def truss_numbers(edges):
    e = set(edges)
    truss, k = {}, 2
    while e:
        n = neighbours(e)
        sup = {x: len(n[x[0]] & n[x[1]]) for x in e}
        k = max(k, min(sup.values()) + 2)
        drop = [x for x in e if sup[x] + 2 <= k]
        while drop:
            for x in drop:
                truss[x] = k
                e.discard(x)
            n = neighbours(e)
            sup = {x: len(n[x[0]] & n[x[1]]) for x in e}
            drop = [x for x in e if sup[x] + 2 <= k]
    return truss


def components(pairs, nodes):
    parent = {u: u for u in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {u: find(u) for u in nodes}


def pairs_within(ids):
    return list(combinations(sorted(ids), 2))

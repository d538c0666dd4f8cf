"""Brute-force graph measures in plain Python, for checking the Spark operators."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations


def undirected(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def triangles(vertices, edges):
    adj = undirected(edges)
    return {v: sum(1 for b, c in combinations(sorted(adj[v]), 2) if c in adj[b]) for v in vertices}


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def two_hop(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    paths, reach = {}, {}
    for a in list(out):
        ends = [c for b in out[a] for c in out.get(b, ()) if c != a]
        if ends:
            paths[a], reach[a] = len(ends), len(set(ends))
    return paths, reach


def pagerank(vertices, edges, reset=0.15, iters=10):
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    r = {v: 1.0 for v in vertices}
    for _ in range(iters):
        s = defaultdict(float)
        for a, bs in out.items():
            for b in bs:
                s[b] += r[a] / len(bs)
        r = {v: reset + (1 - reset) * s[v] for v in vertices}
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}

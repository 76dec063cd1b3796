"""Fingerprints and components against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from sluice.llm import simhash as S


def plain_fingerprint(text, width=3):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        tokens = tokens.replace(c, " ")
    tokens = [t for t in tokens.split(" ") if t]
    shingles = [" ".join(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def all_pairs(rows, distance):
    label = {p: {p} for _, p in rows}
    for a in list(label):
        for b in list(label):
            if label[a] is not label[b] and bin(a ^ b).count("1") <= distance:
                label[a] |= label[b]
                for p in label[b]:
                    label[p] = label[a]
    return sorted(((i, min(j for j, q in rows if j is not None and q in label[p])) for i, p in rows), key=repr)


def test_documents_equal_all_pairs(spark):
    # Texts made up for the test: chains of edits, copies, odd white space.
    pick = random.Random(5)
    texts = [None, "", " \n", "one", "One two", "İ É ß", "a\x1cb c d"]
    for _ in range(12):
        words = [pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(150)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[pick.randrange(150)] = "edit"
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(5, texts[-1]), (5, texts[-1]), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = S.near_duplicates(docs, 3, 3).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert sorted(((r["doc_id"], r["fingerprint"] % 2**64) for r in got), key=repr) == sorted(prints, key=repr)
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=repr) == all_pairs(prints, 3)
    kept = S.keep_first_of_each(docs, 3, 3).collect()
    want = {c for i, c in all_pairs(prints, 3) if i is not None}
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(want)
    assert sum(r["doc_id"] is None for r in kept) == 1


def test_links_of_crowded_fingerprints(spark):
    pick = random.Random(6)
    prints = {0, 2**64 - 1, 2**63}
    for _ in range(30):
        centre = pick.getrandbits(64)
        for _ in range(20):
            prints.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4))))
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "print long")
    links = [(r["src"] % 2**64, r["dst"] % 2**64) for r in S.fingerprint_links(frame, 3).collect()]
    assert all(0 < bin(a ^ b).count("1") <= 3 for a, b in links)
    root = {p: p for p in prints}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links:
        root[find(a)] = find(b)
    for a in prints:
        for b in prints:
            if bin(a ^ b).count("1") <= 3:
                assert find(a) == find(b)


def test_walk_is_bounded(monkeypatch):
    monkeypatch.setattr(S, "FRONTIER", 4)
    prints = np.arange(64, dtype=np.uint64)
    found = np.concatenate(list(S.trie_pairs(prints, np.array([0]), np.array([64]), 2)), axis=1)
    want = {(a, b) for a in range(64) for b in range(a + 1, 64) if bin(a ^ b).count("1") <= 2}
    assert {tuple(sorted(p)) for p in found.T.tolist()} == want and found.shape[1] == len(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(docs, 3, 3).count() == 0
    assert S.keep_first_of_each(docs, 3, 3).count() == 0

import random

import numpy as np
import xxhash

from martforge.llm import near_duplicates as nd


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lowered.split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks):
    """Smallest number reachable over links of at most three bits."""
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks[:i]):
                if (a ^ b).bit_count() <= 3 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprint_equals_the_definition():
    rng = random.Random(3)
    for text in [None, "", " \n", "One", "one two", "A b\tC\nd", "É é",
                 *(" ".join(rng.choices("abcdefg", k=n)) for n in (3, 4, 50, 400))]:
        got = nd.fingerprint(text and text.encode()) % (1 << 64)
        assert got == plain_fingerprint(text)


def test_trie_finds_every_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 48, 30, dtype=np.uint64)
    keys = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(12):
            keys.add(c ^ sum(1 << int(b) for b in set(rng.integers(0, 48, rng.integers(1, 4)))))
    keys = np.array(sorted(keys), np.uint64)
    got = {tuple(sorted(p)) for i, j in nd.trie_pairs(keys, np.array([0, len(keys)]), 16, 3)
           for p in zip(i.tolist(), j.tolist())}
    want = {(i, j) for j in range(len(keys)) for i in range(j)
            if (int(keys[i]) ^ int(keys[j])).bit_count() <= 3}
    assert got == want


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(7)
    marks = []
    for _ in range(25):
        mark = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8])):  # chains drift away from where they began
            marks.append(mark)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4])):
                mark ^= 1 << bit
    marks = list(dict.fromkeys(marks))
    entries = spark.createDataFrame(
        [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)],
        "node long, fingerprint long")
    for chunk in (nd.CHUNK, 1):  # the second cuts every crowded node
        label = list(range(len(marks)))
        links = [tuple(r) for r in nd.link_fingerprints(entries, chunk=chunk).collect()]
        for _ in marks:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == components(marks)


def test_documents(documents):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, "other text here now", base.upper(), None, "", base, "  ", "x" * 200_000]
    docs = documents(texts)
    got = {r.doc_id: r.component for r in nd.near_duplicate_components(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 0, 6: 3, 7: 7}
    kept = nd.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 7]
    assert nd.near_duplicate_components(documents([])).count() == 0


def test_null_and_repeated_keys(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, "short text"), (7, three), (3, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in nd.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, one), (None, two), (5, three), (5, "short text"), (3, "last")], key=str)
    found = nd.near_duplicate_components(docs).collect()
    assert sorted((str(r.doc_id), str(r.component)) for r in found) == [
        ("3", "3"), ("5", "5"), ("5", "5"), ("7", "5"), *[("None", "None")] * 3]

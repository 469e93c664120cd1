import random

from martforge.llm.decontamination import drop_contaminated, find_leaks, greedy_tiles

PASSAGE = " ".join(f"item{i}" for i in range(40))


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_tiles_match_a_plain_search():
    """Longest common run first, marked in both, until none of length 3 is left."""
    rng = random.Random(2)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        free_a, free_b, total = a[:], b[:], []
        while True:
            best = max(((n, i, j) for i in range(len(a)) for j in range(len(b))
                        for n in range(3, min(len(a) - i, len(b) - j) + 1)
                        if free_a[i:i + n] == b[j:j + n] == free_b[j:j + n]), default=None)
            if not best:
                break
            n, i, j = best
            total.append(n)
            free_a[i:i + n], free_b[j:j + n] = ["a"] * n, ["b"] * n
        tiles = greedy_tiles(a, b, 3)
        assert all(a[p:p + n] == b[t:t + n] for p, t, n in tiles)
        for side, whole in ((0, a), (1, b)):
            spots = [x[side] + k for x in tiles for k in range(x[2])]
            assert len(spots) == len(set(spots)) and all(s < len(whole) for s in spots)
        assert max((n for *_, n in tiles), default=0) == max(total, default=0)


def test_finds_whole_reordered_and_nearly_whole_passages(spark, documents):
    words = PASSAGE.split()
    reordered = " ".join(words[20:] + ["between"] + words[:20])
    partly = " ".join(words[:20])
    changed = " ".join(words[:18] + ["new"] + words[19:])
    docs = documents([f"before {PASSAGE.upper()} after", reordered, partly, changed, None, "",
                      "clean " * 30_000])
    items = benchmark(spark, [PASSAGE, None, "", "too short", PASSAGE])
    for block_bytes in (1 << 20, 200):  # one block and several
        got = {(r.doc_id, r.item_id): r.tiles
               for r in find_leaks(docs, items, block_bytes=block_bytes).collect()}
        assert got == {(d, i): n for d, n in ((0, 1), (1, 2), (3, 2)) for i in (0, 4)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]


def test_empty_tables(spark, documents):
    assert find_leaks(documents([]), benchmark(spark, [PASSAGE])).count() == 0
    assert drop_contaminated(documents([PASSAGE]), benchmark(spark, [""]).limit(0)).count() == 1


def test_text_ids_of_benchmark_items_are_kept(spark, documents):
    items = spark.createDataFrame([("mmlu-1", PASSAGE)], "item_id string, text string")
    docs = documents([PASSAGE, "clean"])
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(0, "mmlu-1")]
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [1]

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from martforge.llm.token_alignment import (TOKENIZER_A, TOKENIZER_B, align_tokens,
                                           document_alignments, token_bytes)

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_A))
TOKENIZER.encode_special_tokens = True
A_BYTES = {i: b for b, i in token_bytes(TOKENIZER.get_vocab()).items()}
PIECES = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, TOKENIZER_B))


def piece_bytes(i):
    piece = PIECES.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if PIECES.is_byte(i) else piece.replace("▁", " ").encode()


def aligned(text):
    """(A ids, B ids, groups as text, links), every text encoded whole and
    compared byte by byte."""
    whole = f" {text}".encode()
    a = TOKENIZER.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = PIECES.encode(text) if text else []
    a_bytes, b_bytes = [*map(A_BYTES.get, a)], [*map(piece_bytes, b)]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], "", []
    a_at, b_at = ([i for i, x in enumerate(side) for _ in x] for side in (a_bytes, b_bytes))
    links, groups = [*dict.fromkeys(zip(a_at, b_at, strict=True))], []
    for before, (i, j) in zip([(-1, -1), *links], links):
        if i > before[0] and j > before[1]:
            groups.append(({}, {}))
        groups[-1][0][i] = groups[-1][1][j] = None
    shown = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y)
                     for x, y in groups)
    return a, b, shown, [(a[i], b[j]) for i, j in links]


def expected(texts):
    found = [aligned(t or "") for t in texts]
    counts = Counter(x for *_, links in found for x in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links), groups,
             sum(counts[x] for x in links), sum(counts[x] == most[x[1]] for x in links))
            for a, b, groups, links in found]


def odd_texts():
    rng = random.Random(11)
    words = ["a", "it's", "Two,", "3.", "überall", "日本", "😀", "▁", "<s>", "<|endoftext|>", "<0x0A>",
             " ", " ", " ", "\n", "\t", "\r", " ", "\x1c", "　", "({", "the", "conversion"]
    return ["", None, " ", "\n", "a", "a b", "One two, three.\nfour  five ", "long " * 3000] + [
        "".join(rng.choices(words, k=rng.randrange(1, 14))) for _ in range(600)]


def test_groups_links_and_counts_equal_those_of_whole_texts(spark, documents):
    texts = odd_texts()
    want = expected(texts)
    assert sum(not w[0] for w in want) > 20  # some texts are not given back
    for frequent in (1 << 20, 40, 0):
        rows = align_tokens(documents(texts).repartition(3), frequent=frequent).collect()
        got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"],
                             r["count_sum"], r["n_best"]) for r in rows}
        for i, text in enumerate(texts):
            assert got[i] == want[i], (frequent, text)


def test_empty_table(documents):
    assert align_tokens(documents([])).count() == 0


def test_whole_table(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = dict(zip(docs, expected(docs.values())))
    rows = document_alignments(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_a, n_b, n_groups, n_links, groups, count_sum, n_best = want[r["doc_id"]]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(r) == (r["doc_id"], n_a, n_b, n_groups, n_links, n_best, count_sum, digest)

import hashlib
import random

from martforge.llm.chat_examples import (conversation_digests, example_texts, expand_replies,
                                         unescaped)

SCHEMA = "conv_id long, turn long, role string, text string, position int, formatted string"


def conversations(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def invented():
    """Chat turns made up for the test, with control strings and odd rows."""
    rng = random.Random(12)
    parts = ["<|im_end|>", "<|im_start|>", "assistant ok", "\n", "<", "|", "\\", "<\\|", "<\\\\|x|>",
             "hello", "<|line|>", "é😀", " ", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "us\ner", "<|line|>"]),
             rng.choice([None, "", "".join(rng.choices(parts, k=rng.randrange(1, 9)))]))
            for c in range(40) for t in range(rng.randrange(1, 9))]
    return rows + [(1, 0, "user", "again"), (1, 0, "user", "again"), (2, None, "assistant", "late"),
                   (None, 1, "assistant", "no id"), (None, 0, "user", "no id")]


def ordered(rows):
    found = {}
    for c, t, role, text in rows:
        found.setdefault(c, []).append((t is None, t or 0, (role or "").encode(), (text or "").encode()))
    return {c: [(r.decode(), x.decode()) for *_, r, x in sorted(own)] for c, own in found.items()}


def test_turns_and_trained_text_are_read_back(spark):
    rows = invented()
    got = {r["conv_id"]: r for r in conversation_digests(conversations(spark, rows).repartition(3)).collect()}
    want = ordered(rows)
    assert got.keys() == want.keys()
    for c, turns in want.items():
        replies = "".join(x for r, x in turns if r == "assistant")
        texts = "".join(f"{r}\n{x}\n" for r, x in turns)
        assert tuple(got[c])[1:5] == (len(turns), hashlib.sha256(texts.encode()).hexdigest(),
                                      len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_every_reply_is_an_example_after_all_turns_before_it(spark):
    rows = invented()
    expanded = expand_replies(conversations(spark, rows))
    got = {(r["conv_id"], r["position"]): r for r in example_texts(expanded).collect()}
    sizes = {(r["conv_id"], r["position"]): r["context_chars"] for r in expanded.collect()}
    want = {(c, i + 1): (own[:i], own[i][1]) for c, own in ordered(rows).items()
            for i in range(len(own)) if own[i][0] == "assistant"}
    assert got.keys() == want.keys()
    for at, (before, reply) in want.items():
        context = got[at]["context"]
        assert context.endswith("<|im_start|>assistant\n") and unescaped(got[at]["reply"]) == reply
        assert context.count("<|im_start|>") == len(before) + 1
        assert context.count("<|im_end|>") == len(before) and "<|" not in got[at]["reply"]
        assert len(context) == sizes[at] + len("<|im_start|>assistant\n")


def test_an_example_is_one_row_with_its_whole_context(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"),
            (1, 4, "user", "e")]
    texts = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows]
    got = expand_replies(conversations(spark, rows)).orderBy("position").collect()
    assert [(r["position"], r["formatted"], r["whole"]) for r in got] == [
        (2, "".join(texts[:2]), False), (4, "".join(texts[:4]), False), (5, "".join(texts), True)]
    assert [r["formatted"][r["loss_start"]:][:r["loss_chars"]] for r in got[:2]] == ["b", "d"]
    assert got[2]["loss_start"] is None


def test_empty_table(spark):
    assert conversation_digests(conversations(spark, [])).count() == 0

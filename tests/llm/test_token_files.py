import os
import random

import numpy as np
from tokenizers import Tokenizer

from martforge.llm.token_files import (TOKENIZER, TextEncoder, decoded, re_pair, read_token_files,
                                       write_token_files)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_grammar_round_trip_and_random_access():
    rng = random.Random(6)
    for vocabulary in (50, 70_000):
        texts = [[rng.choice([1, 2, 3, vocabulary - 1]) for _ in range(rng.choice([0, 1, 2, 90]))]
                 for _ in range(200)] + [[7] * 501]
        ids, stops = np.array(sum(texts, [])), np.cumsum([*map(len, texts)])
        symbols, ends, rules = re_pair(ids, stops, vocabulary)
        assert len(symbols) < 0.7 * len(ids) and len(rules)
        starts = [0, *ends[:-1]]
        for text, a, b in zip(texts, starts, ends):
            part, _ = decoded(symbols[a:b].astype(np.int64), rules.astype(np.int64), vocabulary)
            assert part.tolist() == text


def test_any_white_space_gives_the_ids_of_the_whole_text():
    rng = random.Random(8)
    texts = ["a\tb\tc\n\n", "a \rb", "\ra b"] + [
        "".join(rng.choices(["a", "it's", "Two,", "3.", "Größe.", "слово,", "中文", "naïve", "ſ", "<|endoftext|>", "x.,", " ", " ", "\n", "\t", "\r", "\u00a0"], k=n))
        for n in range(1, 13) for _ in range(400)]
    tokenizer = Tokenizer.from_file(PATH)
    for special in (True, False):
        tokenizer.encode_special_tokens = not special
        encoder = TextEncoder(tokenizer.to_str(), special)
        for _ in range(2):  # new words, then remembered ones
            got = encoder.encode(texts)
            for text, ids in zip(texts, got, strict=True):
                assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_few_documents_are_read_without_the_others(spark, documents, tmp_root):
    docs = documents([None, *[f"word {i} " * (i % 5 * 40) for i in range(60)]])
    write_token_files(docs.repartition(3), f"{tmp_root}/ids", PATH)
    everything = {r["doc_id"]: tuple(r) for r in read_token_files(spark, f"{tmp_root}/ids").collect()}
    some = read_token_files(spark, f"{tmp_root}/ids", only=[0, 7, 59, 1000]).collect()
    assert sorted(map(tuple, some)) == [everything[i] for i in (0, 7, 59)]


def test_files_hold_the_tokenizers_ids_in_order(spark, documents, tmp_root):
    texts = ["One two, three. Four\nfive", "a  b", "\n x", " lead", "trail ", "tab\there", "", None,
             "a b c", "<|endoftext|> is text", "it's 'll. 5, x2. «q».", "a\r\nb", "é𝄞,. ,.",
             "long " * 30_000, "One two, three. Four\nfive"]
    docs = documents(texts)
    write_token_files(docs.repartition(5), f"{tmp_root}/ids", PATH)
    got = sorted(tuple(r) for r in read_token_files(spark, f"{tmp_root}/ids").collect())
    tokenizer, start = Tokenizer.from_file(PATH), 0
    tokenizer.encode_special_tokens = True
    assert [r[0] for r in got] == list(range(len(texts)))
    for (_, at, ids), text in zip(got, texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids, "<u4").tolist() == want and at == start
        start += len(want)


def test_empty_table(spark, documents, tmp_root):
    write_token_files(documents([]), f"{tmp_root}/ids", PATH)
    assert read_token_files(spark, f"{tmp_root}/ids").count() == 0

import re
from collections import Counter

from martforge.llm.quality_rules import keep_good, measure

PROSE = " ".join(f"the river{i} of stone{i} and light{i} is near town{i}" for i in range(12))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    spots = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
             for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(spots))


def test_counts_equal_a_plain_count(documents):
    texts = [None, "", " \n\t ", "one", "a b a b a b", "x\ny\nx\n \n \nx", PROSE, PROSE + "\n" + PROSE,
             "é𝄞 ß x | # <b>", "la " * 20_000]
    got = measure(documents(texts)).select("doc_id", "quality.*").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in got} == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_reject_junk_and_keep_prose(documents):
    junk = ["%%% ".join(PROSE.split()), "!! ".join(PROSE.upper().split()),
            " ".join(f"zx{i}q" for i in range(90)), PROSE[:80], None]
    docs = documents([PROSE, *junk])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]


def test_prose_of_other_languages_is_kept(documents):
    """Sentences made up for the test."""
    prose = ["утром он вышел из дома и не знал что дождь на улице {} станет снегом к ночи",
             "rano wyszedł z domu {} i nie wiedział że deszcz na ulicy to początek zimy",
             "sabah evden çıktı {} ve bu yağmur için hazır değildi ama bir şemsiye buldu",
             "la mattina uscì di casa {} e non sapeva che la pioggia è solo un inizio"]
    texts = [" ".join(line.format(f"{chr(97 + i)}{'mn'[i % 2]}or") + f" {'xyz'[i % 3]}a{i}" for i in range(9))
             for line in prose]
    rules = measure(documents(texts)).select("quality.broken_rules").collect()
    assert all("stop_words" not in r[0] for r in rules)


def test_empty_table(documents):
    assert keep_good(documents([])).count() == 0

import pytest
from pyspark.sql import functions as F

from martforge.llm.source_mixing import mix, share_out, with_copies


def test_targets_stop_at_the_limit_and_share_the_excess():
    shares = {s.source: s.target for s in share_out({"a": 100, "b": 1000, None: 100})}
    # 1800 words: a (3) and null (2) stop at 200 each, b takes the rest
    assert shares == {"a": 200, "b": 1400, None: 200}


def test_words_taken_come_near_the_targets(documents):
    rows = [("w " * (5 + i % 40), "en", s) for s in ("a", "b", "c", None) for i in range(100)]
    docs = documents([*rows, (None, None, "a"), ("", "en", "empty")])
    got = with_copies(docs).select("mix.*", "source").collect()
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert all(0 <= r.copies <= 2 for r in got)
    again = with_copies(docs.repartition(7)).select("doc_id", "mix.copies").collect()
    assert dict(map(tuple, again)) == dict(
        map(tuple, with_copies(docs).select("doc_id", "mix.copies").collect()))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)


def test_rows_without_ids_are_drawn_one_by_one(documents):
    rows = [(f"t{i} " * (5 + i % 40), "en", s) for s in ("a", "b", "c") for i in range(150)]
    docs = documents(rows).withColumn("doc_id", F.lit(None).cast("long"))
    got = with_copies(docs).select("mix.*", "source").collect()
    for source in ("a", "b", "c"):
        own = [r for r in got if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.05)


def test_empty_table(documents):
    assert mix(documents([])).count() == 0

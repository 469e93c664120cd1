import pytest

import corpus_pipeline

PROSE = " ".join(f"the river{i} of stone{i} and light{i} is near town{i}" for i in range(12))
PASSAGE = " ".join(f"item{i}" for i in range(60))


@pytest.fixture()
def corpus(spark, documents, tmp_root):
    """Texts made up for the test: prose, a near copy, junk and a leak."""
    rows = [(f"{PROSE} and the end of part{i} " + " ".join(f"new{i}x{k}" for k in range(99)), "en", "ab"[i % 2])
            for i in range(40)]
    texts = [*rows, rows[3], ("%%% " * 90, "en", "a"), (f"{rows[5][0][600:]} {PASSAGE}", "en", "b"), (None, "en", "a")]
    documents(texts).write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(
        f"{tmp_root}/benchmark.parquet")
    return tmp_root


def test_each_stage_takes_effect_on_the_next(spark, corpus):
    got = corpus_pipeline.run(spark, corpus).collect()
    ids = {r.doc_id for r in got}
    assert ids <= {*range(40)} and not {41, 42, 43} & ids
    assert not {3, 40} <= ids and len(got) >= len(ids) > 30
    ends = sorted((r.start, r.n_tokens) for r in got)
    assert [s for s, _ in ends] == [sum(n for _, n in ends[:i]) for i in range(len(ends))]

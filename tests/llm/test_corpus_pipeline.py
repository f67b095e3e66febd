"""The pipeline's stages on a small corpus with planted copies and junk."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from bracketlab.llm.storage import saved

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_drop_junk_copies_and_passages(spark, prose, scratch):
    spell = str.maketrans("0123456789", "aeioubcdfg")
    good = {i: prose(120 + i % 60).translate(spell) for i in range(300)}
    passage = prose(60).translate(spell)
    rows = dict(good)
    for i in range(300, 330):  # made-up junk: symbols behind every word
        rows[i] = " ".join(f"{w}%%%" for w in good[i - 300].split())
    for i in range(330, 340):
        rows[i] = " ".join([*good[i - 330].split()[:-1], "changed"])
    rows[340], rows[341] = f"{good[40]} {passage}".replace("a", "ä"), f"{good[41]} {passage}".replace("a", "ä")
    rows[342], rows[343] = None, ""
    table = [(i, t, "en", "made-up", len(t or "")) for i, t in rows.items()] + [(5, good[5], "en", "made-up", 0)]
    spark.createDataFrame(table, COLUMNS).repartition(4).write.parquet(f"{scratch}/documents.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, scratch), "stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not set(range(300, 330)) & set(kept["quality classifier"])
    assert not {342, 343} & set(kept["quality rules"])
    assert set(kept["near duplicates"]) == {*range(300), 340, 341}
    last = kept["repeated passages"]
    assert {i: last[i] for i in range(300)} == good
    assert last[340] == rows[340] and len(last[341].split()) <= len(rows[341].split()) - 60
    packed = corpus_pipeline.pack_windows(spark, docs, scratch).collect()
    assert {r.doc_id for r in packed} == set(last)
    assert np.mean([r.length for r in packed]) <= 1024


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, prose, scratch):
    one, other, third = prose(90), prose(90), prose(90)
    rows = [(1, one, "en", "b", 1), (1, one, "en", "a", 1), (1, other, "en", "a", 1), (2, f"{other} more", "en", "a", 1),
            (2, third, "en", "a", 1), (None, third, "en", "a", 1)]
    for parts in (1, 4):
        docs = saved(spark.createDataFrame(rows, COLUMNS).repartition(parts), "shared-ids")
        got = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
        assert sorted(map(tuple, got), key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_run_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

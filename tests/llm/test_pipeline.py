"""The whole corpus pipeline over a small table. All texts and people are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from coopaudit.llm import bpe


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=60) + ([f"grumble{draw.choice(words)}" for _ in range(3)] if i % 6 == 0 else [])
        rows.append((i, " ".join(text), 0.5, ["own"], {"a": i}))
    item = " ".join(draw.choices(words, k=20))
    rows += [(1000, rows[1][1] + " more", 0.5, None, None), (1001, f"{rows[3][1][:150]} {item} end", 0.5, None, None)]
    rows += [(1002, "Mr John Smith is at john@corp.org, says Smith", 0.5, None, None), (1003, None, None, None, None), (1004, "", None, None, None)]
    rows += [rows[7], rows[7]]
    folder = tmp_path_factory.mktemp("corpus")
    columns = "doc_id long, text string, score double, neighbours array<string>, extra map<string,int>"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_its_own_and_keeps_all_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    everything = sorted(r.doc_id for r in docs.collect())
    expected = {
        "toxicity": [i for i in everything if i >= 600 or i % 6],
        "near_duplicates": sorted(set(everything) - {1000}),
        "decontamination": [i for i in everything if i != 1001],
        "personal_data": everything,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        rows = kept.collect()
        assert kept.columns == docs.columns and sorted(r.doc_id for r in rows) == expected[name], name
        assert all(r.score == 0.5 and r.neighbours in (["own"], None) for r in rows if r.doc_id < 1003), name
        if name == "personal_data":
            changed = next(r.text for r in rows if r.doc_id == 1002)
            assert "Smith" not in changed and "john@corp.org" not in changed


def test_the_whole_run_returns_tokens(spark, root):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert sorted(rows) == [i for i in range(600) if i % 6] + [1002, 1003, 1004]
    assert rows[1003].token_ids == rows[1004].token_ids == [] and all(len(r.token_ids) == r.n_tokens for r in rows.values())
    text = spark.read.parquet(f"{root}/documents.parquet").where("doc_id = 1").first().text
    assert rows[1].token_ids == bpe.encode(spark.createDataFrame([(text,)], "text string")).first().token_ids

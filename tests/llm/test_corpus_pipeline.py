"""All stages of the corpus pipeline on documents that each should act on."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_removes_its_own_documents(spark, prose, tmp_path):
    item = prose(90, 30)
    passage = prose(91, 80)
    texts = {i: prose(i, 120) for i in range(1, 31)}
    texts |= {
        40: texts[1],
        41: "12 34 % 56",
        42: f"{prose(42, 100)} {item} {prose(43, 100)}",
        43: f"{prose(44, 200)} {passage}",
        44: f"{prose(45, 200)} {passage}",
        45: None,
        46: "",
    }
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text, "aa" if i % 2 else None, "web", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, fields)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, removed = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id: r.text for r in left.collect()}
        path = str(tmp_path / name)
        stage(spark, left, str(tmp_path)).write.parquet(path)
        left = spark.read.parquet(path)
        after = {r.doc_id: r.text for r in left.collect()}
        removed[name] = set(before) - set(after)
        changed = {i for i in after if after[i] != before[i]}
        assert changed == ({44} if name == "repeated passages" else set())
        if name != "source mixing":
            assert left.columns == docs.columns
    assert removed == {
        "language ID": {41, 45, 46},
        "near-duplicates": {40},
        "repeated passages": set(),
        "benchmark decontamination": {42},
        "source mixing": set(),
    }
    assert {r.doc_id: passage in r.text for r in left.where("doc_id in (43, 44)").collect()} == {43: True, 44: False}

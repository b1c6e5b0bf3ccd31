"""The pipeline's stages one after another, on texts made up for the test."""

import random

import corpus_pipeline
from ledgerforge.llm.tables import written

SCHEMA = "toxicity string, doc_id long, kept_id int, text string, n_lines int, n_words int, n_removed int, kept_text string, n_chars int"


def test_stages_do_their_work_and_keep_all_columns(spark, tmp_path):
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefghiklmnoprstu") for _ in range(6)) for _ in range(900)]

    def text(size=60):
        return " ".join(draw.choice(words) for _ in range(size))

    texts = {i: text() for i in range(300)}
    toxic = {i: f"{text(20)} you grobnak {text(5)} you vile snurgling {text(20)}" for i in range(300, 400)}  # invented insults
    line, passage = text(12), text(40)
    added = {
        500: f"{line}\n{text()}", 501: f"{text()}\n{line}", 502: texts[7].replace(" ", "\n", 30),
        503: f"{text(50)} {passage} {text(50)}", 504: f"{text(50)} {passage} {text(50)}", 505: None, 506: toxic[300] + " " + text(3),
    }
    rows = [("t", i, 1, t, 2, 3, 4, "k", len(t or "")) for i, t in (texts | toxic | added).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i in toxic)) for i in [*texts, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, after = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), name)
        assert docs.schema == spark.createDataFrame([], SCHEMA).schema
        found = docs.collect()
        assert {(r.toxicity, r.kept_id, r.n_lines, r.n_words, r.n_removed, r.kept_text) for r in found} == {("t", 1, 2, 3, 4, "k")}
        assert all(r.n_chars == len(r.text or "") for r in found)
        after[name] = {r.doc_id: r.text for r in found}
    clean = set(texts) | set(added) - {506}
    assert 506 not in after["toxicity"] and len(set(after["toxicity"]) ^ clean) <= 5
    assert line in after["line_dedup"][500] and line not in after["line_dedup"][501]
    assert 7 in after["near_dedup"] and 502 not in after["near_dedup"]
    assert passage in after["near_dedup"][503] and passage in after["near_dedup"][504]
    assert not any(passage in t for t in after["substring_dedup"].values())
    assert after["substring_dedup"][8] == texts[8]

    sequences = corpus_pipeline.run(spark, str(tmp_path))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sequences.count() == packed.count() > 0

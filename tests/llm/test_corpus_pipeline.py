"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from bidlens.llm.token_store import TokenStore
from tests.llm.corpora import random_text, table

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, data_dir, texts, items):
    rows = [(n, text, None, ("a", None)[n % 2], None) for n, text in texts.items()]
    table(spark, rows, DOCUMENTS_DDL).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = random_text(99, 20)
    injected_texts = {
        50: None,
        51: random_text(51).replace(" ", " | "),
        52: f"Home | News | Sport\n{random_text(0, 50)}",
        53: f"{random_text(53)} {item}",
    }
    texts = {n: random_text(n, 50) for n in range(12)} | injected_texts
    actual = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, texts, [(1, item)])
    ).collect()

    assert Counter(row.doc_id for row in actual) == {n: 2 - n % 2 for n in range(12)}
    assert len({(row.doc_id, row.ids_crc32) for row in actual}) == 12
    assert max(row.start + row.n_tokens for row in actual) == sum(
        row.n_tokens for row in actual
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.filter("assert_true(doc_id < 0, 'stopped') IS NULL")

    def patch_filter_stages(*filters):
        stages = [
            *zip(("first", "second"), filters, strict=True),
            corpus_pipeline.STAGES[-1],
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    data_dir = write_data_dir(
        spark, tmp_path, {1: random_text(1), 2: None, 3: random_text(3)}, []
    )
    argv = ["--data", data_dir, "--output", f"{tmp_path}/prepared"]
    patch_filter_stages(corpus_pipeline.clean, failing_stage)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    patch_filter_stages(failing_stage, corpus_pipeline.clean)
    corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    (path,) = set(capsys.readouterr().out.splitlines())
    assert sorted(row.doc_id for row in TokenStore(spark, path).read().collect()) == [
        1,
        3,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {}, [])).collect()
        == []
    )

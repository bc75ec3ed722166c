"""End-to-end tests for the CLI commands. All text is synthetic."""

import os

from tokenizers import Tokenizer

from bidlens.llm.cli import main
from bidlens.llm.token_store import TokenStore
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, pages, random_text, table


def run(command, input_path, *options):
    output_path = f"{input_path}-{command}"
    main([command, "--input", input_path, "--output", output_path, *options])
    return output_path


def write_input_table(df, path):
    df.write.parquet(str(path))
    return str(path)


def test_filter_commands_can_be_chained(spark, tmp_path):
    item = random_text(9, 20)
    passage = random_text(8, 10)
    first_text = f"{random_text(1)} Ask ann [at] example.org. {passage}"
    texts = [
        first_text,
        first_text,
        "Too short.",
        f"{random_text(2)} {item}",
        f"{random_text(3)}{passage}",
    ]
    rows = [(n, None, f"<nav>menu</nav><p>{text}") for n, text in enumerate(texts)]
    benchmark_path = write_input_table(
        table(spark, [(1, item)], "item_id long, text string"), tmp_path / "items"
    )

    path = write_input_table(pages(spark, rows), tmp_path / "pages")
    for command in ("extract", "clean", "mask", "deduplicate"):
        path = run(command, path)
    path = run("decontaminate", path, "--benchmark", benchmark_path)
    path = run("cut-repeats", path, "--min-bytes", "50")
    expected = [(0, f"{random_text(1)} Ask <email>. {passage}"), (4, random_text(3))]
    assert_same_rows(spark.read.parquet(path).select("doc_id", "text"), expected)


def test_tokenize_preserves_mix_schedule_order(spark, tmp_path):
    rows = [(n, random_text(n, 10), "ab"[n % 2]) for n in range(8)]
    docs_path = write_input_table(
        table(spark, rows, "doc_id long, text string, source string"), tmp_path / "docs"
    )
    weights = table(spark, [("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed_path = run(
        "mix",
        docs_path,
        "--weights",
        write_input_table(weights, tmp_path / "w"),
        "--block-tokens",
        "4",
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = TokenStore(
        spark,
        run("tokenize", mixed_path, "--tokenizer", tokenizer_path, "--end-id", "50256"),
    )

    blocks = collect_rows(
        spark.read.parquet(mixed_path).orderBy("doc_id").select("source", "text")
    )
    assert sorted(source for source, _ in blocks) == ["a"] * 15 + ["b"] * 5
    token_ids = [row.ids for row in store.read().orderBy("start").collect()]
    assert Tokenizer.from_file(tokenizer_path).decode_batch(token_ids) == [
        text for _, text in blocks
    ]


def test_reads_warc_with_and_without_manifest(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>one"), (2, "http://b.example/", "<p>two")]
    archive_path = run(
        "write-warc", write_input_table(pages(spark, rows), tmp_path / "pages")
    )
    for path in (archive_path, f"{archive_path}/files"):
        chunks = spark.read.parquet(run("read-warc", path))
        assert_same_rows(chunks.selectExpr("string(data)"), [("<p>one",), ("<p>two",)])


def test_licenses_command_lists_matches(spark, tmp_path):
    docs_path = write_input_table(
        documents(spark, [(1, "Under the MIT License.")]), tmp_path / "docs"
    )
    result_df = spark.read.parquet(run("licenses", docs_path))
    assert collect_rows(result_df.select("doc_id", "matches.label")) == [(1, ("mit",))]

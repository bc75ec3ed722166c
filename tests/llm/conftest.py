"""Fixture providing corpus tables with edge-case rows."""

import pytest

from tests.llm.corpora import edge_case_rows, pages, read_table_rows, table


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, tmp_path_factory):
    """Copy the smallest corpus, adding nulls, duplicates, edge-case text and conflicting columns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = read_table_rows(small_dir, "documents", "doc_id", "text", "source")
    docs += [
        (*row, (None, "", "src0", "\U0001f600")[n % 4])
        for n, row in enumerate(edge_case_rows())
    ]
    base_pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    edge_case_pages = [
        (900, None, None),
        (901, "no url\r\n", ""),
        (902, "", base_pages[0][2]),
    ]
    items = [
        *read_table_rows(small_dir, "benchmark", "item_id", "text"),
        (None, None),
        (900, "one"),
    ]
    tables = {
        "documents": table(spark, docs, "doc_id long, text string, source string"),
        "pages": pages(spark, base_pages + edge_case_pages),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)

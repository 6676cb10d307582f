"""Tests that queries match their reference SQL, where available, and can be run from the CLI."""

import pytest

from stockwarden.llm import definitions, queries
from stockwarden.llm.__main__ import main
from tests.support import assert_same_rows, connect_duckdb, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_source, query, statement):
    result = query(spark, sample_source)
    expected = connect_duckdb(sample_source).execute(statement)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(result), expected.fetchall())


def test_cli_lists_queries_and_saves_result(spark, data_root, out, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near-duplicates" in capsys.readouterr().out
    main(
        [
            "document-shards",
            "--source",
            str(data_root / "sf0.001"),
            "--shard-count",
            "2",
            "--save",
            out,
        ]
    )
    assert set(
        collect_rows(spark.read.parquet(f"{out}/document_shards.parquet"), "shard")
    ) == {(0,), (1,)}

from __future__ import annotations

from coppice.llm.__main__ import QUERIES, main


def test_cli_runs_query(spark, small_dir, tmp_path):
    assert len(QUERIES) == 13
    main(["source_mixture", small_dir, str(tmp_path / "mix")])
    domain_totals_df = (
        spark.read.parquet(str(tmp_path / "mix")).groupBy("domain").sum("tokens_taken")
    )
    tokens_by_domain = dict(domain_totals_df.collect())
    percentages = {
        domain: round(100 * n / sum(tokens_by_domain.values()))
        for domain, n in tokens_by_domain.items()
    }
    assert percentages == {"web": 50, "books": 30, "encyclopedias": 20}

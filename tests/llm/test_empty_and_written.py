"""Operators on tables without rows, and shards as written to disk."""

from __future__ import annotations

import pytest

from cinerank.llm import main_text, quality_rules, repeats, secrets, sharding, simhash

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("name", ["documents", "pages"])
def test_reports_of_empty_tables(spark, tmp_path, name):
    schema = DOCUMENTS if name == "documents" else "page_id long, url string, html string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    reports = {
        "documents": [
            simhash.near_duplicate_groups,
            quality_rules.quality_rule_report,
            secrets.secret_report,
            repeats.repeat_report,
            sharding.shard_assignment,
        ],
        "pages": [main_text.page_texts],
    }
    for report in reports[name]:
        assert report(spark, str(tmp_path)).collect() == [], report.__name__


def test_written_shards_hold_every_row_within_the_limit(spark, tmp_path):
    """Made-up texts of many lengths, a repeated row, a null text and an id that is missing."""
    rows = [(i, "x" * (37 * i % 400), "en", "web") for i in range(300)]
    rows += [rows[7], (301, None, None, None), (None, "without an id", "en", None)]
    path = str(tmp_path / "shards")
    sharding.write_shards(spark.createDataFrame(rows, DOCUMENTS), path, limit=2_000)
    written = spark.read.parquet(path).collect()
    assert sorted(map(str, [tuple(r)[:4] for r in written])) == sorted(map(str, rows))
    sizes: dict[str, int] = {}
    for r in written:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len(r["text"] or "")
    assert len(sizes) > 20 and max(sizes.values()) <= 2_000

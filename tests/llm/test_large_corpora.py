"""Test the query plans used for large corpora by running on a small corpus with all broadcasts disabled."""

import pytest

from tests.support import row_counts
from tillbook.llm import frames, jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.near_duplicate_groups,
        jobs.benchmark_contamination,
        jobs.document_shards,
        jobs.page_texts,
    ],
)
def test_results_are_unchanged_with_broadcasts_disabled(
    spark, sample_data, monkeypatch, job
):
    sf_dir = str(sample_data / "sf0.001")
    expected = row_counts(job(spark, sf_dir))
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.shuffle.partitions", "5")
    no_broadcast_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert row_counts(job(no_broadcast_session, sf_dir)) == expected

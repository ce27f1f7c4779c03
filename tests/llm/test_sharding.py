"""Tests for rendezvous hashing properties and contiguous slot assignment."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs
from regulars.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import load_sample_rows


def collect_shard_assignments(spark, *weight_lists) -> list[tuple]:
    columns = [rendezvous_shard(F.col("id"), weights) for weights in weight_lists]
    return spark.range(20_000).select(*columns).collect()


def assert_contiguous_slots(rows) -> None:
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 2.5, 6.5])
    )
    assert sizes == pytest.approx({0: 2000, 2: 5000, 3: 13_000}, rel=0.05)


def test_keys_move_only_to_added_shard_or_from_drained_shard(spark):
    rows = collect_shard_assignments(spark, [1] * 4, [1] * 5, [1, 0, 1, 1])
    assert all(after_add in (shard, 4) for shard, after_add, _ in rows)
    assert all((after_drain == shard) == (shard != 1) for shard, _, after_drain in rows)
    assert sum(after_add == 4 for _, after_add, _ in rows) == pytest.approx(
        4000, rel=0.05
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)


def test_edge_case_rows_round_trip_through_shard_files(
    spark, odd_docs, tmp_path, as_if_large
):
    docs = odd_docs.withColumn("notes", F.create_map(F.lit("a"), F.lit(1)))
    write_shards(
        assign_shards(docs, [1, 2], stripes=3),
        str(tmp_path / "shards"),
        rows_per_part=4,
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.drop("shard", "slot", "part"), docs.drop("shard"))
    rows = stored_df.collect()
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_skewed_duplicates_are_spread_across_tasks_with_deterministic_slots(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})

    def collect_sharded_rows(num_partitions: int) -> list:
        doc_id_col = (
            F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("doc_id")
        )
        skewed_df = spark.range(0, 3000, 1, num_partitions).select(doc_id_col)
        sharded_df = assign_shards(skewed_df, [1, 1], stripes=4, copy_limit=100)
        return sharded_df.withColumn("task", F.spark_partition_id()).collect()

    rows = collect_sharded_rows(16)
    assert len(rows) == 3000
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows if row.doc_id == -1).values()) < 600
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in collect_sharded_rows(1)
    )


def test_empty_input(no_docs):
    assert assign_shards(no_docs, [1, 1]).collect() == []


def test_job_builds_complete_manifest_without_python_udfs(spark, sample_dir, capsys):
    manifest = jobs.shard_manifest(spark, sample_dir)
    manifest.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = manifest.collect()
    sample_rows = load_sample_rows(sample_dir)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in sample_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)

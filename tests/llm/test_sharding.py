"""Test Hilbert curve indexing and shard assignment."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickglow.llm import jobs, sharding
from tests.llm import corpus
from tests.support import assert_same_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_shards(rows, n_shards):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    curve_indices = [
        row.curve_index for shard_rows in shards.values() for row in shard_rows
    ]
    assert curve_indices == sorted(curve_indices) and set(shards) <= set(
        range(n_shards)
    )
    sizes = [row.size or 1 for row in rows]
    for shard in range(n_shards):
        shard_size = sum(row.size or 1 for row in shards[shard])
        assert abs(shard_size - sum(sizes) / n_shards) < max(sizes)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_files_can_be_pruned_on_every_dimension(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n, rng.lognormvariate(0, 3), f"s{rng.randrange(900):03}", 1)
        for n in range(3200)
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, skewed double, site string, size long"
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = sharding.assign_shards(df, ["skewed", "site"], 16)
    assert_balanced_shards(sharded_df.collect(), 16)

    manifest = sharding.shard_bounds(sharded_df, ["skewed", "site"]).collect()
    sharding.write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=50)
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(len(file["doc_id"]) for file in files) == len(rows)
    for col, value in (("skewed", 0.4), ("site", "s560")):
        assert sum(row[col].low <= value <= row[col].high for row in manifest) <= 7
        assert (
            sum(min(file[col]) <= value <= max(file[col]) for file in files)
            < len(files) / 4
        )


def test_hot_cell_of_duplicate_null_rows_is_split_across_shards(spark):
    rows = [(7, None, None, None)] * 400 + [
        (n, "a", n % 5, n % 9 + 1) for n in range(200)
    ]
    df = spark.createDataFrame(rows, "doc_id long, site string, depth int, size long")
    docs = corpus.with_conflicting_columns(df, "shard", "slot", "curve_index")
    with settings(spark, NO_COALESCE_CONF):
        sharded_rows = sharding.assign_shards(docs, ["site", "depth"], 8).collect()
    assert_balanced_shards(sharded_rows, 8)
    assert_same_rows(
        [(row.doc_id, row.site, row.depth, row.size) for row in sharded_rows], rows
    )
    corpus.assert_conflicting_columns_preserved(sharded_rows)
    single_partition_result = sharding.assign_shards(
        docs.coalesce(1), ["site", "depth"], 8
    )
    assert_same_rows(single_partition_result.collect(), sharded_rows)


def test_job_assigns_every_edge_case_document_to_a_shard(spark, tmp_path):
    rows = corpus.make_edge_case_rows()
    sharded_rows = jobs.shard_layout(
        spark, corpus.write_corpus(tmp_path, documents=rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    assert_balanced_shards(sharded_rows, 8)

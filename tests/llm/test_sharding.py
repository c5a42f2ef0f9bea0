import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import expr

from tests.llm.corpus import (
    make_documents_df,
    has_extras,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    fail_first_attempt,
    get_physical_plan,
    tuples,
)
from tillroll.llm.prefix_sums import PrefixSums
from tillroll.llm.queries import balanced_shards
from tillroll.llm.sharding import assign_shards, write_shards


def test_prefix_sums_span_ranges_with_ties_nulls_and_task_retries(spark):
    key_columns = {
        "name": expr("if(id % 7 = 0, null, string(id % 40))"),
        "blob": expr("binary(string(id % 3))"),
    }
    df = fail_first_attempt(spark.range(500, numPartitions=2).withColumns(key_columns))
    prefix_sums = PrefixSums(df, ("name", "blob"), "id")
    rows = prefix_sums.attach(df, "rank", "before").sort("rank").collect()
    assert [row.rank for row in rows] == list(range(500))
    assert [*(row.before for row in rows), prefix_sums.total] == list(
        accumulate((row.id for row in rows), initial=0)
    )
    sort_keys = [(row.name or "", row.blob) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_assigns_shard_by_document_midpoint(spark):
    documents_df = make_documents_df(
        spark, make_documents(["xx", "é", "x" * 52, "xx", "xx"])
    )
    rows = (
        assign_shards(documents_df, 4)
        .sort("document.doc_id")
        .select("size", "shard", "slot")
        .collect()
    )
    assert rows == [(10, 0, 0), (10, 0, 1), (60, 2, 0), (10, 3, 0), (10, 3, 1)]


def test_written_shards_are_contiguous_and_balanced_with_edge_cases(spark, tmp_path):
    documents = make_edge_case_documents() + make_documents(
        generate_prose(i, 20 + i * 7 % 900) for i in range(400)
    )
    write_shards(make_documents_df(spark, documents), str(tmp_path / "shards"), 5)
    rows = spark.read.parquet(str(tmp_path / "shards")).sort("shard", "slot").collect()
    assert Counter(row.document[:2] for row in rows) == Counter(
        (row["doc_id"], row["text"]) for row in documents
    )
    assert all(has_extras(row.document) for row in rows)
    doc_ids = [row.document.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    sizes = [len((row.document.text or "").encode()) + 8 for row in rows]
    for shard in range(5):
        slots, sizes_in_shard = zip(
            *((row.slot, size) for row, size in zip(rows, sizes) if row.shard == shard)
        )
        assert list(slots) == list(range(len(slots)))
        assert abs(sum(sizes_in_shard) - sum(sizes) / 5) <= max(sizes)


def test_handles_null_text_and_empty_input(spark, folder_of):
    shards_df = balanced_shards(spark, folder_of(make_documents([None, "é"])))
    expected = {
        (8, 0, "bytes", None): 1,
        (10, zlib.crc32("é".encode()), "bytes", None): 1,
    }
    assert tuples(shards_df, "size", "text_crc32", "law", "grown_shard") == expected
    assert balanced_shards(spark, folder_of([])).isEmpty()


def test_sample_data_matches_sql(spark, sample_dir):
    shards_df = balanced_shards(spark, sample_dir)
    assert "SinglePartition" not in get_physical_plan(shards_df)
    assert_matches_sql(
        shards_df.select("doc_id", "size", "shard", "slot"), sample_dir, "shard_places"
    )

"""Tests for dropping documents by their row position in the input files."""

import pytest
from pyspark.sql import functions as F

from stagewarden.llm.columns import BITMAP_BITS, BITMAP_BYTES
from stagewarden.llm.dropping import drop_documents
from stagewarden.session import setting
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support.results import collect_sorted_tuples

FILES, ROWS = 4, 4 * (BITMAP_BITS + 100)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write Parquet files that each span several row groups and two bitmaps.

    The directory name deliberately contains characters that require escaping.
    """
    path = str(tmp_path_factory.mktemp("dropping") / "100% a+b é")
    docs = spark.range(0, ROWS, 1, FILES).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    docs.write.option("parquet.block.size", 1 << 16).parquet(path)
    return path


def all_but_one_per_id(rows):
    first_positions = rows.groupBy("doc_id").agg(F.min("place").alias("place"))
    return rows.join(first_positions, "place", "left_anti")


@pytest.mark.parametrize(
    ("max_bytes", "ranges"), [(1 << 20, 1), (5 * BITMAP_BYTES, 2), (1, FILES)]
)
def test_scans_each_file_once_without_shuffle(spark, folder, max_bytes, ranges):
    docs = spark.read.parquet(folder)
    filtered = drop_documents(docs, lambda df: df.where("doc_id % 97 != 0"), max_bytes)
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "100k"),
    ):
        assert sorted(filtered.collect()) == [
            (doc_id, str(doc_id)) for doc_id in range(0, ROWS, 97)
        ]
    plan = filtered._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    text_scans = [scan for scan in scans if "text" in list(scan.schema().fieldNames())]
    assert len(text_scans) == ranges
    assert sum(scan.metrics().apply("numFiles").value() for scan in text_scans) == FILES
    assert "partitioning" not in plan.toString()


@pytest.mark.parametrize("source", ["listed twice", "exploded", "united", "json"])
def test_distinguishes_rows_without_unique_file_positions(
    spark, folder, tmp_path, source
):
    def read_subset(*paths):
        return spark.read.parquet(*paths).where("doc_id < 3")

    def round_trip_json():
        read_subset(folder, folder).write.json(str(tmp_path / "json"))
        return spark.read.json(str(tmp_path / "json"))

    docs = {
        "listed twice": lambda: read_subset(folder, folder),
        "exploded": lambda: read_subset(folder).withColumn(
            "text", F.explode(F.array("text", "text"))
        ),
        "united": lambda: read_subset(folder).union(read_subset(folder)),
        "json": round_trip_json,
    }[source]()
    assert docs.count() == 6
    assert collect_sorted_tuples(drop_documents(docs, all_but_one_per_id)) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    internal_columns = ("_metadata", "place", "file", "stretch", "bit", "bitmap")
    edge_cases = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {name: F.lit(name) for name in internal_columns}
    )
    edge_cases.write.partitionBy("source").parquet(str(tmp_path / "odd"))
    docs = spark.read.parquet(str(tmp_path / "odd"))
    filtered = drop_documents(docs, lambda df: df.where("doc_id IS NULL"))
    assert filtered.columns == docs.columns
    assert collect_sorted_tuples(filtered) == collect_sorted_tuples(
        docs.where("doc_id IS NOT NULL")
    )
    assert drop_documents(docs, lambda df: df.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert drop_documents(docs, lambda df: df).count() == 0

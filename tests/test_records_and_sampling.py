import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardloom.functions.records import record_json
from shardloom.operators.sampling import assign_sample_keys, number_copies, random_limit, shuffle_rows, split_dataset
from shardloom.sources.manifest import to_records

ROWS = [
    ("cat", "img/1.jpg", 3),
    ("cat", "img/1.jpg", 3),
    ("cat", "img/1.jpg", 3),
    (None, "a.jpg", 3),
    ('Salt & "pepper" <shaker> é', "b c*.jpg", 7),
    ("dog", None, None),
    (None, None, None),
    (" Dog\t", "img/2.jpg", 4),
]
SCHEMA = "label string, path string, label_index bigint"


def test_record_json_omits_nulls_and_parses_back(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("record", record_json())
    for label, path, index, record in df.collect():
        assert json.loads(record) == {k: v for k, v in (("label", label), ("path", path), ("label_index", index)) if v is not None}
    by_path = {r["path"]: r["record"] for r in df.collect()}
    assert by_path["a.jpg"] == '{"path":"a.jpg","label_index":3}'
    assert df.where(F.col("path").isNull() & F.col("label").isNull()).first()["record"] == "{}"


def test_to_records_missing_and_extra_columns(spark):
    df = spark.createDataFrame([("x", "p", 9)], "label string, path string, extra int")
    out = to_records(df)
    assert out.columns == ["label", "path", "label_index"]
    assert out.collect()[0]["label_index"] is None


def test_to_records_accepts_integer_text(spark):
    df = spark.createDataFrame([("a", "p", "7"), ("b", "q", " 12 "), ("c", "r", None)], "label string, path string, label_index string")
    assert [r["label_index"] for r in to_records(df).orderBy("label").collect()] == [7, 12, None]


def test_to_records_fails_on_non_integer(spark):
    df = spark.createDataFrame([("a", "p", "x")], "label string, path string, label_index string")
    with pytest.raises(Exception, match="label_index"):
        to_records(df).collect()


def test_keys_unique_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(ROWS * 50, SCHEMA)
    one = assign_sample_keys(df.coalesce(1)).select("label", "path", "label_index", "sample_key").collect()
    many = assign_sample_keys(df.repartition(7)).select("label", "path", "label_index", "sample_key").collect()
    assert Counter(one) == Counter(many)
    keys = [r["sample_key"] for r in one]
    assert len(set(keys)) == len(keys) == len(ROWS) * 50
    assert all(len(k) == 36 and [len(p) for p in k.split("-")] == [8, 4, 4, 4, 12] for k in keys)


def test_shuffle_positions_are_a_stable_permutation(spark):
    df = spark.createDataFrame(ROWS * 30, SCHEMA)
    a = shuffle_rows(assign_sample_keys(df.coalesce(1))).select("position", "label", "path", "label_index").collect()
    b = shuffle_rows(assign_sample_keys(df.repartition(5))).select("position", "label", "path", "label_index").collect()
    assert sorted(r["position"] for r in a) == list(range(1, len(ROWS) * 30 + 1))
    assert Counter(a) == Counter(b)


def test_order_and_joins_of_the_manifest_change_no_key(spark):
    rows = [(f"l{i % 40}", f"p{i % 900}", i % 7) for i in range(30_000)]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = Counter(r[0] for r in assign_sample_keys(df).select("sample_key").collect())
    assert len(plain) == len(rows)
    labels = df.select("label").distinct()
    for same in (df.orderBy("path"), df.orderBy(F.rand()), df.repartition(13), df.join(labels, "label").select(*df.columns)):
        assert Counter(r[0] for r in assign_sample_keys(same).select("sample_key").collect()) == plain


def test_many_rows_get_each_position_once(spark):
    df = assign_sample_keys(spark.range(20_000).selectExpr("'l' label", "cast(id as string) path", "id % 5 label_index"))
    runs = [{r[0]: r[1] for r in shuffle_rows(df.repartition(n)).select("position", "path").collect()} for n in (3, 11)]
    assert sorted(runs[0]) == list(range(1, 20_001))
    assert runs[0] == runs[1]


def test_copies_with_further_columns_share_one_numbering(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c")]
    df = number_copies(spark.createDataFrame(rows, "id int, text string"), F.col("id"), "copy")
    assert sorted((r["id"], r["copy"]) for r in df.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


@pytest.mark.parametrize("n", [0, -1, 10_000])
def test_random_limit_keeps_everything_when_not_limiting(spark, n):
    df = assign_sample_keys(spark.createDataFrame(ROWS, SCHEMA))
    assert random_limit(df, n).count() == len(ROWS)


def test_random_limit_exact_count_and_large_limit_path(spark, monkeypatch):
    df = assign_sample_keys(spark.createDataFrame(ROWS * 40, SCHEMA))
    small = random_limit(df, 25).select("sample_key").collect()
    assert len(small) == 25
    from shardloom.operators import sampling

    monkeypatch.setattr(sampling, "TOP_K_LIMIT", 5)
    large = random_limit(df, 25).select("sample_key").collect()
    assert Counter(small) == Counter(large)


def test_split_proportions(spark):
    df = spark.createDataFrame([(None, f"p{i}", 1) for i in range(300)], SCHEMA)
    assert {r["split"] for r in split_dataset(df, 0.0, 0.0).collect()} == {"train"}
    assert {r["split"] for r in split_dataset(df, 1.0, 0.0).collect()} == {"test"}
    with pytest.raises(ValueError):
        split_dataset(df, 0.7, 0.7)
    counts = Counter(r["split"] for r in split_dataset(df, 0.1, 0.1).collect())
    assert set(counts) == {"train", "valid", "test"}


def test_equal_paths_share_a_split(spark):
    df = split_dataset(spark.createDataFrame(ROWS, SCHEMA))
    per_path = df.where(F.col("path").isNotNull()).groupBy("path").agg(F.countDistinct("split").alias("n"))
    assert per_path.where("n > 1").count() == 0
    assert df.where(F.col("path").isNull() & F.col("split").isNotNull()).count() == 0


def test_manifest_sources_agree(spark, sf001):
    from collections import Counter as C

    from shardloom.sources.manifest import read_manifest
    from shardloom.tables import table_path

    from_files = read_manifest(spark, path=table_path(sf001, "manifest"))
    from_files.createOrReplaceTempView("manifest_under_test")
    from_table = read_manifest(spark, table="manifest_under_test")
    from_query = read_manifest(spark, query="SELECT * FROM manifest_under_test")
    rows = C(from_files.collect())
    assert rows == C(from_table.collect()) == C(from_query.collect())
    assert from_files.columns == [
        "image_id", "label", "path", "label_index", "source", "confidence", "labelled_at", "added_at"
    ]
    with pytest.raises(ValueError):
        read_manifest(spark, table="a", path="b")


def test_hot_path_join_is_salted_and_complete(spark, monkeypatch):
    from shardloom.operators import joins
    from shardloom.sources.files import fetch_digests

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    rows = [("x", "shared.jpg", 1)] * 50 + [("y", "a.jpg", 2), ("z", "gone.jpg", 3), ("w", None, 4)]
    records = spark.createDataFrame(rows, SCHEMA)
    files = spark.createDataFrame([("shared.jpg", b"abc"), ("a.jpg", b"")], "path string, content binary")
    out = fetch_digests(records, files)
    assert "_salt" in out._jdf.queryExecution().analyzed().toString()
    got = Counter((r["path"], r["byte_length"], r["error_code"]) for r in out.collect())
    assert got == Counter({("shared.jpg", 3, None): 50, ("a.jpg", 0, None): 1, ("gone.jpg", None, "IMAGE_READ_EXCEPTION"): 1, (None, None, "IMAGE_READ_EXCEPTION"): 1})


def test_files_read_from_storage_by_literal_path(spark, scratch):
    import os

    from shardloom.sources.files import fetch_digests, read_stored_files

    # Made-up stored files, one with a space and '*' in its name, one empty.
    os.makedirs(os.path.join(scratch, "img"))
    for name, data in (("img/a b*.jpg", b"12345"), ("img/empty.jpg", b"")):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    records = spark.createDataFrame(
        [("x", "img/a b*.jpg", 1), ("y", "img/empty.jpg", 2), ("z", "img/missing.jpg", 3), ("w", "img", 4), ("v", None, 5)],
        SCHEMA,
    )
    files = read_stored_files(records, scratch)
    got = {r["path"]: (r["byte_length"], r["error_code"]) for r in fetch_digests(records, files).collect()}
    assert got == {
        "img/a b*.jpg": (5, None), "img/empty.jpg": (0, None), "img/missing.jpg": (None, "IMAGE_READ_EXCEPTION"),
        "img": (None, "IMAGE_READ_EXCEPTION"), None: (None, "IMAGE_READ_EXCEPTION"),
    }


def test_folder_reader_gives_paths_relative_to_the_folder(spark, scratch, monkeypatch):
    import os

    from shardloom.sources.files import read_image_folder

    # Made-up files, one empty, one in a nested folder with a space in its name.
    for name, data in (("a.jpg", b"1"), ("sub dir/b.png", b"22"), ("empty.bmp", b"")):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    monkeypatch.chdir(os.path.dirname(scratch))
    for folder in (scratch, os.path.basename(scratch)):
        rows = {r["path"]: r["length"] for r in read_image_folder(spark, folder).collect()}
        assert rows == {"a.jpg": 1, "sub dir/b.png": 2, "empty.bmp": 0}

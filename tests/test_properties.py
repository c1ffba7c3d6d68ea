"""Property checks over generated manifests (made up for the tests)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shardloom.operators.sampling import assign_sample_keys, split_dataset

labels = st.one_of(st.none(), st.sampled_from(["cat", "Cat ", "dög", "a\tb", '"q"', "猫", "<&>"]))
paths = st.one_of(st.none(), st.sampled_from(["a.jpg", "./a.jpg", "a.jpg ", "dir//b.png", "c d*.jpg"]))
indexes = st.one_of(st.none(), st.integers(0, 5))
manifests = st.lists(st.tuples(labels, paths, indexes), min_size=1, max_size=40)
SCHEMA = "label string, path string, label_index bigint"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(manifests, st.integers(1, 6))
def test_splits_partition_rows_and_keys_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    split = split_dataset(df.repartition(parts), 0.3, 0.3).collect()
    assert len(split) == len(rows)
    assert all((r["split"] is None) == (r["path"] is None) for r in split)
    assert all(r["split"] in {"train", "valid", "test", None} for r in split)
    a = Counter(assign_sample_keys(df.coalesce(1)).select("label", "path", "label_index", "sample_key").collect())
    b = Counter(assign_sample_keys(df.repartition(parts)).select("label", "path", "label_index", "sample_key").collect())
    assert a == b and sum(a.values()) == len(rows) == len({k[3] for k in a})

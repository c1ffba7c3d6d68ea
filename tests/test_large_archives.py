"""Jobs that write archives larger than a task's share let several tasks write each one."""

import json
import os

import pytest

from shardloom import jobs
from shardloom.operators import samples as placing
from shardloom.sources import fs


@pytest.mark.parametrize(
    "name",
    ["write_compressed", "write_suffixed", "write_sharded", "write_webdataset_samples", "reshard_dataset",
     "rebuild_reusing_archives", "merge_datasets", "retry_rejected_rows", "pack_documents_shards"],
)
def test_several_tasks_write_a_large_archive(spark, sf001, scratch, monkeypatch, name):
    made = []

    def folder(spark, name):
        made.append(os.path.join(scratch, f"{len(made)}-{name}"))
        return made[-1]

    monkeypatch.setattr(jobs, "new_work_dir", folder)
    whole = sorted(getattr(jobs, name)(spark, sf001).collect(), key=repr)
    monkeypatch.setattr(placing, "TASK_BYTES", 4_000)
    sliced = sorted(getattr(jobs, name)(spark, sf001).collect(), key=repr)
    assert sliced == whole and whole
    slices = [json.loads(fs.read_bytes(os.path.join(out, "_SUCCESS"))).get("slices", {}) for out in made]
    assert not slices[0] and max(len(starts) for starts in slices[1].values()) > 1

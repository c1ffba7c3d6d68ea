"""shardloom: labelled image manifests to WebDataset tar shards, on Spark.

Start with ``shardloom.plans.build.build_split_dataset`` (or ``build_single_dataset``) and
``shardloom.config.BuildConfig``; ``shardloom.jobs`` has ready-made jobs over a folder of tables.
Call ``shardloom.session.prepare(spark)`` once per session to register the ``webdataset`` data
source (the operators call it themselves when they need it).
"""

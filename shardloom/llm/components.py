"""Connected components whose passes are stored in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardloom.llm.storage import written
from shardloom.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``) that is not its component's smallest."""
    return components.connected_components(links, lambda passed: written(passed, "links"))

"""Search standalone hourly partitions, including ones copied out of their index.

Each ``date=<label>`` partition folder records its own schema, fields and live data.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoursift.operators.collection import union_hits
from hoursift.operators.index import to_collection
from hoursift.plans.query import Query
from hoursift.sources.files import Folder, parallel_map
from hoursift.sources.hourly import hour_description, empty_dataframe, read_folders


def search_folders(
    spark: SparkSession,
    query: Query,
    paths: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Return all matching records in the given hourly partitions, without opening any other files.

    Replaced, deleted and uncommitted rows are excluded, even if their files were copied too. A
    partition with no shards contributes no rows. If no partition has ever held shards, the empty
    result uses ``schema``, which defaults to just ``timestamp`` and ``date``.
    """
    folders = [Folder(spark, path) for path in paths]
    paths_by_source, fields = defaultdict(set), {}
    for folder, metadata in zip(folders, parallel_map(hour_description, folders)):
        if metadata:
            parent, _, partition_name = folder.address().rpartition("/")
            live_paths = (
                f"{partition_name}/{subfolder}" for subfolder in metadata["folders"]
            )
            paths_by_source[parent, json.dumps(metadata["schema"])].update(live_paths)
            fields.update(
                (field["name"], field) for field in metadata["properties"]["fields"]
            )
        elif not folder.exists():
            raise FileNotFoundError(folder.path)
    if not paths_by_source:
        return empty_dataframe(
            spark, schema or StructType.fromDDL("timestamp long, date string")
        )
    rows = union_hits(
        read_folders(
            spark,
            parent,
            StructType.fromJson(json.loads(schema_json)),
            sorted(live_paths),
        )
        for (parent, schema_json), live_paths in paths_by_source.items()
    )
    properties = {"fields": fields.values(), "added_fields": fields}
    return to_collection(rows, properties).search(query)

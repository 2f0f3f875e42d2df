"""Input datasets that every query is tested against."""

from contextlib import contextmanager, nullcontext

import pytest

from lexitally.operators import ordering, similarity, vocabulary, word_graph
from lexitally.operators.skew import BROADCAST_LIMIT_SETTING
from tests.helpers import session_settings

DATA_CASES = ["sample", "awkward", "awkward-as-if-large", "empty"]

_LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "120",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1",
    "spark.sql.files.maxPartitionBytes": "2048",
    "spark.sql.files.openCostInBytes": "256",
}


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths on small inputs: broadcast only hot keys and use tiny partitions and chunks."""
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, _LARGE_DATA_SETTINGS
    ):
        patch.setattr(ordering, "LINE_CHUNK_BITS", 1)
        patch.setattr(ordering, "SHORT_LIST_ROWS", 2)
        patch.setattr(similarity, "TILE_WIDTH", 2)
        patch.setattr(vocabulary, "RANKS_PER_BLOCK", 2)
        patch.setattr(word_graph, "EDGES_PER_SLICE", 2)
        yield


@contextmanager
def open_case(request):
    """Yield the data directory for the case in `request.param`, with that case's settings applied."""
    name, _, large_suffix = request.param.partition("-")
    with (
        large_data_paths(request.getfixturevalue("spark"))
        if large_suffix
        else nullcontext()
    ):
        yield request.getfixturevalue(f"{name}_dir")

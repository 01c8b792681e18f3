import pytest

from reviewlens.llm.cells import STRIPE_SETS_CONF
from reviewlens.llm.decontamination import INDEX_WORDS_CONF
from reviewlens.llm.frames import BROADCAST_BYTES_CONF
from reviewlens.llm.lookups import BLOCK_BYTES_CONF
from reviewlens.session import temporary_settings

_TINY_LIMITS = {
    BROADCAST_BYTES_CONF: "0",
    BLOCK_BYTES_CONF: "4000",
    STRIPE_SETS_CONF: "7",
    INDEX_WORDS_CONF: "900",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(params=[{}, _TINY_LIMITS], ids=["small", "as_if_large"])
def any_scale(spark, request):
    """Run a test twice: with default limits, and with tiny ones that force large-data code paths."""
    with temporary_settings(spark, request.param):
        yield

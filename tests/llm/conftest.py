import pyarrow.parquet as pq
import pytest

from earlybell.llm.joins import BROADCAST_ROWS_SETTING
from earlybell.operators.skew import SLICE_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_URLS, prose
from tests.support import SMALL_SLICE_ROWS, to_arrow_table


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::3], *map(prose, range(20))]
    tables = {
        "documents": to_arrow_table(
            enumerate(texts, start=-5), "doc_id bigint, text string"
        ),
        "pages": to_arrow_table(
            enumerate(EDGE_CASE_URLS), "page_id bigint, url string"
        ),
        "labels": to_arrow_table(
            [(1, 0), (2, None), (50, 1), (999, 1)], "doc_id bigint, quality int"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Create a session that treats small inputs as large: no broadcast joins, skewed-key splitting, many partitions."""
    session = spark.newSession()
    settings = {
        BROADCAST_ROWS_SETTING: -1,
        SLICE_ROWS_SETTING: SMALL_SLICE_ROWS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session

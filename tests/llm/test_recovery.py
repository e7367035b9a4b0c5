"""Tests that tasks that crash midway are retried and produce the same output as a failure-free run."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from earlybell.llm import production
from earlybell.llm.packing import pack_documents
from earlybell.llm.token_shards import read_token_shards, write_token_shards
from earlybell.llm.tokens import Vocabulary
from earlybell.session import get_session
from tests.llm.corpus import prose
from tests.support import frame

DOCUMENTS, TASKS = 120, 2


def run_with_and_without_deaths(folder):
    class CrashingVocabulary(Vocabulary):
        def encode_batches(self, batches):
            task_context = TaskContext.get()
            for batch_index, encoded in enumerate(super().encode_batches(batches)):
                if batch_index == 3 and task_context.attemptNumber() == 0:
                    (folder / f"died-{task_context.taskAttemptId()}").touch()
                    os._exit(1)
                yield encoded

    options = {
        "spark.master": f"local[{TASKS},3]",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with get_session(options=options) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs_df = frame(
            spark,
            [(doc_id, prose(doc_id)) for doc_id in range(DOCUMENTS)],
            "doc_id bigint, text string",
        )

        def shard_and_pack(vocabulary, run_name):
            write_token_shards(
                docs_df, vocabulary, str(folder / run_name), shard_bytes=4_000
            )
            return {
                "files": {
                    path.name: path.read_bytes()
                    for path in (folder / run_name).rglob("*.zst")
                },
                "stored": sorted(
                    map(
                        tuple,
                        read_token_shards(spark, str(folder / run_name)).collect(),
                    )
                ),
                "pieces": sorted(
                    map(tuple, pack_documents(docs_df, vocabulary, 256).collect())
                ),
            }

        base_vocabulary = production.load_shard_vocabulary()
        return shard_and_pack(
            CrashingVocabulary(base_vocabulary.definition, base_vocabulary.end_id),
            "disturbed",
        ), shard_and_pack(base_vocabulary, "undisturbed")


def test_sharding_and_packing_recover_when_every_encoding_task_crashes(tmp_path):
    # Enabling task retries requires a dedicated SparkContext, which needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        recovered, baseline = pool.submit(
            run_with_and_without_deaths, tmp_path
        ).result()
    assert len(list(tmp_path.glob("died-*"))) == 2 * TASKS
    assert len(baseline["stored"]) == DOCUMENTS and len(baseline["files"]) > 2 * TASKS
    assert recovered == baseline

"""Tests that the corpus stages keep off-heap memory usage low."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from calmroads.llm.arrays import mix_hash
from calmroads.llm.memo import HashCache

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_hash_cache_grows_with_key_count_without_evicting():
    cache, miss_counts = HashCache(np.int64), []
    for count in (100, 5000, 40_000, 40_000):
        keys = np.arange(1, count + 1)
        values = cache.recall(
            mix_hash(keys.astype(np.uint64)),
            lambda misses: miss_counts.append(len(misses)) or keys[misses] * 3,
        )
        assert list(values) == list(keys * 3)
        assert cache.slots.nbytes <= max(100 * count, 1 << 16)
    assert miss_counts == [100, 4900, 35_000, 0]


def test_pipeline_limits_arrow_batch_size_for_long_texts(spark, tmp_path):
    session = spark.newSession()
    # The texts are synthetic test data.
    docs = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ' || id, 2000) AS text"
    )
    docs.selectExpr("doc_id", "0 AS quality", "0 AS toxic").limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus_pipeline.remove_toxic(session, docs, str(tmp_path))
    batch_sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes.collect()) < 5 << 20

    session.conf.set(_BATCH_BYTES_CONFIG_KEY, "12345678")
    corpus_pipeline.remove_toxic(session, docs, str(tmp_path))
    assert session.conf.get(_BATCH_BYTES_CONFIG_KEY) == "12345678"

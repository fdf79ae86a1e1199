"""Tests for streaming exact deduplication."""

import pytest

from calmroads.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpora import documents


def _collect_decisions(deduplicator, **options):
    deduplicator.catch_up(**options)
    return sorted(row[:4] for row in deduplicator.decisions().collect())


def _make_deduplicator(df, base_dir, *digest):
    df.write.mode("append").parquet(str(base_dir / "the table"))
    return ExactDeduplicator(
        df.sparkSession, str(base_dir / "the table"), str(base_dir / "work"), *digest
    )


@pytest.mark.parametrize("digest", ["sha2({}, 256)", "string(length({}) % 2)"])
def test_groups_only_identical_normalized_text_despite_hash_collisions(
    spark, tmp_path, digest
):
    texts = [
        "a b",
        "a\t\r\n b",
        "a c",
        "A b",
        "a\x0bc",
        " a b",
        "a\xa0b",
        "",
        None,
        "ab",
    ]
    canonical_ids = [0, 0, 2, 3, 2, 5, 6, 7, 7, 9]
    expected = [
        (
            doc_id,
            canonical_id,
            canonical_ids.count(canonical_id),
            doc_id == canonical_id,
        )
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]
    assert (
        _collect_decisions(
            _make_deduplicator(documents(spark, texts), tmp_path, digest)
        )
        == expected
    )


def test_state_persists_across_batches_and_restarts_and_late_lower_id_becomes_canonical(
    spark, tmp_path
):
    def append_rows(*rows):
        return _make_deduplicator(
            spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2),
            tmp_path,
        )

    assert _collect_decisions(append_rows((5, "x"), (7, "x")), bytes_per_batch=1) == [
        (5, 5, 2, True),
        (7, 5, 2, False),
    ]
    restarted = append_rows((1, "x"), (9, "y"))
    expected = [(1, 1, 3, True), (5, 1, 3, False), (7, 1, 3, False), (9, 9, 1, True)]
    assert _collect_decisions(restarted) == expected
    assert list((tmp_path / "work" / "state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    # Simulate a failure by deleting the last commit file, which forces that micro-batch to be replayed.
    last_commit = max((tmp_path / "work" / "state" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    assert _collect_decisions(restarted) == expected


def test_handles_edge_cases_and_empty_input(odd, empty, tmp_path):
    deduplicator = _make_deduplicator(odd, tmp_path / "odd")
    assert _collect_decisions(deduplicator) == [
        (-5, -5, 2, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (2**62, -5, 2, False),
    ]
    assert _collect_decisions(_make_deduplicator(empty, tmp_path / "empty")) == []

"""Helpers for drawing size-bounded training samples and fitting classifiers on them."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from calmroads.functions.sql import with_derived_columns
from calmroads.llm.memo import release_memory
from calmroads.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

Fitted = TypeVar("Fitted")


def sample_training_data(
    df: DataFrame, n_rows: int, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic random sample of whole texts, capped at ``max_rows`` and ``max_bytes``.

    ``n_rows`` is the row count of ``df``. Each ``text`` is sampled by its hash (the ``lot`` column), so duplicates
    count once. Texts larger than a quarter of ``max_bytes`` are excluded.
    """
    fraction = min(1.0, 1.25 * max_rows / max(n_rows, 1))
    hashed = with_derived_columns(
        df.select("text"),
        lot="shiftrightunsigned(xxhash64(text), 1)",
        n_bytes="octet_length(text)",
    )
    candidates = hashed.where(
        f"lot <= {fraction * 2.0**63:e} AND n_bytes <= {max_bytes // 4}"
    )
    candidates = materialize(candidates.dropDuplicates(["lot"]))
    sizes = candidates.select("lot", "n_bytes").orderBy("lot").limit(max_rows).toArrow()
    selected_hashes = sizes["lot"].to_numpy()[
        sizes["n_bytes"].to_numpy().cumsum() <= max_bytes
    ]
    return candidates.where(f"lot <= {selected_hashes.max(initial=-1)}L").select(
        "lot", "text"
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Fitted]) -> Fitted:
    """Run ``fit`` on an executor and return its result, which must be plain, picklable data.

    ``sample`` must be bounded in size and is passed to ``fit`` as one sorted Arrow table. Fitting takes many times the
    memory of the sample, so it is kept off the driver.
    """
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        table = pa.concat_tables(
            [schema.empty_table(), *(pa.table(batch).cast(schema) for batch in batches)]
        )
        table = table.sort_by([(name, "ascending") for name in schema.names])
        model = fit(table)
        del table
        release_memory()
        yield pa.record_batch({"fitted": [pickle.dumps(model)]})

    [(pickled_model,)] = sample.repartition(1).mapInArrow(
        fit_partition, "fitted binary"
    ).collect() or [(None,)]
    return pickle.loads(pickled_model) if pickled_model else fit(schema.empty_table())

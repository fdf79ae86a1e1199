"""Near-duplicate detection using locality-sensitive hashing (LSH) of DartMinHash signatures.

1. Texts with identical shingles are deduplicated to one representative.
2. Signatures are split into bands, and texts that share a band form a bucket. Each text is verified by exact similarity
   against a single hub of the bucket instead of all its members. The verified edges form connected components.
3. A bucket that still spans several components may contain similar pairs that the hub comparison missed. An exact
   prefix filter narrows its texts to candidate groups (families), which are compared pairwise in tiles of bounded size.
   Tiles entirely within a family's largest component are skipped, which avoids all-pairs comparisons within a large
   cluster of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.llm.arrays import (
    find_equal_runs,
    mix_hash,
    combine_hash,
    lengths_to_offsets,
    run_sums,
)
from calmroads.llm.corpus import (
    group_totals,
    deduplicate_by_doc_id,
    join_totals,
    semi_join_docs,
    select_texts,
    with_totals,
    anti_join_docs,
)
from calmroads.llm.dartminhash import (
    build_shingles,
    compute_signatures,
    paired_similarities,
    similarity_matrix,
)
from calmroads.llm.text import split_batches
from calmroads.operators.components import connected_components, find_component_roots
from calmroads.runtime import (
    materialize,
    materialize_as_parquet,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_TEXTS_AT_ONCE = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 17,000 at the threshold and 1 in 3 * 10^10 at
    a similarity of 0.9. Each block (half a tile) holds about ``block_shingles`` shingles, with every text counting as
    at least 1/256 of a block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 6
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_length) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be positive"
            )


def _compute_signature_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature_length = likeness.bands * likeness.band_length
    for batch in split_batches(batches):
        for start in range(0, len(batch), _TEXTS_AT_ONCE):
            chunk = batch.slice(start, _TEXTS_AT_ONCE)
            shingles = build_shingles(chunk["text"], likeness.shingle_words)
            positional_hashes = combine_hash(
                compute_signatures(shingles, signature_length),
                np.arange(signature_length),
            )
            bands = (
                positional_hashes.reshape(-1, likeness.band_length)
                .sum(axis=1)
                .view(np.int64)
            )
            digests = (
                run_sums(hashes, lengths_to_offsets(shingles.sizes))
                for hashes in (shingles.cells, mix_hash(shingles.cells))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **{
                        name: digest.view(np.int64)
                        for name, digest in zip(("digest_high", "digest_low"), digests)
                    },
                    "bands": pa.FixedSizeListArray.from_arrays(
                        bands, likeness.bands
                    ).cast(pa.list_(pa.int64())),
                }
            )


def _verify_pairs(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(split_batches(batches), column="hub_text"):
        pair_shingles = (
            build_shingles(batch[name], likeness.shingle_words)
            for name in ("text", "hub_text")
        )
        yield batch.select(["a", "b"]).filter(
            paired_similarities(*pair_shingles) >= likeness.threshold
        )


def _explode_shingles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_hashes, sizes = build_shingles(batch["text"], likeness.shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": np.repeat(sizes, sizes),
                "cell": shingle_hashes.view(np.int64),
            }
        )


def _verify_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a minimal set of edges connecting components with similar texts in each tile. Rows must be sorted by tile."""
    tile_slices = (
        (batch["tile"][start].as_py(), batch.slice(start, count))
        for batch in batches
        for start, count in zip(*find_equal_runs(batch["tile"].to_numpy()))
    )
    for _, group in groupby(tile_slices, itemgetter(0)):
        tile = pa.concat_batches([tile_slice for _, tile_slice in group])
        is_similar = (
            similarity_matrix(build_shingles(tile["text"], likeness.shingle_words))
            >= likeness.threshold
        )
        components, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        left, right = np.nonzero(
            is_similar & (component_indices[:, None] < component_indices)
        )
        roots = components[
            find_component_roots(
                component_indices[left], component_indices[right], len(components)
            )
        ]
        yield pa.record_batch({"a": components, "b": roots}).filter(components != roots)


def _assign_components(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Set ``component`` by looking up the column named by ``node``. A node without edges is its own component."""
    other_columns = [name for name in df.columns if name != "component"]
    nodes = df.selectExpr(*other_columns, f"{node} AS node")
    labels = group_totals(nodes, ["node"]).join(components, "node", "left")
    return join_totals(nodes, labels, ["node"]).selectExpr(
        *other_columns, "coalesce(component, node) AS component"
    )


def _pair_with_bucket_hubs(signatures: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``hub`` of each of its buckets. ``crowded`` flags buckets with over two members.

    The hub is the member with the largest total bucket size across its bands, which tends to be the original document
    that the others were derived from.
    """
    bucket_rows = signatures.selectExpr("doc_id", "explode(bands) AS band")
    bucket_rows = materialize(
        with_totals(bucket_rows, ["band"], "n_members > 1", n_members="count(*)")
    )
    bucket_rows = with_derived_columns(
        bucket_rows, company="sum(n_members) OVER (PARTITION BY doc_id)"
    )
    hub_pairs = with_totals(
        bucket_rows, ["band"], hub="max(struct(company, doc_id)).doc_id"
    )
    return aggregate_by(hub_pairs, ["doc_id", "hub"], crowded="bool_or(n_members > 2)")


def _hub_links(
    spokes: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = spokes.filter("doc_id != hub")
    hubs = group_totals(pairs, ["hub"]).join(
        members.selectExpr("doc_id AS hub", "text AS hub_text"), "hub"
    )
    text_pairs = join_totals(pairs.join(members, "doc_id"), hubs, ["hub"])
    text_pairs = text_pairs.selectExpr("doc_id AS a", "hub AS b", "text", "hub_text")
    return text_pairs.mapInArrow(partial(_verify_pairs, likeness), "a bigint, b bigint")


def _group_by_prefix_filter(
    unresolved_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``family``, such that any two similar texts belong to the same family.

    Uses prefix filtering (Xiao et al., 2008). Two similar texts must have a minimum shingle overlap determined by their
    sizes, so their rarest shared shingle ranks at least that far from the most frequent one in each text. Families are
    the components connected by these prefix shingles, which excludes pairs that share only boilerplate.
    """
    shingles = unresolved_docs.mapInArrow(
        partial(_explode_shingles, likeness), "doc_id bigint, size bigint, cell bigint"
    )
    shared = with_totals(
        shingles, ["cell"], "n_texts > 1", n_texts="count(*)", least_size="min(size)"
    )
    ranked = with_derived_columns(
        shared,
        from_common="row_number() OVER (PARTITION BY doc_id ORDER BY n_texts DESC, cell)",
    )
    threshold = double(likeness.threshold)
    min_overlap = f"(size + greatest(least_size, size * {threshold})) * {threshold} / (1 + {threshold})"
    prefixes = ranked.filter(f"from_common >= {min_overlap} - 1e-6")
    prefixes = materialize(prefixes.select("doc_id", "size", "cell"))
    edges = (
        with_totals(prefixes, ["cell"], b="min(doc_id)")
        .filter("doc_id != b")
        .selectExpr("doc_id AS a", "b")
    )
    families = connected_components(edges.distinct()).selectExpr(
        "node AS doc_id", "component AS family"
    )
    return prefixes.select("doc_id", "size").distinct().join(families, "doc_id")


def _find_missed_links(
    unresolved_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges ``a, b`` that connect all components sharing a pair of similar texts."""
    families = _group_by_prefix_filter(
        unresolved_docs.select("doc_id", "text"), likeness
    )
    members = unresolved_docs.select("doc_id", "component").join(families, "doc_id")
    members = materialize(
        with_derived_columns(
            members,
            load=f"least(1, greatest(size / {likeness.block_shingles}, 1 / 256))",
        )
    )
    block_layouts = aggregate_by(
        group_totals(members, ["family", "component"], load="sum(load)"),
        ["family"],
        salts="bit_or(salts)",
        main="max(struct(load, component)).component",
        n_main="int(ceil(max(load)))",
        n_other="int(ceil(sum(load) - max(load)))",
    ).filter("n_other > 0")
    # Blocks of the largest (main) component are numbered last and are paired only with blocks of the other components.
    assignments = with_derived_columns(
        join_totals(members, materialize(block_layouts), ["family"]),
        block="IF(component = main, n_other + pmod(hash(doc_id), n_main), pmod(hash(doc_id), n_other))",
    )
    assignments = with_derived_columns(
        assignments,
        partner="explode(sequence(0, n_other - 1 + IF(component = main, 0, n_main)))",
    )
    assignments = assignments.selectExpr(
        "doc_id",
        "xxhash64(family, least(block, partner), greatest(block, partner)) AS tile",
    )
    tiles = (
        assignments.join(unresolved_docs, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(partial(_verify_tiles, likeness), "a bigint, b bigint")


def _find_components(
    corpus: DataFrame, signatures: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each document in ``signatures`` that shares a band with another."""
    spark = corpus.sparkSession
    hub_pairs = materialize(_pair_with_bucket_hubs(signatures))
    candidates = materialize_as_parquet(spark, semi_join_docs(corpus, hub_pairs))
    hub_pairs = materialize(
        _assign_components(
            hub_pairs,
            "doc_id",
            connected_components(_hub_links(hub_pairs, candidates, likeness)),
        )
    )
    mixed_buckets = with_totals(
        hub_pairs.filter("crowded"),
        ["hub"],
        "mixed",
        mixed="min(component) < max(component)",
    )
    unresolved_docs = materialize_as_parquet(
        spark,
        mixed_buckets.select("doc_id", "component")
        .distinct()
        .join(candidates, "doc_id"),
    )
    merged_components = connected_components(
        _find_missed_links(unresolved_docs, likeness)
    )
    labeled = _assign_components(
        hub_pairs.select("doc_id", "component").distinct(),
        "component",
        merged_components,
    )
    return labeled.selectExpr("doc_id AS node", "component")


def _build_clusters(corpus: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = "doc_id bigint, digest_high bigint, digest_low bigint, bands array<bigint>"
    signatures = materialize_as_parquet(
        corpus.sparkSession,
        corpus.mapInArrow(partial(_compute_signature_batches, likeness), schema),
    )
    signatures = with_totals(
        signatures, ["digest_high", "digest_low"], original="min(doc_id)"
    )
    components = _find_components(
        corpus, signatures.filter("doc_id = original"), likeness
    )
    labeled = materialize(
        _assign_components(
            signatures.select("doc_id", "original"), "original", components
        )
    )
    clusters = with_totals(
        labeled, ["component"], class_id="min(doc_id)", class_size="count(*)"
    )
    return clusters.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id = class_id AS kept"
    )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag per document.

    A cluster is a connected component of the pairs whose weighted Jaccard similarity meets the threshold. Its
    ``class_id`` is its smallest document ID, and that document is kept. Every edge is verified by exact similarity, and
    bucket sizes are not capped.

    Texts that are null, empty or contain no words form a single cluster. A text shorter than a shingle matches only
    texts with the same words. Rows with a null ID are dropped, and the rest are deduplicated by ID. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    return _build_clusters(deduplicate_by_doc_id(select_texts(docs)), likeness)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with its columns unchanged."""
    corpus = deduplicate_by_doc_id(docs)
    return anti_join_docs(
        corpus, _build_clusters(select_texts(corpus), likeness).filter("NOT kept")
    )

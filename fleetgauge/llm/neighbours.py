"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

The top levels of the trees are shared as a *router* that partitions the space into regions. Each region's rows are
hash-partitioned by id into one or more shards, so duplicate vectors cannot cause skew, and each shard has its own
forest. A query traverses the router best-first, as it does a forest, and probes only the shards of the regions it
reaches. The search budget is calibrated, so clustered data needs few regions and unstructured data needs nearly all.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array
from fleetgauge.llm.forest import QUERY_BATCH_SIZE, Forest, get_max_norm_vector
from fleetgauge.llm.frames import (
    CountedFrame,
    deduplicate_by_key,
    get_shuffle_partitions,
    deterministic_uniform,
)
from fleetgauge.llm.vectors import is_finite_nonzero, to_vector_matrix
from fleetgauge.operators.joins import join_lookup
from fleetgauge.operators.ranking import top_n_per_group
from fleetgauge.sources.scratch import materialize

# Sentinel region id of the router's row in the index, and bounds on the sample rows per region used to fit the router.
ROUTER = -1
FEWEST_PER_REGION, MOST_PER_REGION = 32, 256

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_INDEX_SCHEMA = "length int, region int, shard int, rows long, forest binary"
_REGION_KEY = ["length", "region"]
_SHARD_KEY = [*_REGION_KEY, "shard"]


def build_index(
    embeddings: DataFrame,
    neighbours: int = 20,
    recall: float = 0.97,
    num_trees: int = 32,
    leaf_size: int = 32,
    shard_size: int = 16_384,
    sample_size: int = 65_536,
) -> DataFrame:
    """Index embeddings (``vec_id``, ``embedding``), returning one ``forest`` per ``length``, ``region`` and ``shard``.

    Each forest calibrates its search budget to reach ``recall`` at k = ``neighbours``, measured against brute force on
    a bounded sample of its own vectors. The router is calibrated the same way, to a third of the miss rate, on at most
    about ``sample_size`` vectors. It covers the most common vector dimension; every other dimension gets a single
    region. A task holds one shard of at most about ``shard_size`` rows, and the result can be written to storage.

    Vectors that are null, empty or zero, or have a null or non-finite component, are dropped, as are rows with a null
    id. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    vectors_df = _select_valid_vectors(embeddings)
    region, router_df = _fit_router(
        vectors_df, neighbours, 1 - (1 - recall) / 3, shard_size, sample_size
    )
    routed = CountedFrame.of(vectors_df.withColumn("region", region))
    sharded_df = _assign_partitions(
        routed.rows, _count_region_partitions(routed.rows, shard_size), "shard"
    )

    def build_forest(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        forest = Forest.grow(
            table["id"].to_numpy(),
            to_vector_matrix(table["vector"]),
            num_trees,
            leaf_size,
            key[2].as_py(),
        )
        forest.calibrate(neighbours, recall)
        return pa.table(
            [*([part] for part in key), [len(table)], [forest.to_bytes()]],
            [*_SHARD_KEY, "rows", "forest"],
        )

    num_partitions = max(
        math.ceil(routed.count / shard_size), get_shuffle_partitions(vectors_df)
    )
    forests_df = (
        sharded_df.repartition(num_partitions, *_SHARD_KEY)
        .groupBy(_SHARD_KEY)
        .applyInArrow(build_forest, _INDEX_SCHEMA)
    )
    return materialize(forests_df.union(router_df))


def search(
    index: DataFrame, queries: DataFrame, neighbours: int = 20, block_size: int = 8192
) -> DataFrame:
    """Find the approximate nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, ``rank`` (one-based, ties broken by smaller id), ``vec_id`` and ``score``, the inner product
    of the input vectors in double precision. A query gets fewer than ``neighbours`` rows only if the index has no more
    vectors of its dimension. Invalid and duplicate queries are handled as in ``build_index``. The result is empty if
    there are no queries or no indexed rows.
    """
    forests = index.where(F.col("region") != ROUTER)
    routed_df = materialize(
        _select_valid_vectors(queries).withColumn(
            "region", F.explode(_route_query(index, neighbours))
        )
    )
    block_counts = _count_region_partitions(routed_df, block_size)
    shards = CountedFrame.of(
        forests.groupBy(_REGION_KEY).agg(F.collect_list("shard").alias("shards"))
    )
    query_blocks = join_lookup(
        _assign_partitions(routed_df, block_counts, "block"),
        shards.rows,
        shards.count,
        _REGION_KEY,
    )
    probed_forests_df = join_lookup(
        forests, block_counts.rows, block_counts.count, _REGION_KEY
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(query_block) and len(shard)):
            return _HITS_SCHEMA.empty_table()
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        ids, scores = zip(
            *forest.search(
                query_block["id"].to_numpy(),
                to_vector_matrix(query_block["vector"]),
                neighbours,
            )
        )
        list_arrays = [
            to_list_array(np.concatenate(values), [len(hits) for hits in ids])
            for values in (ids, scores)
        ]
        return pa.table([query_block["id"], *list_arrays], schema=_HITS_SCHEMA)

    cogroup_key = [*_SHARD_KEY, "block"]
    query_blocks, forests = (
        df.repartition(get_shuffle_partitions(queries), *cogroup_key).groupBy(
            cogroup_key
        )
        for df in (
            query_blocks.selectExpr("* EXCEPT (shards)", "explode(shards) AS shard"),
            probed_forests_df.selectExpr(
                "*", "explode(sequence(0, parts - 1)) AS block"
            ),
        )
    )
    hits_df = query_blocks.cogroup(forests).applyInArrow(
        search_shard, "query_id long, ids array<long>, scores array<double>"
    )
    candidates_df = hits_df.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score")
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], neighbours, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector"),
        "id",
        "vector",
    )
    return deduplicated_df.where(is_finite_nonzero("vector")).withColumn(
        "length", F.size("vector")
    )


def _count_region_partitions(df: DataFrame, partition_size: int) -> CountedFrame:
    """Return the number of partitions (``parts``) each region needs at ``partition_size`` rows per partition."""
    return CountedFrame.of(
        df.groupBy(_REGION_KEY).agg(
            F.ceil(F.count("*") / partition_size).cast("int").alias("parts")
        ),
        0,
    )


def _assign_partitions(
    df: DataFrame, partition_counts: CountedFrame, name: str
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("id"), "parts").cast("int").alias(name)
    return join_lookup(
        df, partition_counts.rows, partition_counts.count, _REGION_KEY
    ).select(*df.columns, partition_id)


def _fit_router(
    vectors_df: DataFrame,
    neighbours: int,
    recall: float,
    shard_size: int,
    sample_size: int,
) -> tuple[Column, DataFrame]:
    """Fit the router and return the region expression for ``vector`` and the router's index row.

    No router is needed if the rows fit in one shard.
    """
    spark = vectors_df.sparkSession
    dimension, num_rows = vectors_df.groupBy("length").count().orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    if num_rows <= max(shard_size, 2 * FEWEST_PER_REGION):
        return F.lit(0), spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
    regions = math.ceil(num_rows / shard_size)
    fraction = min(regions * MOST_PER_REGION, sample_size) / num_rows
    sample = (
        vectors_df.where(
            (F.col("length") == dimension)
            & (deterministic_uniform("id", "length") < fraction)
        )
        .toArrow()
        .sort_by("id")
    )
    matrix = to_vector_matrix(sample["vector"])
    leaf_size = max(math.ceil(len(sample) / regions), 2 * FEWEST_PER_REGION)
    tree = Forest.grow(sample["id"].to_numpy(), matrix, 1, leaf_size, seed=0)
    tree.calibrate(neighbours, recall)
    router = tree.as_router()
    max_norm_vector = get_max_norm_vector(matrix)
    router_row = pa.table(
        {
            "length": [dimension],
            "region": [ROUTER],
            "shard": [0],
            "rows": [0],
            "forest": [router.to_bytes()],
        }
    )
    regions = _route_by_dimension(
        dimension,
        lambda matrix: router.leaves_of(matrix, max_norm_vector)[:, None] == router.ids,
    )
    return regions[0], spark.createDataFrame(router_row, _INDEX_SCHEMA)


def _route_query(index: DataFrame, neighbours: int) -> Column:
    """Return the regions to probe for a query ``vector``. Together they hold more than ``neighbours`` rows."""
    if not (router_row := index.where(F.col("region") == ROUTER).first()):
        return F.array(F.lit(0))
    router = Forest.from_bytes(router_row.forest)
    # Duplicate vectors all fall on one side of a split, which can leave regions on the other side undersized or empty.
    region_sizes_df = (
        index.where(F.col("length") == router_row.length)
        .groupBy("region")
        .agg(F.sum("rows").alias("rows"))
    )
    min_regions = (
        len(router.ids) - region_sizes_df.where(F.col("rows") > neighbours).count() + 1
    )
    return _route_by_dimension(
        router_row.length, lambda matrix: router.candidates(matrix, min_regions)
    )


def _route_by_dimension(
    dimension: int, select_regions: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Route each ``vector`` using the mask from ``select_regions``, or to region 0 if its dimension does not match."""

    @F.arrow_udf("array<int>")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        matches_dimension = pc.list_value_length(vectors).to_numpy() == dimension
        routable = vectors.filter(matches_dimension)
        region_lists = [to_list_array(np.zeros(1, np.int32), [1])]
        for start in range(0, len(routable), QUERY_BATCH_SIZE):
            region_mask = select_regions(
                to_vector_matrix(routable[start : start + QUERY_BATCH_SIZE])
            )
            region_lists.append(
                to_list_array(
                    np.nonzero(region_mask)[1].astype(np.int32), region_mask.sum(axis=1)
                )
            )
        return pa.concat_arrays(region_lists).take(
            np.cumsum(matches_dimension) * matches_dimension
        )

    return route_vectors("vector")

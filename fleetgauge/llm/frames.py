"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import is_run_start
from fleetgauge.llm.words import iter_chunks
from fleetgauge.operators.joins import join_lookup, join_large
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.sources.scratch import materialize

Model = TypeVar("Model")

# Minimum number of narrow rows that justifies a separate task and output file.
ROWS_PER_TASK = 100_000
NARROW_ROW_BYTES = 32

# Both the JVM and the Python worker hold several off-heap copies of an Arrow batch. With long texts, Spark's
# default batch size would exhaust the memory overhead of a small executor.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame materialized in shared scratch space, with a row count upper bound used to plan later steps."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, made_from: int | None = None) -> Self:
        """Materialize and count rows. If the input size ``made_from`` (narrow rows) is small, use one task per core."""
        materialized_df = materialize(
            rows if made_from is None else partition_by_input_size(rows, made_from)
        )
        return cls(materialized_df, materialized_df.count())

    def weighed(self, text_bytes_expr: str) -> Self:
        """Return a copy whose bound also accounts for text size, given a SQL expression for text bytes per row."""
        (total_bytes,) = self.rows.selectExpr(
            f"zeroifnull(sum({text_bytes_expr}))"
        ).first()
        return type(self)(self.rows, max(self.count, total_bytes // NARROW_ROW_BYTES))

    def select(self, *expressions: str) -> Self:
        """Select SQL expressions, preserving the row count bound."""
        return type(self)(self.rows.selectExpr(*expressions), self.count)

    def joined_to(
        self, left_df: DataFrame, key: str, how: str = "inner", width: int = 1
    ) -> DataFrame:
        """Join ``left_df`` to these rows, broadcasting them if they fit. Each counts as ``width`` narrow rows."""
        return join_lookup(left_df, self.rows, self.count * width, [key], how)


def partition_by_input_size(rows: DataFrame, made_from: int) -> DataFrame:
    """Coalesce to a partition count sized for ``made_from`` narrow input rows, targeting at least one per core."""
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            made_from // ROWS_PER_TASK,
        )
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1), so retried tasks produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a broadcast DataFrame via Arrow, so reads need no Python worker. The caller must bound the row count."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return F.broadcast(spark.createDataFrame(table, spark_schema))


def deduplicate_by_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` value for each key.

    Duplicates are resolved once and materialized, however often the result is read. Rows with unique keys are not
    shuffled, unless there are too many duplicate keys to broadcast.
    """
    rows = rows.where(F.col(key).isNotNull())
    keyed_df = rows.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    duplicate_keys_df = keyed_df.groupBy("key").count().where("count > 1").select("key")
    if duplicate_keys_df.isEmpty():
        return rows
    duplicate_keys = CountedFrame.of(duplicate_keys_df)
    duplicates_df, unique_df = (
        duplicate_keys.joined_to(keyed_df, "key", how) for how in ("semi", "anti")
    )
    deduped_df = materialize(
        first_per_group(
            duplicates_df, ["key"], F.col("row")[order_col].desc(), F.to_json("row")
        ).select("row")
    )
    return unique_df.select("row").union(deduped_df).select("row.*")


def unpack_row_struct(
    rows: DataFrame, columns: Sequence[str], **new_columns: Column
) -> DataFrame:
    """Select ``columns`` from the ``row`` struct and append ``new_columns``, replacing any with the same name."""
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in columns
        if name.lower() not in new_columns
    ]
    return rows.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session unless one is already configured. Return ``rows`` unchanged."""
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def broadcast_model(rows: DataFrame, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays once per executor and return a function that tasks call to load it."""
    model_cls, broadcast_fields = type(model), rows.sparkSession.sparkContext.broadcast(
        vars(model)
    )
    return lambda: model_cls(**broadcast_fields.value)


def prevent_udf_pushdown(udf_result: Column) -> Column:
    """Wrap a UDF result in a generator, for use in ``select``, so Catalyst cannot copy the UDF into filters.

    A copy would be evaluated again, in a second Python worker per task. Filters on other columns are still pushed down.
    """
    return F.explode(F.array(udf_result))


def with_text_udf_columns(
    rows: DataFrame, compute: Callable[[pa.Array], Sequence], **types: str
) -> DataFrame:
    """Add the columns named in ``types``, which ``compute`` returns in that order for a chunk of ``text``."""
    names = list(types)

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in types.items()))
    def compute_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute(texts[chunk]), names)
                for chunk in iter_chunks(texts)
            ]
        )

    udf_result = prevent_udf_pushdown(compute_columns(F.col("text").cast("string")))
    results_df = limit_arrow_batch_size(rows).select(
        F.struct("*").alias("row"), udf_result.alias("results")
    )
    return unpack_row_struct(
        results_df, rows.columns, **{name: F.col("results")[name] for name in names}
    )


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_group_start = np.logical_or.reduce(
        [is_run_start(table[key].to_numpy()) for key in keys]
    )
    return np.append(np.flatnonzero(is_group_start), len(table))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to sorted Arrow tables that each hold many complete groups. The caller must bound group size.

    Unlike ``applyInArrow`` this has no per-group overhead, which matters when most groups have two rows.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = group_offsets(table, keys)[-2]
            if last_group_start:
                yield from func(table[:last_group_start])
            pending_batches = table[last_group_start:].to_batches()
        if pending_batches:
            yield from func(pa.Table.from_batches(pending_batches))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, group_key: str, amount: Column, *tie_breakers: Column | str
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the group's preceding rows, ordered by the 64-bit hash ``lot``.

    The leading bits of the hash split each group into even slices that are summed separately, so no task processes a
    whole group. The result does not depend on the number of slices.
    """
    slice_bits = get_shuffle_partitions(rows).bit_length() + 2
    sliced_df = rows.withColumns(
        {"slice": F.shiftright("lot", 64 - slice_bits), "amount": amount}
    )
    slice_keys = [group_key, "slice"]
    slice_totals = sliced_df.groupBy(slice_keys).agg(F.sum("amount").alias("amount"))
    slice_offset = F.sum("amount").over(
        Window.partitionBy(group_key).orderBy("slice")
    ) - F.col("amount")
    slice_window = (
        Window.partitionBy(slice_keys)
        .orderBy("lot", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.col("earlier_slices") + F.sum("amount").over(slice_window) - F.col("amount")
    )
    offsets_df = slice_totals.select(*slice_keys, slice_offset.alias("earlier_slices"))
    return join_large(sliced_df, offsets_df, slice_keys).select(
        *rows.columns, prefix_sum.alias("before")
    )

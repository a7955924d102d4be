"""Nest child rows under their parent key, and rebuild only the keys a batch changed.

The order job keeps one array of order elements per customer. After each batch
it rebuilds the whole array of every customer the batch touched, from the full
history, and leaves every other document alone.

Skew: a single customer may own a large share of all orders. Arrays cannot be
split across output rows, so the final array of a hot key is built in one task,
but :func:`nest` can sort the hot keys' elements in parallel first: elements of
keys listed as hot are spread over salt buckets, each bucket is sorted on its
own, and the final step only merges presorted runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.operators.decode import ORDER_ELEMENT
from docstream.session import scratch_root


def pack(df: DataFrame, fields: Sequence[str] = ORDER_ELEMENT, into: str = "order") -> Column:
    """The struct of ``fields``; never NULL itself, though its fields may be."""
    return F.struct(*[F.col(f) for f in fields]).alias(into)


def changed_keys(batch: DataFrame, key: str = "customer_id", *, distinct: bool = True) -> DataFrame:
    """Non-null keys a batch touches (one row per batch record when ``distinct`` is false)."""
    keys = batch.select(key).where(F.col(key).isNotNull())
    return keys.distinct() if distinct else keys


def history_repeats(batch: DataFrame, key: str = "customer_id") -> DataFrame:
    """How often a plain equi-join with a batch repeats the history of each non-null key, as column ``repeats``.

    That is once per batch record with the key; when the batch carries ``batch_no``
    (several arrival batches in one run), once per record in the key's last arrival
    batch, which is what processing the arrival batches one by one leaves behind.
    """
    keyed = batch.where(F.col(key).isNotNull())
    if "batch_no" not in batch.columns:
        return keyed.groupBy(key).agg(F.count("*").alias("repeats"))
    per_batch = keyed.groupBy(key, "batch_no").agg(F.count("*").alias("_n"))
    return per_batch.groupBy(key).agg(F.max_by("_n", "batch_no").alias("repeats"))


def affected_rows(history: DataFrame, batch: DataFrame, key: str = "customer_id", how: str = "semi") -> DataFrame:
    """History rows whose key the batch changed.

    ``how="semi"`` returns each history row once. ``how="inner"`` repeats each
    history row as a plain equi-join does, see :func:`history_repeats`.
    """
    if how == "semi":
        return history.join(changed_keys(batch, key), key, "left_semi")
    if how == "inner":
        # Joining against per-key record counts and exploding keeps the repeat
        # factor explicit and avoids shuffling one row per batch record.
        joined = history.join(history_repeats(batch, key).withColumnRenamed("repeats", "_m"), key, "inner")
        return joined.select(
            *[F.col(c) for c in history.columns],
            F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))).alias("_rep"),
        ).drop("_rep")
    raise ValueError(f"how must be 'semi' or 'inner', not {how!r}")


def extend_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Bag union of history and batch, matching columns by name.

    Columns only one side has are NULL on the other. With no history (a first
    batch with no archive) the history is the batch itself.
    """
    if history is None:
        return batch
    return history.unionByName(batch, allowMissingColumns=True)


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys with at least ``min_rows`` rows.

    At most ``rows / min_rows`` keys qualify, which bounds the result and makes it
    safe to broadcast.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= min_rows)
        .select(key)
    )


def nest(
    df: DataFrame,
    key: str = "customer_id",
    fields: Sequence[str] = ORDER_ELEMENT,
    into: str = "orders",
    *,
    to: str = "_id",
    count_as: str | None = "n_orders",
    sort: bool = True,
    hot: DataFrame | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """One row per non-null key with all its children in an array.

    Elements are ``struct(fields)``; duplicates are kept and nothing is merged on
    any id. With ``sort`` the array is ascending by the element fields, nulls
    first. ``count_as`` adds the element count.

    ``hot`` lists keys expected to hold very many rows (one column named like
    ``key``, bounded in size, e.g. from :func:`hot_keys` over a cheap input). Their
    elements are spread over ``salt_buckets`` groups that are sorted in parallel;
    a second aggregation then merges each key's presorted runs, where other keys
    have a single run, so the input is read once either way. When the hot list
    is empty (checked with one small job) the plan is a single aggregation.
    """
    rows = df.where(F.col(key).isNotNull()).select(key, *fields)
    elem = F.struct(*[F.col(f) for f in fields])

    def finish(arr: Column) -> Column:
        return F.sort_array(arr) if sort else arr

    if hot is not None and hot.isEmpty():
        hot = None
    if hot is None:
        nested = rows.groupBy(key).agg(finish(F.collect_list(elem)).alias(into))
    else:
        flagged = rows.join(F.broadcast(hot.select(key).withColumn("_hot", F.lit(True))), key, "left")
        salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(f) for f in fields]), F.lit(salt_buckets))).otherwise(0)
        runs = flagged.groupBy(key, salt.alias("_salt")).agg(finish(F.collect_list(elem)).alias("_run"))
        nested = runs.groupBy(key).agg(finish(F.flatten(F.collect_list("_run"))).alias(into))

    cols = [F.col(key).alias(to)]
    if count_as:
        cols.append(F.size(into).cast("bigint").alias(count_as))
    cols.append(F.col(into))
    return nested.select(*cols)


def nest_changed(
    history: DataFrame | None,
    batch: DataFrame,
    key: str = "customer_id",
    fields: Sequence[str] = ORDER_ELEMENT,
    into: str = "orders",
    how: str = "semi",
    **nest_kw,
) -> DataFrame:
    """The patch one batch emits: rebuilt arrays for the keys it changed, nothing else.

    ``history`` is everything before the batch; the batch is added to it first.
    """
    full = extend_history(history, batch)
    return nest(affected_rows(full, batch, key, how), key, fields, into, **nest_kw)


def number_children(
    df: DataFrame,
    key: str = "customer_id",
    fields: Sequence[str] = ORDER_ELEMENT,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Each non-null key's rows with ``position`` 0, 1, ... in ascending element order, nulls first.

    The positions are those of the elements in the nested array, without building
    the array or gathering a key's rows into one task: rows are range-partitioned
    on the key and the element fields, so a hot key spans many partitions; each
    row is numbered within its partition, and the counts of a key in earlier
    partitions (one row per key and partition) give the offset.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(key), *[F.col(f).asc_nulls_first() for f in fields]]
    rows = (
        df.where(F.col(key).isNotNull())
        .select(key, *fields)
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    # Range bounds come from sampling, so the partition ids must be computed once:
    # the numbered rows are checkpointed and both branches below read that copy.
    scratch_root(spark)
    local = rows.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part", key).orderBy(*[F.col(f).asc_nulls_first() for f in fields])) - 1,
    ).checkpoint()
    counts = local.groupBy("_part", key).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, ["_part", key])
    return numbered.select(key, (F.col("_offset") + F.col("_local")).cast("bigint").alias("position"), *fields)


def nest_in_buckets(
    df: DataFrame,
    key: str = "customer_id",
    fields: Sequence[str] = ORDER_ELEMENT,
    into: str = "orders",
    *,
    size: int,
    to: str = "_id",
    count_as: str = "n_orders",
) -> DataFrame:
    """The array of :func:`nest` cut into rows of ``size`` elements, numbered by ``bucket`` from 0.

    Only a key's last bucket may hold fewer. No task ever holds more of a key than a
    range of its sorted rows, so arrays of any length can be stored.
    """
    numbered = number_children(df, key, fields)
    bucket = F.floor(F.col("position") / size).cast("bigint").alias("bucket")
    elements = F.sort_array(F.collect_list(F.struct(*fields))).alias(into)
    buckets = numbered.groupBy(F.col(key).alias(to), bucket).agg(elements)
    return buckets.select(to, "bucket", F.size(into).cast("bigint").alias(count_as), into)


def nest_in_parts(
    df: DataFrame,
    key: str = "customer_id",
    fields: Sequence[str] = ORDER_ELEMENT,
    into: str = "orders",
    *,
    size: int,
    to: str = "_id",
    count_as: str = "n_orders",
) -> DataFrame:
    """Like :func:`nest_in_buckets`, for a large ``size`` that few keys exceed: only their rows are numbered."""
    scratch_root(df.sparkSession)
    long = hot_keys(df, key, size + 1).checkpoint()
    if long.isEmpty():
        return nest(df, key, fields, into, to=to, count_as=count_as).withColumn("bucket", F.lit(0).cast("bigint"))
    short = nest(df.join(F.broadcast(long), key, "left_anti"), key, fields, into, to=to, count_as=count_as)
    cut = nest_in_buckets(df.join(F.broadcast(long), key, "left_semi"), key, fields, into, size=size, to=to, count_as=count_as)
    return short.withColumn("bucket", F.lit(0).cast("bigint")).unionByName(cut)


def write_out_repeats(parts: DataFrame, into: str = "orders", *, size: int, repeats: str = "repeats", count_as: str = "n_orders") -> DataFrame:
    """Parts of :func:`nest_in_parts` with every element standing there as often as column ``repeats`` says.

    The longer arrays are cut into rows of ``size`` elements again, and ``repeats`` becomes 1.
    The elements of each row are dealt out before they are repeated: a key's rows are
    written by many tasks, which hold one of them at a time, however often elements are repeated.
    """
    times = F.col(repeats)
    total = F.col(count_as) * times
    pieces = parts.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((total - 1) / size))))
    pieces = pieces.withColumn("_first", F.col("_piece") * size).withColumn("_end", F.least(F.col("_first") + size, total))
    line, last = F.floor(F.col("_first") / times), F.floor((F.col("_end") - 1) / times)
    own = F.slice(into, (line + 1).cast("int"), (last - line + 1).cast("int"))
    dealt = pieces.withColumns({into: own, "bucket": F.col("bucket") * times + F.col("_piece"), "_line": line})
    dealt = dealt.repartition(*[c for c in parts.columns if c not in (into, count_as, repeats)])

    def repeat(element: Column, i: Column) -> Column:
        begin = (F.col("_line") + i) * times
        return F.array_repeat(element, (F.least(begin + times, F.col("_end")) - F.greatest(begin, F.col("_first"))).cast("int"))

    written = dealt.withColumn(into, F.flatten(F.transform(into, repeat))).withColumn(count_as, F.size(into).cast("bigint"))
    return written.withColumn(repeats, F.lit(1).cast("bigint")).select(*parts.columns)

"""Order-dependent operators that stay balanced when one session is huge.

Comparing a row with its predecessor, carrying the last known value forward,
or attaching the latest earlier event (as-of join) all need rows in session
order. A window partitioned by session alone would send a whole session to
one task, and a single session can hold a large share of a table. Instead the
order key is cut into fixed-width chunks (frames or seconds of session time,
so a chunk holds a bounded number of packets however large the table grows):

1. the window runs per (session, chunk), in parallel;
2. each chunk's last row (or last known value) is reduced with a partial
   aggregate to one small row per chunk;
3. a window over those chunk summaries, one row per chunk, hands every chunk
   the value carried in from the chunks before it;
4. the carry is joined back on (session, chunk), the key the rows are already
   partitioned by, so the large side is not shuffled again.

Steps 2 and 3 read only the key, order and value columns, and nothing is
stored in between. Jobs that need totals and not the rows themselves use
:func:`totals_with_steps`, which reads its input once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk widths: packets arrive at a bounded rate, so these bound a chunk's rows.
FRAME_CHUNK = 1 << 15
SECONDS_CHUNK = 600.0


def frame_chunk(col: str = "frameIdentifier", width: int = FRAME_CHUNK) -> Column:
    """Chunk of a frame counter."""
    return F.floor(F.col(col) / F.lit(width))


def time_chunk(col: str = "sessionTime", width: float = SECONDS_CHUNK) -> Column:
    """Chunk of a session-time column (seconds)."""
    return F.floor(F.col(col) / F.lit(width))


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def with_previous(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    chunk: Column,
    out: str = "prev",
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row in ``order`` within ``part``.

    NULL for each partition's first row. ``order`` should be a total order
    (ascending, NULLs first) and ``chunk`` must not decrease along it.
    """
    base = df.withColumn("__chunk", chunk)
    row = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*part, "__chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = base.withColumn("__lag", F.lag(row).over(w))
    last = base.groupBy(*part, "__chunk").agg(
        F.max(F.struct(*[F.col(c) for c in order], row.alias("__v"))).alias("__last")
    )
    ws = Window.partitionBy(*part).orderBy("__chunk")
    carry = last.select(*part, "__chunk", F.lag(F.col("__last.__v")).over(ws).alias("__carry"))
    joined = lagged.join(carry, [*part, "__chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__lag"), F.col("__carry"))).drop("__lag", "__carry", "__chunk")


def forward_fill(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row in ``order`` within ``part``.

    ``value`` may be a struct, so a carried record keeps its own NULL fields.
    """
    order_cols = _cols(order)
    base = df.withColumn("__chunk", chunk).withColumn("__val", value)
    w = (
        Window.partitionBy(*part, "__chunk")
        .orderBy(*[c.asc_nulls_first() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = base.withColumn("__in", F.last("__val", ignorenulls=True).over(w))
    order_struct = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], F.col("__val").alias("__v"))
    last = base.groupBy(*part, "__chunk").agg(
        F.max(F.when(F.col("__val").isNotNull(), order_struct)).alias("__last")
    )
    ws = Window.partitionBy(*part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*part, "__chunk", F.last(F.col("__last.__v"), ignorenulls=True).over(ws).alias("__carry"))
    joined = filled.join(carry, [*part, "__chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__in"), F.col("__carry"))).drop("__in", "__carry", "__chunk", "__val")


def asof_join(
    left: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    on: str,
    value: Column,
    out: str,
    chunk_width: int = FRAME_CHUNK,
) -> DataFrame:
    """Attach to every left row the ``value`` of the latest event with ``on`` at or before its own.

    ``events`` must hold at most one row per (by, on); reduce ties first.
    Events and rows are merged into one ordered stream per (by, chunk), events
    before rows on equal ``on``, and the event value is carried forward. No
    pairs are formed, so the cost is linear in both inputs.
    """
    ev = events.select(*by, F.col(on), value.alias("__ev"), F.lit(0).alias("__kind"))
    rows = left.withColumn("__ev", F.lit(None).cast(ev.schema["__ev"].dataType)).withColumn("__kind", F.lit(1))
    merged = rows.unionByName(ev, allowMissingColumns=True)
    filled = forward_fill(
        merged,
        by,
        [on, "__kind"],
        F.col("__ev"),
        F.floor(F.col(on) / F.lit(chunk_width)),
        out,
    )
    return filled.where(F.col("__kind") == 1).drop("__ev", "__kind")


def number_within(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    out: str = "n",
) -> DataFrame:
    """Add ``out``: the 1-based place of each row in ``order`` within ``part``, without a per-part window.

    Rows are numbered within (part, chunk), and each chunk is offset by the
    number of rows in the chunks before it, taken from one small row per chunk.
    ``order`` must be a total order and ``chunk`` must not decrease along it.
    """
    base = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*part, "__chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = base.withColumn("__local", F.row_number().over(w))
    sizes = base.groupBy(*part, "__chunk").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "__chunk", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    joined = local.join(offsets, [*part, "__chunk"])
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__chunk", "__local", "__offset"
    )


def totals_with_steps(
    df: DataFrame,
    part: Sequence[str],
    order: str,
    value: Column,
    step: Callable[[Column, Column], Column],
    chunk: Column,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per ``part``: the sum of ``step(previous, current)`` as ``steps``, with other sums and maxima.

    Steps lead from each non-NULL ``value`` to the next one in ``order``. They
    are summed within chunks; the steps between chunks come from each chunk's
    first and last value. The input is read once.
    """
    maxima = maxima or {}
    named = [c.alias(name) for name, c in {**sums, **maxima}.items()]
    rows = df.select(*part, F.col(order).alias("__at"), chunk.alias("__chunk"), value.alias("__value"), *named)
    earlier = Window.partitionBy(*part, "__chunk").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    stepped = rows.withColumn("__step", step(F.last("__value", ignorenulls=True).over(earlier), F.col("__value")))
    known_at = F.when(F.col("__value").isNotNull(), F.col("__at"))
    totals = [F.sum(name).alias(name) for name in sums] + [F.max(name).alias(name) for name in maxima]
    chunks = stepped.groupBy(*part, "__chunk").agg(
        F.sum("__step").alias("__within"),
        F.min_by("__value", known_at).alias("__first"),
        F.max_by("__value", known_at).alias("__last"),
        *totals,
    )
    before = Window.partitionBy(*part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    border = step(F.last("__last", ignorenulls=True).over(before), F.col("__first"))
    steps = F.coalesce(F.sum("__within"), F.lit(0)) + F.coalesce(F.sum("__border"), F.lit(0))
    return chunks.withColumn("__border", border).groupBy(*part).agg(steps.alias("steps"), *totals)

"""Day-level operations on date ranges that avoid exploding to one row per day.

A *span* is a row that is valid from `first_date` through `last_date`, inclusive. To compare or
combine spans, the calendar is divided into fixed eight-week blocks, and the days that a span
covers in one block are encoded as the bits of a bigint: a *day bitmap*, with the columns `block`
(the epoch day on which the block starts) and `days`. Union is then `bit_or` and difference is `& ~`,
both of which Spark evaluates natively, and the data stays about as small as the spans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.operators.sizing import (
    repartition_by_keys,
    fits_broadcast,
    rebalance_by_group,
    repartition_by_weight,
    union_preserving_partitions,
)
from termwise.operators.skew import NO_HOT_KEYS
from termwise.sources.scratch import materialize

# Short enough that no shift or carry reaches the sign bit.
BLOCK_DAYS = 56

# Masks a day bitmap to the first day of the whole span; zero in the span's later blocks.
FIRST_DAY_MASK = "IF(unix_date(first_date) >= block, days & -days, 0)"

_LOWEST_BIT_INDEX = "bit_count((days & -days) - 1)"

# Number of consecutive days of a key that one task writes. A larger value would produce smaller files.
_WRITE_GROUP_DAYS = BLOCK_DAYS // 2
# Stored spans grow tenfold in memory, so a full input split would spill during its shuffle. Spark's per-file open
# cost limits a task to 32 files by default, so this bounds the rows per task regardless of compression ratio.
_SPANS_PER_FILE = 50_000
# Small enough to broadcast, however many blocks contain duplicates.
_DUPLICATE_CHECK_BUCKETS = 1 << 20


def to_single_day_spans(daily_df: DataFrame) -> DataFrame:
    """Convert rows with a `date` to single-day spans."""
    return daily_df.selectExpr(
        "* EXCEPT (date)", "date AS first_date", "date AS last_date"
    )


def collapse_days(daily_data: DataFrame | Sequence[DataFrame], key: str) -> DataFrame:
    """Collapse rows with a `date` into spans of consecutive days on which all other columns are equal.

    Duplicate rows count once. Rows with a null key cannot be assumed to belong together, so each
    becomes its own span. The result is partitioned by key.

    Passing the DataFrames from `Table.read_parts` takes one shuffle instead of two.
    """
    parts = [daily_data] if isinstance(daily_data, DataFrame) else daily_data
    bitmap_counts = repartition_by_keys(
        union_preserving_partitions([_count_day_bitmaps(part, key) for part in parts]),
        key,
    )
    grouped = bitmap_counts.groupBy(*bitmap_counts.drop("days", "_rows").columns)
    return from_day_bitmaps(
        _expand_bitmap_counts(
            grouped.agg(*exprs("bit_or(days) AS days", "sum(_rows) AS _rows"))
        )
    )


def collapse_days_unpartitioned(daily_df: DataFrame, key: str) -> DataFrame:
    """Return the same spans as `collapse_days`, without the shuffle that partitions them by key."""
    return from_day_bitmaps(_group_into_day_bitmaps(daily_df, key))


def explode_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `date`."""
    with_offsets = spans.selectExpr(
        "*", "explode(sequence(0, datediff(last_date, first_date))) AS _offset"
    )
    return with_offsets.selectExpr(
        "* EXCEPT (_offset)", "date_add(first_date, _offset) AS date"
    )


def repartition_by_week(
    spans: DataFrame, key: str, *secondary_sort_columns: str
) -> DataFrame:
    """Split spans on week boundaries, repartition the segments by week and sort them by key.

    Exploding the result gives daily rows ready for a write partitioned by date and clustered by `key`
    and `secondary_sort_columns`. The shuffle moves one row per segment instead of one per day, and each
    day's rows reach the writer in sorted order.

    Shuffle size does not indicate how many daily rows the writer must hold. Unless the input is small, the
    spans are therefore materialized and their days counted, and each task gets four weeks of as many keys as
    fit in memory. A task never gets more than twelve weeks, so it can keep a file open for each of its dates.
    """
    if fits_broadcast(spans):
        repartitioned = rebalance_by_group(_split_by_week(spans), "_week DIV 7")
    else:
        materialized = materialize(
            spans, "spans", compression="zstd", maxRecordsPerFile=str(_SPANS_PER_FILE)
        )
        segments = _split_by_week(materialized, _WRITE_GROUP_DAYS)
        repartitioned = repartition_by_weight(
            segments, "_week", key, "datediff(last_date, first_date) + 1"
        )
    return repartitioned.sortWithinPartitions(
        "_week", key, *secondary_sort_columns
    ).drop("_week")


def to_day_bitmaps(spans: DataFrame) -> DataFrame:
    """Return one row per `block` that a span overlaps, with a bitmap of the `days` it covers in that block."""
    return spans.selectExpr(
        "*", f"{_block_starts_sql(BLOCK_DAYS)} AS block"
    ).selectExpr(
        "*",
        f"""shiftleft(1L, least(unix_date(last_date) - block + 1, {BLOCK_DAYS}))
            - shiftleft(1L, greatest(unix_date(first_date) - block, 0)) AS days""",
    )


def from_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Return one span per run of consecutive days in each day bitmap."""
    # Nearly all bitmaps hold a single run; only the others need to be scanned for further run starts.
    max_offset_sql = (
        f"IF(bit_count(_starts) = 1, {_LOWEST_BIT_INDEX}, {BLOCK_DAYS - 1})"
    )
    return (
        bitmaps.drop("first_date", "last_date")
        .where("days != 0")
        .selectExpr("*", "days & ~shiftleft(days, 1) AS _starts")
        .selectExpr(
            "*", f"explode(sequence({_LOWEST_BIT_INDEX}, {max_offset_sql})) AS _offset"
        )
        .where("bit_get(_starts, _offset) = 1")
        .selectExpr("*", "shiftright(days, _offset) AS _rest")
        .selectExpr(
            "* EXCEPT (block, days, _starts, _offset, _rest)",
            "date_from_unix_date(block + _offset) AS first_date",
            "date_from_unix_date(block + _offset + bit_count(_rest & ~(_rest + 1)) - 1) AS last_date",
        )
    )


def with_covering_span(daily_df: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Left join each daily row to the span that covers its key and `date`, adding the span's columns.

    Neither side may have more than one row per key and day. Each key and block then joins at most 56 rows
    with 56, whereas a plain range join would compare all pairs across the key's whole history.
    """
    payload_columns = [
        name for name in spans.columns if name not in (key, "first_date", "last_date")
    ]
    span_bitmaps = to_day_bitmaps(spans).selectExpr(
        f"{key} AS _key", "block AS _block", "days AS _days", *payload_columns
    )
    join_condition = F.expr(f"{key} = _key AND block = _block AND days & _days != 0")
    daily_bitmaps = to_day_bitmaps(
        daily_df.selectExpr("*", "date AS first_date", "date AS last_date")
    )
    return daily_bitmaps.join(span_bitmaps, join_condition, "left").selectExpr(
        *daily_df.columns, *payload_columns
    )


def resolve_overlaps(
    spans: DataFrame, keys: Sequence[str], value_column: str, *, hot: str | None = None
) -> DataFrame:
    """Resolve overlaps by assigning each day of a key to the span with the greatest `value_column`.

    Returns the keys, `value_column` and dates of the non-overlapping spans, partitioned by key.

    Among spans with the same day bitmap only the greatest can be selected, so they are pre-aggregated before
    the first shuffle. That leaves at most 1,596 rows per key and block, so the size of the following window
    is independent of the input row count. If `hot`, a condition from `skew.build_hot_key_condition`, is given,
    only those keys are pre-aggregated, and the others are shuffled just once, as whole spans.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return (
            to_day_bitmaps(df)
            .groupBy(*keys, "block", "days")
            .agg(F.expr(f"max({value_column}) AS {value_column}"))
        )

    if hot is None:
        return _select_top_ranked_spans(
            repartition_by_keys(pre_aggregate(spans), *keys), keys, value_column
        )
    candidates = spans.select(*keys, value_column, "first_date", "last_date")
    if hot != NO_HOT_KEYS:
        candidates = candidates.where(f"NOT ({hot})").unionByName(
            from_day_bitmaps(pre_aggregate(candidates.where(hot)))
        )
    return _select_top_ranked_spans(
        to_day_bitmaps(repartition_by_keys(candidates, *keys)), keys, value_column
    )


def deduplicate_days(daily_df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Keep the row with the greatest `order_column` per key and `date`. Rows differing only by date are ranked as one bitmap."""
    sort_columns = [
        order_column,
        *(name for name in daily_df.columns if name not in (key, "date", order_column)),
    ]
    candidates = _group_into_day_bitmaps(daily_df, key).selectExpr(
        key, "block", "days", f"struct({', '.join(sort_columns)}) AS _row"
    )
    top_spans = _select_top_ranked_spans(
        repartition_by_keys(candidates, key), [key], "_row"
    ).select(key, "first_date", "last_date", "_row.*")
    return explode_days(top_spans).select(*daily_df.columns)


def rank_per_day(
    spans: DataFrame, key: str, value_column: str, *, hot: str | None = None
) -> DataFrame:
    """Return one row per span and `date`, with the key's span count on that day (`rivals`) and the span's `rank`.

    The greatest `value_column` has rank 1. Spans are ranked a week at a time, with one counter per day, so
    daily rows are never shuffled. See `running.with_running_aggregates` for `hot`.
    """
    day_offsets = range(7)
    coverage_flags = [
        f"int(_week + {day} BETWEEN unix_date(first_date) AND unix_date(last_date))"
        for day in day_offsets
    ]
    counters = {
        f"_{frame}_{day}": RunningAggregate("sum", coverage_flags[day], frame)
        for frame in ("before", "all")
        for day in day_offsets
    }
    with_counts = with_running_aggregates(
        _split_by_week(spans), [key, "_week"], [value_column], counters, hot=hot
    )

    def daily_count_sql(frame: str) -> str:
        return f"CASE unix_date(date) - _week {' '.join(f'WHEN {day} THEN _{frame}_{day}' for day in day_offsets)} END"

    total_count = daily_count_sql("all")
    preceding_count = f"coalesce({daily_count_sql('before')}, 0)"
    return explode_days(with_counts).selectExpr(
        key,
        "date",
        value_column,
        f"{total_count} AS rivals",
        f"{total_count} - {preceding_count} AS rank",
    )


def count_distinct_per_day(
    spans: DataFrame, key: str, day_masks: Mapping[str, str]
) -> DataFrame:
    """Return exact counts of distinct non-null keys for each `date` that a span covers.

    `day_masks` maps each output column to SQL for the days on which a span is counted: `days` for all of
    them, `FIRST_DAY_MASK` for its first, or a conditional such as `IF(is_active, days, 0)`.
    """
    union_exprs = [
        f"bit_or(IF({key} IS NULL, 0, {mask})) AS {name}"
        for name, mask in day_masks.items()
    ]
    return (
        to_day_bitmaps(spans)
        .groupBy(key, "block")
        .agg(*exprs("bit_or(days) AS days", *union_exprs))
        .selectExpr(
            "*", f"explode(sequence({_LOWEST_BIT_INDEX}, {BLOCK_DAYS - 1})) AS _offset"
        )
        .where("bit_get(days, _offset) = 1")
        .groupBy(F.expr("date_from_unix_date(block + _offset) AS date"))
        .agg(
            *exprs(*(f"sum(bit_get({name}, _offset)) AS {name}" for name in day_masks))
        )
    )


def find_duplicate_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated combinations of keys and `date`, with their number of `records`. Nulls compare equal.

    A key's block contains duplicates only if it has more rows than distinct days. Individual days are counted
    only in the hash buckets of such blocks, so a table without duplicates never shuffles its daily rows.
    """
    offset_sql = f"coalesce(pmod(unix_date(date), {BLOCK_DAYS}), 0)"
    bucket = F.expr(
        f"pmod(xxhash64({', '.join(keys)}, block), {_DUPLICATE_CHECK_BUCKETS})"
    )
    with_blocks = daily_df.selectExpr(
        *keys, "date", f"unix_date(date) - {offset_sql} AS block"
    )
    duplicate_buckets = (
        with_blocks.groupBy(*keys, "block")
        .agg(
            F.expr(
                f"count(*) > bit_count(bit_or(shiftleft(1L, {offset_sql}))) AS _repeats"
            )
        )
        .where("_repeats")
        .select(bucket.alias("_bucket"))
        .distinct()
    )
    return (
        with_blocks.join(F.broadcast(duplicate_buckets), bucket == F.col("_bucket"))
        .groupBy(*keys, "date")
        .agg(F.expr("count(*) AS records"))
        .where("records > 1")
    )


def sum_per_day(
    spans: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum the spans that cover each day of a key, and return spans over which every sum is constant.

    `measures` maps each output column to SQL for an exact, non-null number. A span adds its value on its
    first day and subtracts it the day after its last; the window accumulates these net deltas per date.
    """
    start_deltas = ", ".join(f"{value} AS {name}" for name, value in measures.items())
    end_deltas = ", ".join(f"-({value}) AS {name}" for name, value in measures.items())
    window_spec = f"(PARTITION BY {', '.join(keys)} ORDER BY first_date)"
    return (
        spans.selectExpr(
            *keys,
            f"inline(array(struct(first_date, {start_deltas}), struct(date_add(last_date, 1) AS first_date, {end_deltas})))",
        )
        .groupBy(*keys, "first_date")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in measures)))
        .selectExpr(
            *keys,
            "first_date",
            f"date_sub(lead(first_date) OVER {window_spec}, 1) AS last_date",
            *(f"sum({name}) OVER {window_spec} AS {name}" for name in measures),
        )
        .where("last_date IS NOT NULL")
    )


def _group_into_day_bitmaps(daily_df: DataFrame, key: str) -> DataFrame:
    """Group rows that differ only by `date` into day bitmaps. Rows with a null key remain single days."""
    return _expand_bitmap_counts(_count_day_bitmaps(daily_df, key))


def _count_day_bitmaps(daily_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct bitmaps of `_group_into_day_bitmaps`, with their `_rows` count and, for null keys, their `_day`."""
    group_columns = [name for name in daily_df.columns if name != "date"]
    offset_sql = f"pmod(unix_date(date), {BLOCK_DAYS})"
    date_keys = exprs(
        f"unix_date(date) - {offset_sql} AS block",
        f"IF({key} IS NULL, date, NULL) AS _day",
    )
    return daily_df.groupBy(*group_columns, *date_keys).agg(
        *exprs(f"bit_or(shiftleft(1L, {offset_sql})) AS days", "count(*) AS _rows")
    )


def _expand_bitmap_counts(bitmap_counts: DataFrame) -> DataFrame:
    """Convert counted bitmaps to plain day bitmaps, repeating each null-key day once per original row."""
    repeated = bitmap_counts.selectExpr(
        "*", "explode(sequence(1, IF(_day IS NULL, 1, _rows))) AS _copy"
    )
    return repeated.drop("_day", "_rows", "_copy")


def _select_top_ranked_spans(
    candidates: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return, as spans, each bitmap's days that no bitmap with the same keys and a greater `value_column` covers."""
    covered_days_sql = f"""bit_or(days) OVER (PARTITION BY {", ".join(keys)}, block ORDER BY {value_column} DESC, days
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    top_bitmaps = candidates.selectExpr(
        *keys, value_column, "block", f"days & ~coalesce({covered_days_sql}, 0) AS days"
    )
    return from_day_bitmaps(top_bitmaps)


def _block_starts_sql(block_days: int) -> str:
    """Return SQL that generates the starting epoch day of each block of `block_days` days that a span overlaps."""
    first_block_sql = (
        f"unix_date(first_date) - pmod(unix_date(first_date), {block_days})"
    )
    return f"explode(sequence({first_block_sql}, unix_date(last_date), {block_days}))"


def _split_by_week(spans: DataFrame, block_days: int = 7) -> DataFrame:
    """Split spans into segments that each lie within the `block_days` days starting on the epoch day `_week`."""
    return spans.selectExpr(
        "*", f"{_block_starts_sql(block_days)} AS _week"
    ).selectExpr(
        "* EXCEPT (first_date, last_date)",
        "greatest(first_date, date_from_unix_date(_week)) AS first_date",
        f"least(last_date, date_from_unix_date(_week + {block_days - 1})) AS last_date",
    )

"""Headline cleaning, publication times, ordering and the newest-n cut.

Ordering a fact table is the expensive part here. A full order with a
1-based position uses a range-partitioned sort; positions are then the
partition's offset plus the row's place inside it, so no single task ever
sees all rows. The newest-n cut doesn't sort: it counts rows by day and, on the day that
straddles the cut, by ever narrower ranges of time and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import NON_BLANK_PATTERN, article_day, has_text, parse_article_time
from tickwise.session import checkpoint


def newest_first() -> tuple[Column, ...]:
    """Newest first, undated last, then id and title: a total order up to
    rows that are equal in all three."""
    return (F.col("ts").desc_nulls_last(), F.col("article_id").asc_nulls_last(),
            F.col("title").asc_nulls_last())


# Headlines the forecast scores at most.
DEFAULT_CAP = 15_000_000
# Above this many rows the share of the boundary day is found with histograms
# instead of a bounded top-k.
TOP_K_LIMIT = 200_000
# Days of publication are a calendar: the per-day counts stay small.
MAX_DAYS = 1_000_000


def drop_blank_titles(news: DataFrame, col: str = "title") -> DataFrame:
    """Rows whose title has a non-blank character; kept titles are untouched."""
    return news.filter(has_text(col))


def title_counts(col: str = "title") -> list[Column]:
    """Aggregates of the title audit: all rows, null, empty and blank titles, and rows that cleaning keeps."""
    t = F.col(col)
    return [F.count(F.lit(1)).alias("total_rows"),
            F.count_if(t.isNull()).alias("null_titles"),
            F.count_if(t == "").alias("empty_titles"),
            F.count_if((t != "") & ~t.rlike(NON_BLANK_PATTERN)).alias("blank_titles"),
            F.count_if(has_text(col)).alias("kept_rows")]


def title_quality_profile(news: DataFrame, col: str = "title") -> DataFrame:
    """Rows before cleaning, null, empty and blank titles, and rows kept, in one pass."""
    return news.agg(*title_counts(col))


def with_article_time(news: DataFrame, raw: str = "date_raw", out: str = "ts") -> DataFrame:
    """Adds the parsed UTC publication instant (null when unreadable)."""
    return news.withColumn(out, parse_article_time(raw))


def with_article_day(df: DataFrame, ts: str = "ts", out: str = "date") -> DataFrame:
    """Adds the UTC calendar day of the publication instant."""
    return df.withColumn(out, article_day(ts))


def global_positions(df: DataFrame, order: tuple[Column, ...] | None = None,
                     out: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based positions of every row in a total order, computed distributedly.

    Rows are range-partitioned on the order and sorted inside each
    partition; ``monotonically_increasing_id`` then encodes the partition
    index (upper bits) and the row's place in it (lower 33 bits). The
    per-partition counts (one row per partition) give each partition's
    offset; that small table is the only thing broadcast.
    """
    order = order or newest_first()
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both sides of the join below must see the same partitions, so they are written once.
    ranged = checkpoint(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("__id", F.monotonically_increasing_id()).withColumns({
        "__part": F.shiftright("__id", 33),
        "__local": F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
    return joined.withColumn(out, F.col("__offset") + F.col("__local") + 1).drop(
        "__id", "__part", "__local", "__offset")


def sort_newest_first(headlines: DataFrame) -> DataFrame:
    """Every cleaned, timed headline with its 1-based place, newest first."""
    ranked = global_positions(headlines.select("article_id", "ts", "title"))
    return ranked.select("position", "article_id", "ts", "title")


def preview(df: DataFrame, order=None, n: int = 5, out: str = "position") -> DataFrame:
    """The first n rows of an order, numbered; a bounded top-k."""
    order = order or newest_first()
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def kth_smallest(rows: DataFrame, key: Column, k: int, buckets: int = 1000) -> tuple[int, int]:
    """The k-th smallest value of a whole-number key, and how many rows lie below it.

    A histogram over the range of values tells which bucket holds it; that bucket is divided
    again until it is a single value. No row is sorted or moved, and the driver sees one count per bucket.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        width = (high - low) // buckets + 1
        # Decimals, as the distance of two 64-bit numbers can exceed 64 bits.
        bucket = F.floor((key.cast("decimal(20, 0)") - F.lit(low).cast("decimal(20, 0)")) / width).cast("int")
        counts = rows.filter(key.between(low, high)).groupBy(bucket.alias("bucket")).count().collect()
        for place, count in sorted(map(tuple, counts)):
            if below + count >= k:
                low, high = low + place * width, min(low + (place + 1) * width - 1, high)
                break
            below += count
    return low, below


def split_at(rows: DataFrame, key: Column, k: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows that are surely among the k smallest, those that tie for the last places, and the places left.

    Rows whose key is null come last.
    """
    known = rows.filter(key.isNotNull())
    present = known.count()
    if k > present:
        return known, rows.filter(key.isNull()), k - present
    value, below = kth_smallest(known, key, k)
    return rows.filter(key < value), rows.filter(key == value), k - below


def newest_of_day(day: DataFrame, k: int) -> DataFrame:
    """The first k rows of one day in the newest-first order, without sorting the day.

    Only rows that agree in time and id with the last one kept are ordered, by title.
    """
    day = checkpoint(day)
    newer, tied, k = split_at(day, -F.unix_micros("ts"), k)
    smaller, tied, k = split_at(tied, F.col("article_id"), k)
    if k <= TOP_K_LIMIT:
        last = tied.orderBy(*newest_first()).limit(k)
    else:
        last = global_positions(tied, out="__pos").filter(F.col("__pos") <= k).drop("__pos")
    return newer.unionByName(smaller).unionByName(last)


def latest_n(headlines: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """The newest n rows in the newest-first order (all rows when fewer).

    Rows are counted per publication day (a small table: one row per day,
    plus one for undated rows). Days entirely inside the cut are kept by a
    plain filter; only the boundary day is divided, with a bounded top-k
    when its share is small and by histograms otherwise.
    """
    day = article_day("ts")
    counts = (headlines.groupBy(day.alias("__day")).agg(F.count(F.lit(1)).alias("n"))
              .limit(MAX_DAYS + 1).collect())
    if len(counts) > MAX_DAYS:
        raise ValueError("too many publication days to plan the cut")
    total = sum(r["n"] for r in counts)
    if total <= n:
        return headlines
    dated = sorted((r for r in counts if r["__day"] is not None), key=lambda r: r["__day"], reverse=True)
    undated = [r for r in counts if r["__day"] is None]
    taken = 0
    boundary = None
    for r in dated + undated:
        if taken + r["n"] >= n:
            boundary = r["__day"], n - taken, r["n"]
            break
        taken += r["n"]
    bday, k, size = boundary
    if bday is None:
        full = headlines.filter(F.col("ts").isNotNull())
        edge = headlines.filter(F.col("ts").isNull())
    else:
        full = headlines.filter(day > F.lit(bday))
        edge = headlines.filter(day == F.lit(bday))
    if k == size:
        return full.unionByName(edge)
    if k <= TOP_K_LIMIT:
        top = edge.orderBy(*newest_first()).limit(k)
    else:
        top = newest_of_day(edge, k)
    return full.unionByName(top)

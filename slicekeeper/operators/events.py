"""Calendar windows over events and schedules, and per-key event throttling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicekeeper.functions.calendar import day_in_rule, in_window
from slicekeeper.functions.dates import lit_date, lit_ts


def in_calendar_window(df: DataFrame, ts_col: str, kind, days, start_s, stop_s, out: str = "inside") -> DataFrame:
    """Add ``out``: whether ``ts_col`` lies in the recurring window (NULL for a NULL time)."""
    return df.withColumn(out, in_window(F.col(ts_col), kind, days, start_s, stop_s))


def policy_windows_in_range(schedules: DataFrame, from_date, to_date) -> DataFrame:
    """Concrete run windows of every enabled schedule for each date in ``[from_date, to_date]``."""
    s = schedules.filter(F.col("enabled")).withColumn(
        "day", F.explode(F.sequence(lit_date(from_date), lit_date(to_date), F.expr("INTERVAL 1 DAY")))
    )
    s = s.filter(day_in_rule(F.col("day"), F.col("kind"), F.col("days")))
    base = F.unix_date("day").cast("bigint") * 86400
    stop_day_base = F.when(F.col("start_s") <= F.col("stop_s"), base).otherwise(base + 86400)
    return s.select(
        "policy_id",
        F.timestamp_seconds(base + F.col("start_s")).alias("window_start"),
        F.timestamp_seconds(stop_day_base + F.col("stop_s")).alias("window_stop"),
    )


def policies_due_now(schedules: DataFrame, policies: DataFrame, at) -> DataFrame:
    """Enabled policies whose schedule window contains the instant ``at``."""
    inside = in_window(lit_ts(at), F.col("kind"), F.col("days"), F.col("start_s"), F.col("stop_s"))
    s = schedules.filter(F.col("enabled") & inside).select("policy_id")
    return s.join(policies.select("policy_id", "entity", "keep_days"), "policy_id")


def schedule_rules(schedules: DataFrame) -> list[dict]:
    """The enabled schedules as plain values (a small configuration table)."""
    return [r.asDict() for r in schedules.filter(F.col("enabled")).select("policy_id", "kind", "days", "start_s", "stop_s").collect()]


def window_events(events: DataFrame, ts_col: str, rules: list[dict], by: list[str]) -> DataFrame:
    """Events inside each rule's window, counted per ``(policy_id, *by)``.

    Each rule becomes one column expression, so every event is tested against every rule in
    a single narrow pass - no join - and only matches are exploded and aggregated.
    """
    if not rules:
        return events.select(F.lit(None).cast("int").alias("policy_id"), *by, F.lit(0).cast("bigint").alias("events")).limit(0)
    ts = F.col(ts_col)
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(in_window(ts, r["kind"], list(r["days"]), r["start_s"], r["stop_s"]), F.lit(False)),
               F.lit(int(r["policy_id"])))
        for r in rules
    ]))
    return events.filter(ts.isNotNull()).select(*by, F.explode(hits).alias("policy_id")) \
        .groupBy("policy_id", *by).agg(F.count(F.lit(1)).alias("events"))


THROTTLE_FIELDS = [
    T.StructField("log_id", T.LongType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
]


# Stands for "no event kept yet": so long ago that any event is kept.
NEVER = -(1 << 62)


def _slot_outcomes(period: int):
    """Reduce one slot of a segment to what follows from each state it can be entered with.

    Only an event kept in the last ``period`` seconds before the slot matters.  Element ``d`` of the lists
    stands for one kept ``d`` seconds before the slot's start, element 0 for none: ``exits`` holds the last
    second kept in the slot, ``hidden`` how many events at its start are suppressed.
    """

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sec")
        secs, start = pdf["sec"].to_numpy(np.int64), int(pdf["_slot_start"].iloc[0])
        following = np.searchsorted(secs, secs + period, side="right")
        final = secs.copy()  # the last second kept when each second in turn is kept
        for i in range(len(secs) - 1, -1, -1):
            if following[i] < len(secs):
                final[i] = final[following[i]]
        first = np.searchsorted(secs, start - np.arange(period + 1) + period, side="right")
        first[0] = 0
        exits = np.append(final, NEVER)[first]
        hidden = np.concatenate([[0], np.cumsum(pdf["events"].to_numpy(np.int64))])[first]
        return pd.DataFrame({"_group": [pdf["_group"].iloc[0]], "_slot": [pdf["_slot"].iloc[0]], "_slot_start": [start],
                             "exits": [exits], "hidden": [hidden]})

    return reduce


def _chain_slots(period: int):
    """Walk a segment's slots in order: the last second kept before each, and what the next slot hides for it."""

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_slot")
        last, entries, hides = NEVER, [], []
        for start, exits, hidden in zip(pdf["_slot_start"], pdf["exits"], pdf["hidden"], strict=True):
            state = int(start) - last if int(start) - last <= period else 0
            entries.append(last)
            hides.append(int(hidden[state]))
            last = max(last, int(exits[state]))
        return pd.DataFrame({"_group": pdf["_group"], "_slot": pdf["_slot"], "_entry": entries, "_hidden_next": [*hides[1:], 0]})

    return chain


def has_busy_keys(e: DataFrame, period: int, slot_seconds: int = 3600) -> bool:
    """Whether a key has so many events in some slot that a segment may outlast it.

    Shorter segments need no slots, which saves the passes that find their entry states; the kept events
    are the same either way.
    """
    length = max(slot_seconds, period + 1)
    per_slot = e.groupBy("source_key", F.floor(F.col("sec") / length)).agg(F.count("*").alias("events"))
    return not per_slot.filter(F.col("events") > length / (2 * period + 2)).isEmpty()


def throttle_slots(seg: DataFrame, period: int, slot_seconds: int = 3600) -> DataFrame:
    """Cut long segments into slots that can be judged in parallel.

    ``seg`` has ``_group`` (its segment), ``segment`` and ``sec``.  Adds ``_slot``, ``_entry`` (the last second
    kept before the slot) and ``_hidden_next`` (events at the start of the next slot that the slot's last kept
    event hides).  A key that never pauses is thus spread over its hours; only one small row per hour is chained.
    """
    length = max(slot_seconds, period + 1)
    begin = F.floor(F.unix_micros("segment.logged_at") / 1_000_000)
    slotted = seg.withColumn("_slot", F.floor((F.col("sec") - begin) / length))
    long = slotted.filter("_slot > 0").select("_group").distinct()
    seconds = slotted.join(long, "_group", "left_semi").groupBy(
        "_group", "_slot", (begin + F.col("_slot") * length).alias("_slot_start"), "sec").agg(F.count("*").alias("events"))
    outcomes = seconds.groupBy("_group", "_slot").applyInPandas(
        _slot_outcomes(period), "_group string, _slot long, _slot_start long, exits array<long>, hidden array<long>")
    states = outcomes.groupBy("_group").applyInPandas(
        _chain_slots(period), "_group string, _slot long, _entry long, _hidden_next long")
    return slotted.join(states, ["_group", "_slot"], "left").fillna({"_entry": NEVER, "_hidden_next": 0})


def _throttle_sorted(period: int, carry: list[str]):
    """Sequential throttle over rows sorted by (key, time, id); the state is one long per key.

    Each key starts from its ``_entry`` and adds ``_hidden_next`` to what its last kept event hides.
    """
    names = ["log_id", "source_key", "logged_at", *carry]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        last_kept = None
        pending = None  # the last kept row of the current key, waiting for its suppressed count
        suppressed = 0
        hidden_next = 0
        out: list[tuple] = []

        def flush_pending(later: int = 0):
            if pending is not None:
                out.append((*pending, suppressed + later))

        for pdf in batches:
            keys = pdf["_key"].to_numpy()
            entries, hides = pdf["_entry"].to_numpy(dtype=np.int64), pdf["_hidden_next"].to_numpy(dtype=np.int64)
            secs = pdf["sec"].to_numpy(dtype=np.int64)
            cols = [pdf[c].to_numpy() for c in names]
            for i in range(len(pdf)):
                k = keys[i]
                if k != last_key:
                    flush_pending(hidden_next)
                    last_key, last_kept, pending, suppressed, hidden_next = k, entries[i], None, 0, hides[i]
                if secs[i] - last_kept > period:
                    flush_pending()
                    last_kept = secs[i]
                    pending = tuple(c[i] for c in cols)
                    suppressed = 0
                else:
                    suppressed += 1
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[*names, "suppressed"])
                out = []
        flush_pending(hidden_next)
        if out:
            yield pd.DataFrame(out, columns=[*names, "suppressed"])

    return run


def throttle_segments(e: DataFrame, period: int, bucket_seconds: int = 3600) -> DataFrame:
    """Tag events (``source_key``, ``logged_at``, ``log_id``, ``sec``) with independent segments.

    An event more than ``period`` seconds after the key's previous event is always kept and
    resets the throttle, so it starts a segment that can be judged without the key's history.
    Previous events are found within ``(key, time bucket)`` windows, and across buckets from
    one aggregate row per bucket, so a key holding most events is spread over its buckets.
    """
    b = e.withColumn("_b", F.floor(F.col("sec") / bucket_seconds))
    order = ["logged_at", "log_id"]
    w_in = Window.partitionBy("source_key", "_b").orderBy(*order)
    per_bucket = b.groupBy("source_key", "_b").agg(F.max("sec").alias("_bmax"))
    w_b = Window.partitionBy("source_key").orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_bmax", F.lag("_bmax").over(w_b))
    b = b.join(per_bucket, ["source_key", "_b"])
    prev = F.coalesce(F.lag("sec").over(w_in), F.col("_prev_bmax"))
    b = b.withColumn("_start", prev.isNull() | (F.col("sec") - prev > period))
    start_id = F.when(F.col("_start"), F.struct(*[F.col(c) for c in order]))
    b = b.withColumn("_seg_in", F.last(start_id, ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    # events before the first segment start of their bucket belong to the last segment of earlier buckets
    last_start = b.filter("_start").groupBy("source_key", "_b").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = per_bucket.select("source_key", "_b").join(last_start, ["source_key", "_b"], "left").withColumn(
        "_carry", F.last("_last", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)))
    b = b.join(carried.select("source_key", "_b", "_carry"), ["source_key", "_b"])
    return b.withColumn("segment", F.coalesce("_seg_in", "_carry")).drop("_b", "_bmax", "_prev_bmax", "_start", "_seg_in", "_carry")


def throttle_by_key(events: DataFrame, key: str = "source_key", ts_col: str = "logged_at", id_col: str = "log_id",
                    period: int = 60, carry: list[str] = ()) -> DataFrame:
    """Kept events per key, with how many later events each one hid before the next kept one.

    Per key, events go in time order (ties by id), each time truncated to whole seconds.  The
    first event is kept; a later one is kept when it is more than ``period`` seconds after
    the last kept event.  Rows with a NULL time are ignored.  ``carry`` columns of the kept
    event are passed through.  Within a segment (see :func:`throttle_segments`) the decision
    chains through the last kept event.  Long segments are cut into slots whose entry state is
    known beforehand (see :func:`throttle_slots`).  Rows are hash partitioned by segment and slot,
    sorted within partitions and streamed through Arrow batches, so a key's bursts, and the hours
    of a burst without end, are judged in parallel.
    """
    carry = list(carry)
    e = events.filter(F.col(ts_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("log_id"), F.col(key).alias("source_key"), F.col(ts_col).alias("logged_at"),
        *carry, F.floor(F.unix_micros(F.col(ts_col)) / 1_000_000).cast("bigint").alias("sec"),
    )
    seg = throttle_segments(e, int(period)).withColumn(
        "_group", F.concat_ws("\u0000", F.col("source_key"), F.col("segment.logged_at").cast("string"),
                              F.col("segment.log_id").cast("string"))
    )
    schema = T.StructType(THROTTLE_FIELDS + [e.schema[c] for c in carry] + [T.StructField("suppressed", T.LongType())])
    if has_busy_keys(e, int(period)):
        seg = throttle_slots(seg, int(period)).withColumn("_key", F.concat_ws("\u0000", "_group", "_slot"))
    else:
        seg = seg.withColumns({"_key": F.col("_group"), "_entry": F.lit(NEVER), "_hidden_next": F.lit(0).cast("bigint")})
    ordered = seg.repartition("_key").sortWithinPartitions("_key", "logged_at", "log_id") \
        .select("_key", "_entry", "_hidden_next", "log_id", "source_key", "logged_at", *carry, "sec")
    return ordered.mapInPandas(_throttle_sorted(int(period), carry), schema)



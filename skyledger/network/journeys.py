"""Multi-leg journeys over the flight timetable, subject to layover limits."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import to_micros
from skyledger.operators.merge import union_all
from skyledger.operators.running import (
    WindowSpan,
    count_where,
    running_min,
    add_running_aggregates,
)
from skyledger.operators.slicing import SliceSpec
from skyledger.sources.scratch import materialize

MIN_LAYOVER = timedelta(minutes=45)
MAX_LAYOVER = timedelta(hours=6)


def find_busiest_city(flights: DataFrame) -> str | None:
    """Return the city with the most departures, breaking ties by name in ascending order."""
    departure_counts = flights.groupBy("departure_city").count()
    top_row = departure_counts.orderBy(F.desc("count"), "departure_city").first()
    return top_row.departure_city if top_row else None


def find_earliest_arrivals(
    flights: DataFrame, origin: str | None, start: datetime
) -> DataFrame:
    """Return the earliest arrival time at every other city reachable from `origin`.

    Only bookable flights departing at or after `start` are used. Each iteration expands the
    frontier of cities whose arrival time just improved. The state is one row per city, and flights
    are only ever filtered and aggregated.
    """
    departure = F.col("departure_time")
    arrival = F.col("arrival_time")
    is_bookable = (
        (F.col("available_seats") > 0) & (arrival > departure) & (departure >= start)
    )
    timetable = materialize(
        flights.where(is_bookable & (F.col("arrival_city") != origin))
        .groupBy("departure_city", "arrival_city", "departure_time")
        .agg(F.min(arrival).alias("arrival_time"))
    )

    candidates = timetable.where(F.col("departure_city") == origin)
    best_arrivals = candidates.select("arrival_city", arrival).where(F.lit(False))
    has_improved = ~arrival.eqNullSafe(F.col("known"))
    ready_time = arrival + MIN_LAYOVER
    while True:
        merged = materialize(
            union_all([candidates, best_arrivals.withColumn("known", arrival)])
            .groupBy("arrival_city")
            .agg(F.min(arrival).alias("arrival_time"), F.min("known").alias("known"))
        )
        best_arrivals = merged.drop("known")
        (min_ready_micros,) = (
            merged.where(has_improved).agg(F.min(F.unix_micros(ready_time))).first()
        )
        if min_ready_micros is None:
            break
        frontier = merged.where(has_improved).select(
            F.col("arrival_city").alias("departure_city"), ready_time.alias("ready")
        )
        later_flights = timetable.where(
            departure >= F.timestamp_micros(F.lit(min_ready_micros))
        )
        candidates = later_flights.join(frontier, "departure_city").where(
            departure >= F.col("ready")
        )
    return best_arrivals.select(
        F.lit(origin).cast("string").alias("origin_city"),
        F.col("arrival_city").alias("city"),
        arrival.alias("earliest_arrival"),
    )


def onward_connections(flights: DataFrame) -> DataFrame:
    """Return the number of bookable onward connections for each flight, and the cheapest one.

    Connections back to the flight's departure city are excluded.

    A range join would produce too many arrival-departure pairs at a hub. All layover windows have
    the same length, so bucketing time into blocks of that length splits each window into a suffix
    of one block and a prefix of the next. Running aggregates from both ends of each block then
    cover every flight.
    """
    events = materialize(_build_block_events(flights))
    block_keys = ["city", "block", "side"]
    order_cols = ["time", "is_probe", "flight_id"]
    offer = F.col("offer")
    best = F.col("best")
    is_probe = F.col("is_probe") == 1

    slice_spec = SliceSpec.sample(events, block_keys, order_cols)
    ranked = add_running_aggregates(
        events,
        slice_spec,
        best=running_min(offer, WindowSpan.BEFORE),
        seen=count_where(~is_probe),
    )
    # When an offer and the running best have different destinations, the more expensive one is a
    # fallback for passengers arriving from the cheaper one's destination. The cheapest fallback is
    # the best offer to a second destination.
    fallback = F.when(
        offer["destination"] != best["destination"], F.greatest(offer, best)
    )
    ranked = add_running_aggregates(ranked, slice_spec, runner_up=running_min(fallback))
    best_onward = F.when(best["destination"] != F.col("far_city"), best).otherwise(
        F.col("runner_up")
    )

    far_city_slice_spec = SliceSpec.sample(
        events, [*block_keys, "far_city"], order_cols
    )
    return_counts = add_running_aggregates(
        events, far_city_slice_spec, seen=count_where(~is_probe)
    )
    partial_results = union_all(
        [
            ranked.where(is_probe).select(
                "flight_id", "seen", best_onward.alias("cheapest")
            ),
            return_counts.where(is_probe).select(
                "flight_id", (-F.col("seen")).alias("seen")
            ),
        ]
    )
    return partial_results.groupBy("flight_id").agg(
        F.sum("seen").alias("connection_count"),
        F.min("cheapest")["flight_id"].alias("cheapest_flight_id"),
        F.min("cheapest")["price"].alias("cheapest_price"),
    )


def _build_block_events(flights: DataFrame) -> DataFrame:
    """Emit an offer event per bookable departure and a probe event per arrival, for each `side`.

    Side 1 scans forward from the start of the block to the end of a probe's layover window.
    Side -1 scans backward from the end of the block to the start of the window.
    """
    side = F.col("side")
    flights_by_side = flights.withColumn("side", F.explode(F.lit([1, -1])))
    offers = flights_by_side.where(F.col("available_seats") > 0).select(
        "flight_id",
        "side",
        F.lit(0).alias("is_probe"),
        F.col("departure_city").alias("city"),
        F.col("arrival_city").alias("far_city"),
        F.unix_micros("departure_time").alias("instant"),
        F.struct(
            "price", "flight_id", F.col("arrival_city").alias("destination")
        ).alias("offer"),
    )
    layover_micros = F.when(side == 1, to_micros(MAX_LAYOVER)).otherwise(
        to_micros(MIN_LAYOVER)
    )
    probes = flights_by_side.select(
        "flight_id",
        "side",
        F.lit(1).alias("is_probe"),
        F.col("arrival_city").alias("city"),
        F.col("departure_city").alias("far_city"),
        (F.unix_micros("arrival_time") + layover_micros).alias("instant"),
    )
    instant = F.col("instant")
    block_length = to_micros(MAX_LAYOVER - MIN_LAYOVER)
    block_cols = {
        "block": instant - F.pmod(instant, F.lit(block_length)),
        "time": instant * side,
    }
    return union_all([offers, probes]).withColumns(block_cols).drop("instant")

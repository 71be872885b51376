"""Tests for time window boundaries and results that depend on the system clock."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from skyledger.network import expected, journeys, queries
from skyledger.reports.listings import order_ages
from tests.building import write_exports
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_layover_window_starting_on_bucket_boundary_counts_each_connection_once(
    spark, tmp_path
):
    min_layover = journeys.MIN_LAYOVER
    max_layover = journeys.MAX_LAYOVER
    epoch = datetime.fromtimestamp(0, timezone.utc)
    microsecond = timedelta(microseconds=1)
    flights = []
    for bucket_width in (
        max_layover - min_layover,
        max_layover - min_layover + microsecond,
    ):
        for arrival_time in (
            epoch + 90_304 * bucket_width - min_layover + n * microsecond
            for n in (-1, 0, 1)
        ):
            flights.append(
                {
                    "departure_city": "A",
                    "arrival_city": "B",
                    "arrival_time": arrival_time,
                }
            )
            layovers = min_layover, timedelta(hours=2), max_layover
            flights += [
                {"departure_city": "B", "departure_time": arrival_time + layover}
                for layover in layovers
            ]
    flights_with_ids = [
        {"flight_id": flight_id, **flight} for flight_id, flight in enumerate(flights)
    ]
    export_dir = write_exports(tmp_path, flight=flights_with_ids)
    connections_df = queries.onward_connections(spark, export_dir)
    assert_matches_sql(connections_df, expected.ONWARD_CONNECTIONS, export_dir)


def test_current_timestamp_is_stable_across_actions(spark, sample):
    start_time = datetime.now(timezone.utc)
    as_of_df = order_ages(spark, sample, as_of=None).select("as_of").distinct()
    ((first,),), ((second,),) = collect_sorted_rows(as_of_df), collect_sorted_rows(
        as_of_df.select("as_of")
    )
    assert start_time <= first == second <= datetime.now(timezone.utc)

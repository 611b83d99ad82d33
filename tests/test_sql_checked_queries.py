"""Each query against its SQL statement, on the generated tables and on the odd ones."""

import pytest

from skyledger.plans import (aircraft, cancellations, deliveries, lateness, performance, quality, repair, routes,
                             star_schema, status_feed, title_reports, traffic)
from tests.support import assert_matches_sql, data_dir

CASES = [
    ("on_time_rate", title_reports.run_on_time_rate, title_reports.ON_TIME_RATE_SQL),
    ("delayed_flight_counts", title_reports.run_delayed_flight_counts,
     title_reports.DELAYED_FLIGHT_COUNTS_SQL),
    ("delay_cause_counts", title_reports.run_delay_cause_counts,
     title_reports.DELAY_CAUSE_COUNTS_SQL),
    ("most_unique_routes", title_reports.run_most_unique_routes,
     title_reports.MOST_UNIQUE_ROUTES_SQL),
    ("carrier_airport_monthly_counts", traffic.run_carrier_airport_monthly_counts,
     traffic.CARRIER_AIRPORT_MONTHLY_COUNTS_SQL),
    ("airport_monthly_traffic", traffic.run_airport_monthly_traffic,
     traffic.AIRPORT_MONTHLY_TRAFFIC_SQL),
    ("state_monthly_traffic", traffic.run_state_monthly_traffic, traffic.STATE_MONTHLY_TRAFFIC_SQL),
    ("cumulative_monthly_traffic", traffic.run_cumulative_monthly_traffic,
     traffic.CUMULATIVE_MONTHLY_TRAFFIC_SQL),
    ("traffic_rollup", traffic.run_traffic_rollup, traffic.TRAFFIC_ROLLUP_SQL),
    ("day_of_week_profile", traffic.run_day_of_week_profile, traffic.DAY_OF_WEEK_PROFILE_SQL),
    ("departure_hour_profile", traffic.run_departure_hour_profile,
     traffic.DEPARTURE_HOUR_PROFILE_SQL),
    ("daily_traffic_anomalies", traffic.run_daily_traffic_anomalies,
     traffic.DAILY_TRAFFIC_ANOMALIES_SQL),
    ("airline_monthly_performance", performance.run_airline_monthly_performance,
     performance.AIRLINE_MONTHLY_PERFORMANCE_SQL),
    ("airline_monthly_rank", performance.run_airline_monthly_rank,
     performance.AIRLINE_MONTHLY_RANK_SQL),
    ("rolling_on_time_rate", performance.run_rolling_on_time_rate,
     performance.ROLLING_ON_TIME_RATE_SQL),
    ("arrival_delay_histogram", performance.run_arrival_delay_histogram,
     performance.ARRIVAL_DELAY_HISTOGRAM_SQL),
    ("delay_cause_minutes", performance.run_delay_cause_minutes,
     performance.DELAY_CAUSE_MINUTES_SQL),
    ("delay_percentiles_by_airport", performance.run_delay_percentiles_by_airport,
     performance.DELAY_PERCENTILES_BY_AIRPORT_SQL),
    ("taxi_time_by_airport", performance.run_taxi_time_by_airport,
     performance.TAXI_TIME_BY_AIRPORT_SQL),
    ("schedule_padding", performance.run_schedule_padding, performance.SCHEDULE_PADDING_SQL),
    ("cancellation_rates_by_airport", cancellations.run_cancellation_rates_by_airport,
     cancellations.CANCELLATION_RATES_BY_AIRPORT_SQL),
    ("cancellation_reason_month_pivot", cancellations.run_cancellation_reason_month_pivot,
     cancellations.CANCELLATION_REASON_MONTH_PIVOT_SQL),
    ("cancellation_spike_days", cancellations.run_cancellation_spike_days,
     cancellations.CANCELLATION_SPIKE_DAYS_SQL),
    ("top_routes_by_traffic", routes.run_top_routes_by_traffic, routes.TOP_ROUTES_BY_TRAFFIC_SQL),
    ("worst_routes_by_delay", routes.run_worst_routes_by_delay, routes.WORST_ROUTES_BY_DELAY_SQL),
    ("route_competition", routes.run_route_competition, routes.ROUTE_COMPETITION_SQL),
    ("diverted_flights_by_route", routes.run_diverted_flights_by_route,
     routes.DIVERTED_FLIGHTS_BY_ROUTE_SQL),
    ("hub_concentration", routes.run_hub_concentration, routes.HUB_CONCENTRATION_SQL),
    ("distance_vs_great_circle", routes.run_distance_vs_great_circle,
     routes.DISTANCE_VS_GREAT_CIRCLE_SQL),
    ("same_airline_connections", routes.run_same_airline_connections,
     routes.SAME_AIRLINE_CONNECTIONS_SQL),
    ("aircraft_daily_utilization", aircraft.run_aircraft_daily_utilization,
     aircraft.AIRCRAFT_DAILY_UTILIZATION_SQL),
    ("tail_carrier_conflicts", aircraft.run_tail_carrier_conflicts,
     aircraft.TAIL_CARRIER_CONFLICTS_SQL),
    ("on_time_streaks", aircraft.run_on_time_streaks, aircraft.ON_TIME_STREAKS_SQL),
    ("turnaround_times", aircraft.run_turnaround_times, aircraft.TURNAROUND_TIMES_SQL),
    ("orphan_flight_codes", quality.run_orphan_flight_codes, quality.ORPHAN_FLIGHT_CODES_SQL),
    ("dimension_code_conflicts", quality.run_dimension_code_conflicts,
     quality.DIMENSION_CODE_CONFLICTS_SQL),
    ("flight_duplicates", quality.run_flight_duplicates, quality.FLIGHT_DUPLICATES_SQL),
    ("flight_record_checks", quality.run_flight_record_checks, quality.FLIGHT_RECORD_CHECKS_SQL),
    ("column_null_profile", quality.run_column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    ("delivery_header_drift", deliveries.run_delivery_header_drift, deliveries.DELIVERY_HEADER_DRIFT_SQL),
    ("late_aircraft_propagation", aircraft.run_late_aircraft_propagation, aircraft.LATE_AIRCRAFT_PROPAGATION_SQL),
    ("delay_notice_accuracy", status_feed.run_delay_notice_accuracy, status_feed.DELAY_NOTICE_ACCURACY_SQL),
    ("flights_star_schema", star_schema.run_flights_star_schema, star_schema.FLIGHTS_STAR_SCHEMA_SQL),
    ("carrier_lateness_adjusted", lateness.run_carrier_lateness_adjusted, lateness.CARRIER_LATENESS_ADJUSTED_SQL),
    ("departure_delay_features", lateness.run_departure_delay_features, lateness.DEPARTURE_DELAY_FEATURES_SQL),
    ("mislabelled_flight_repair", repair.run_mislabelled_flight_repair, repair.MISLABELLED_FLIGHT_REPAIR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), sql, folder, name)

"""Batch jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tarmac.plans import batch
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (batch.busiest_airports_job, batch.BUSIEST_AIRPORTS_SQL),
    (batch.airport_popularity_job, batch.AIRPORT_POPULARITY_SQL),
    (batch.airport_traffic_job, batch.AIRPORT_TRAFFIC_SQL),
    (batch.monthly_airport_traffic_job, batch.MONTHLY_AIRPORT_TRAFFIC_SQL),
    (batch.route_traffic_job, batch.ROUTE_TRAFFIC_SQL),
    (batch.punctual_carriers_job, batch.PUNCTUAL_CARRIERS_SQL),
    (batch.weekday_ranking_job, batch.WEEKDAY_RANKING_SQL),
    (batch.mean_delay_zero_filled_job, batch.MEAN_DELAY_ZERO_FILLED_SQL),
    (batch.airport_carrier_delay_job, batch.AIRPORT_CARRIER_DELAY_SQL),
    (batch.airport_destination_delay_job, batch.AIRPORT_DESTINATION_DELAY_SQL),
    (batch.route_arrival_delay_job, batch.ROUTE_ARRIVAL_DELAY_SQL),
    (batch.route_delay_lookup_job, batch.ROUTE_DELAY_LOOKUP_SQL),
    (batch.top_carriers_by_airport_job, batch.TOP_CARRIERS_BY_AIRPORT_SQL),
    (batch.top_destinations_by_airport_job, batch.TOP_DESTINATIONS_BY_AIRPORT_SQL),
    (batch.top_carriers_by_route_job, batch.TOP_CARRIERS_BY_ROUTE_SQL),
    (batch.yearly_carrier_delay_job, batch.YEARLY_CARRIER_DELAY_SQL),
    (batch.carrier_cancellations_job, batch.CARRIER_CANCELLATIONS_SQL),
    (batch.hourly_departure_delay_job, batch.HOURLY_DEPARTURE_DELAY_SQL),
    (batch.late_arrival_share_job, batch.LATE_ARRIVAL_SHARE_SQL),
    (batch.carrier_route_punctuality_trend_job, batch.CARRIER_ROUTE_PUNCTUALITY_TREND_SQL),
    (batch.airport_excess_delay_job, batch.AIRPORT_EXCESS_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    actual = job(spark, folder).collect()
    assert_same_rows(actual, duck_rows(folder, sql))


ORDERED = [
    (batch.busiest_airports_job, batch.BUSIEST_AIRPORTS_SQL),
    (batch.airport_popularity_job, batch.AIRPORT_POPULARITY_SQL),
    (batch.punctual_carriers_job, batch.PUNCTUAL_CARRIERS_SQL),
    (batch.weekday_ranking_job, batch.WEEKDAY_RANKING_SQL),
    (batch.mean_delay_zero_filled_job, batch.MEAN_DELAY_ZERO_FILLED_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_rankings_keep_their_order(spark, tables_dir, job, sql):
    actual = [tuple(r) for r in job(spark, tables_dir).collect()]
    expected = duck_rows(tables_dir, sql)
    assert [r[0] for r in actual] == [r[0] for r in expected]

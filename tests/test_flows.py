"""Trips under way, flows between zones and shares, on rides made up for the tests."""

import datetime as dt

import pytest

from triplake.model import GREEN, SAMPLE, YELLOW
from triplake.operators.occupancy import daily_peaks
from triplake.operators.zones import street_trips, zone_flows

from .rides import GREEN_FIELDS, YELLOW_FIELDS, green, write_table, yellow


@pytest.fixture()
def tables(spark, scratch):
    def write(yellows, greens):
        write_table(scratch, "yellow_taxi", YELLOW_FIELDS, yellows)
        write_table(scratch, "green_taxi", GREEN_FIELDS, greens)
        return [(spark.read.parquet(f"{scratch}/{f.source_table}.parquet"), f) for f in (YELLOW, GREEN)]
    return write


def test_peaks_carry_over_midnight_and_take_the_first_moment(tables):
    rides = [
        yellow(1, 1, 5.0, "2022-12-30 10:00", "2023-01-02 00:30"),      # over three midnights
        yellow(2, 1, 5.0, "2023-01-01 23:00", "2023-01-02 01:00"),
        yellow(2, 1, -5.0, "2023-01-01 23:00", "2023-01-02 01:00"),     # its reversal, the same trip
        yellow(6, 1, 5.0, "2023-01-02 00:30", "2023-01-02 02:00"),      # starts as the first one ends
        yellow(7, 1, 5.0, "2023-01-04 09:00", "2023-01-04 09:00"),      # never under way
        yellow(7, 1, 5.0, "2023-01-04 12:00", "2023-01-04 11:00"),
        yellow(None, 1, 5.0, "2023-01-05 23:00", "2023-01-06 00:00"),   # ends at midnight
        yellow(1, 1, 5.0, "2023-05-31 23:59", "2023-06-02 08:00")]
    peaks = daily_peaks(street_trips(tables(rides, [])), SAMPLE).collect()
    at = dt.datetime.fromisoformat
    assert sorted((r.day.isoformat(), r.peak_trips, r.peak_at) for r in peaks) == [
        ("2023-01-01", 2, at("2023-01-01 23:00")), ("2023-01-02", 2, at("2023-01-02 00:00")),
        ("2023-01-05", 1, at("2023-01-05 23:00")), ("2023-05-31", 1, at("2023-05-31 23:59"))]


def test_flows_count_both_directions_once(spark, tables):
    def ride(start, end, minutes, day, make=yellow):
        dropoff = dt.datetime(2023, 2, day, 8) + dt.timedelta(minutes=minutes)
        return {**make(1, 1, 5.0, f"2023-02-{day:02d} 08:00", dropoff.isoformat()), "PULocationID": start, "DOLocationID": end}

    rides = [ride(1, 2, 10, 1), ride(1, 2, 10, 1), ride(1, 2, 20, 2), ride(1, 2, -5, 3), ride(2, 1, 7, 4), ride(3, 1, 0, 5),
             ride(4, 4, 6, 6), ride(4, 4, 8, 7)]
    zones = spark.createDataFrame([(1, "East", "A"), (2, "East", "A"), (4, None, None)], "LocationID long, Borough string, Zone string")
    flows = zone_flows(tables(rides, [ride(1, 2, 30, 1, green)]), zones, SAMPLE).collect()
    assert sorted(map(tuple, flows)) == [
        (1, 2, "A", "A", 4, 1, 1200), (2, 1, "A", "A", 1, 4, 420), (3, 1, None, "A", 1, 0, None), (4, 4, None, None, 2, 2, 360)]

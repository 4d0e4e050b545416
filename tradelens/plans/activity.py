"""Activity jobs: when kill activity makes a place busy or quiet.

With `system_id`, a job covers that system alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import activity as act
from tradelens.plans.common import markets, tables
from tradelens.sources.tables import Tables


def _events(t: Tables) -> DataFrame:
    return act.enriched_kills(t.kill_index, t.kill_details)


def _series(t: Tables) -> DataFrame:
    return act.hourly_series(act.hourly_counts(_events(t)))


def enriched_kills(spark: SparkSession, root: str,
                   system_id: int | None = None) -> DataFrame:
    """One clean event per indexed kill whose detail arrived with a matching hash."""
    return _events(tables(spark, root, system_id=system_id))


def activity_span(spark: SparkSession, root: str,
                  system_id: int | None = None) -> DataFrame:
    """Per system: event count, first and last time."""
    return act.activity_span(_events(tables(spark, root, system_id=system_id)))


def activity_by_hour(spark: SparkSession, root: str,
                     system_id: int | None = None) -> DataFrame:
    """Per system: events by UTC hour of day."""
    return act.activity_by_hour(_events(tables(spark, root, system_id=system_id)))


def activity_by_weekday(spark: SparkSession, root: str,
                        system_id: int | None = None) -> DataFrame:
    """Per system: events by weekday, Monday = 0."""
    return act.activity_by_weekday(_events(tables(spark, root, system_id=system_id)))


def activity_by_weekday_hour(spark: SparkSession, root: str,
                             system_id: int | None = None) -> DataFrame:
    """Per system: a weekday-by-hour heat map of events."""
    return act.activity_by_weekday_hour(_events(tables(spark, root, system_id=system_id)))


def hourly_counts(spark: SparkSession, root: str,
                  system_id: int | None = None) -> DataFrame:
    """Per system: events in each clock hour that has any."""
    return act.hourly_counts(_events(tables(spark, root, system_id=system_id)))


def hourly_series(spark: SparkSession, root: str,
                  system_id: int | None = None) -> DataFrame:
    """Per system: every hour from its first to its last event hour, zeros in quiet hours."""
    return _series(tables(spark, root, system_id=system_id))


def quiet_by_hour(spark: SparkSession, root: str,
                  system_id: int | None = None) -> DataFrame:
    """Per system: empty series hours at each hour of day."""
    return act.quiet_by_hour(_series(tables(spark, root, system_id=system_id)))


def quiet_by_weekday(spark: SparkSession, root: str,
                     system_id: int | None = None) -> DataFrame:
    """Per system: empty series hours on each weekday."""
    return act.quiet_by_weekday(_series(tables(spark, root, system_id=system_id)))


def matching_hours(spark: SparkSession, root: str, count: int = 1,
                   hour: int | None = None,
                   system_id: int | None = None) -> DataFrame:
    """Series hours with exactly `count` events, optionally at one hour of day."""
    return act.matching_hours(_series(tables(spark, root, system_id=system_id)), count, hour)


def matching_hours_empty_at_nine(spark: SparkSession, root: str) -> DataFrame:
    """The empty nine o'clock hours of each system's series."""
    return matching_hours(spark, root, count=0, hour=9)


def missing_kill_details(spark: SparkSession, root: str,
                         system_id: int | None = None) -> DataFrame:
    """Per indexed system: kills whose detail never arrived or did not match."""
    t = tables(spark, root, system_id=system_id)
    return act.missing_kill_details(t.kill_index, _events(t))


def activity_by_region_hour(spark: SparkSession, root: str,
                            system_id: int | None = None) -> DataFrame:
    """Per region: events and active systems by hour of day."""
    t = tables(spark, root, system_id=system_id)
    return act.activity_by_region_hour(_events(t), t.solar_systems)


def market_system_quiet_hours(spark: SparkSession, root: str,
                              system_id: int | None = None) -> DataFrame:
    """For every registered market: the hours of day its system is reliably quiet."""
    t = tables(spark, root, system_id=system_id)
    return act.market_quiet_hours(markets(t), act.quiet_by_hour(_series(t)))

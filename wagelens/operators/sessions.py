"""Group each source's offers into crawl sessions, separated by more than one hour of inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.periods import day_of
from wagelens.functions.regions import is_known_region

ACTIVITY_KEY = ["source", "day", "hour", "region"]

_SESSION_GAP = "INTERVAL 1 HOUR"


def aggregate_hourly_activity(offers: DataFrame) -> DataFrame:
    """Compute the offer count and the first and last timestamp per source, clock hour and known region.

    A session gap cannot fit within a clock hour, so session boundaries are preserved. Also supports streaming input.
    """
    return (
        drop_nulls(offers, "source")
        .withColumns(
            {
                "day": day_of("scraped_at"),
                "hour": F.hour("scraped_at"),
                "region": F.when(is_known_region(), F.col("region")),
            }
        )
        .groupBy(ACTIVITY_KEY)
        .agg(
            F.min("scraped_at").alias("first_at"),
            F.max("scraped_at").alias("last_at"),
            F.count("*").alias("offers"),
        )
    )


def crawl_sessions(activity: DataFrame) -> DataFrame:
    """Sessionize `aggregate_hourly_activity` output. A source's window has one row per hour, regardless of volume."""
    hour_keys = ["source", "day", "hour"]
    source_window = Window.partitionBy("source").orderBy("day", "hour")
    is_new_session = F.col("first_at") > F.lag("last_at").over(source_window) + F.expr(
        _SESSION_GAP
    )
    session_ids = (
        activity.groupBy(hour_keys)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("paused", is_new_session)
        .select(*hour_keys, F.count_if("paused").over(source_window).alias("session"))
    )
    return (
        activity.join(session_ids, hour_keys)
        .groupBy("source", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("offers").alias("offers"),
            F.count_distinct("region").alias("regions"),
        )
        .drop("session")
    )


def find_affected_sessions(
    sessions: DataFrame, changed_activity: DataFrame
) -> DataFrame:
    """Find the sessions that `changed_activity` may extend or merge: those overlapping any day within an hour of it."""
    time_bounds = [
        F.col("first_at") - F.expr(_SESSION_GAP),
        F.col("last_at") + F.expr(_SESSION_GAP),
    ]
    affected_days = changed_activity.select(
        "source",
        F.explode(F.array(*[bound.cast("date") for bound in time_bounds])).alias("day"),
    ).distinct()
    return (
        _explode_session_days(sessions)
        .join(affected_days, ["source", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def get_affected_activity(
    activity: DataFrame, sessions: DataFrame, changed_activity: DataFrame
) -> DataFrame:
    """Return the deduplicated union of `changed_activity` and the activity rows that belong to `sessions`."""
    session_days = _explode_session_days(
        sessions.select("source", "session_start", "session_end")
    )
    is_in_session = F.col("first_at").between(
        F.col("session_start"), F.col("session_end")
    )
    return (
        activity.join(session_days, ["source", "day"])
        .filter(is_in_session)
        .select(changed_activity.columns)
        .union(changed_activity)
        .distinct()
    )


def _explode_session_days(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "day", F.explode(F.sequence(day_of("session_start"), day_of("session_end")))
    )

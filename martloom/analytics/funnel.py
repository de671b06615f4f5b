"""Conversion funnel: session progress from product page to checkout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize_as_table
from martloom.functions.labels import first_matching_label
from martloom.functions.times import truncate_to_day, seconds_between, time_bucket_index
from martloom.operators.joins import lookup_join, union_all
from martloom.streaming.sessions import SESSION_GAP, sessionize, page_views

_SESSION_KEY = ("visitor_id", "session_no")


def compute_daily_funnel(messages: DataFrame) -> DataFrame:
    """Count sessions by start date, and how many of them reached each funnel step in order.

    Page views are never sorted per visitor: sessions are built from time buckets, and each step is a minimum over
    view timestamps. Duplicate views affect neither, so messages need no deduplication.
    """
    path = F.col("path")
    steps = {
        "product": path.startswith("/p/"),
        "cart": path == "/cart",
        "checkout": path == "/checkout",
    }
    bucket = time_bucket_index("viewed_at", SESSION_GAP).alias("slot")
    step = first_matching_label(list(steps.items())).alias("step")
    views = materialize_as_table(
        page_views(messages, path="string").select(
            "visitor_id", bucket, "viewed_at", step
        )
    )
    time_bounds = F.min("viewed_at").alias("session_start"), F.max("viewed_at").alias(
        "session_end"
    )
    session_buckets = materialize_as_table(
        sessionize(views.groupBy("visitor_id", "slot").agg(*time_bounds), SESSION_GAP)
    )
    funnel_views = lookup_join(
        views.dropna(subset="step"), session_buckets, ["visitor_id", "slot"], "inner"
    )

    step_times = []
    for name in steps:
        eligible = funnel_views.filter(F.col("step") == name)
        if step_times:
            prev_step = step_times[-1]
            eligible = lookup_join(eligible, prev_step, _SESSION_KEY, "inner").filter(
                F.col("viewed_at") > F.col(prev_step.columns[-1])
            )
        step_times.append(
            eligible.groupBy(*_SESSION_KEY).agg(F.min("viewed_at").alias(name))
        )

    min_timestamps = (F.min(name).alias(name) for name in ("session_start", *steps))
    sessions = (
        union_all([session_buckets, *step_times])
        .groupBy(*_SESSION_KEY)
        .agg(*min_timestamps)
    )
    return sessions.groupBy(truncate_to_day("session_start").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        *(F.count(name).alias(f"{name}_sessions") for name in steps),
        F.avg(
            seconds_between(F.col("product"), F.col("checkout")).cast("double")
        ).alias("mean_seconds_to_checkout"),
    )

"""Series of queries that many users go through within a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.session import stored


def session_steps(records: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """(user_id, session, place, query): each session's searches in order, a repeated query only once in a row.

    ``session`` is the time the session starts, and ``place`` orders the
    searches of a user.  Equal searches of one second are one, so repeated and
    re-sent lines change nothing.  Searches are put in order within each hour of
    a user, and only the hours are then followed from one to the next, so the
    busiest user is spread over as many tasks as they have hours.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    at = L.query_timestamp(F.col("query_time"))
    timed = records.select("user_id", "query_time", "query").distinct()
    timed = timed.select("user_id", at.alias("at"), "query").where(F.col("at").isNotNull())
    # Several steps below start from these searches; stored, the log is read and cut into fields once.
    timed = stored(timed.withColumn("hour", F.floor(L.epoch_seconds(F.col("at")) / 3600)), "timed-searches")
    # Stated here, the filters of the join below are the same for both of its sides, which then share one shuffle.
    timed = timed.where(F.col("user_id").isNotNull() & F.col("hour").isNotNull())

    def near(at: Column, before: Column) -> Column:
        return F.coalesce(at - before <= L.minutes(gap_minutes), F.lit(False))

    in_hour = Window.partitionBy("user_id", "hour").orderBy("at", "query")
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    search = F.struct("at", "query")
    followed = timed.withColumns(
        {
            "number": F.row_number().over(in_hour),
            "before_at": F.lag("at").over(in_hour),
            "before_query": F.lag("query").over(in_hour),
        }
    )
    close = near(F.col("at"), F.col("before_at"))
    opens = F.when((F.col("number") > 1) & ~close, F.col("at"))
    followed = followed.withColumn("opened", F.last(opens, ignorenulls=True).over(in_hour))

    # Only the first search of an hour depends on the hours before it.
    hours = followed.groupBy("user_id", "hour").agg(
        F.min(search).alias("first"), F.max(search).alias("last"), F.max("opened").alias("reopened")
    )
    hours = hours.withColumn("earlier", F.lag("last").over(by_hour))
    continued = near(F.col("first.at"), F.col("earlier.at"))
    newest = F.coalesce("reopened", F.when(~continued, F.col("first.at")))
    carried = F.last(newest, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(
        "user_id",
        "hour",
        F.when(continued, carried).otherwise(F.col("first.at")).alias("session"),
        (continued & (F.col("earlier.query") == F.col("first.query"))).alias("repeated"),
    )
    same = F.when(F.col("number") == 1, F.col("repeated")).otherwise(close & (F.col("before_query") == F.col("query")))
    return followed.join(hours, ["user_id", "hour"]).where(~same).select(
        "user_id",
        F.coalesce("opened", "session").alias("session"),
        (F.col("hour") * 2**32 + F.col("number")).alias("place"),
        "query",
    )


def _crowded_from(sizes: DataFrame, min_users: int) -> int:
    """The number of steps above which a session is crowded.

    Fewer than ``min_users`` users have sessions with more steps than that, so
    every frequent sequence is also in a session that is not crowded.
    """
    largest = sizes.groupBy("user_id").agg(F.max("steps").alias("steps"))
    return largest.orderBy(F.col("steps").desc()).limit(min_users).agg(F.coalesce(F.min("steps"), F.lit(0))).first()[0]


def _next_places(held: DataFrame, steps: DataFrame) -> DataFrame:
    """``held`` with ``place`` moved on to the next step that has the sequence's last query.

    Steps and sequences are put in one order, last ones first, so each sequence
    meets its next step on the way and no pair of them is listed.
    """
    session = ["user_id", "session", "crowded"]
    both = held.select(*session, F.element_at("sequence", -1).alias("query"), "place", "sequence").union(
        steps.select(*session, "query", "place", F.lit(None).cast("array<string>"))
    )
    backwards = Window.partitionBy(*session, "query").orderBy(F.col("place").desc(), F.col("sequence").isNull())
    following = F.last(F.when(F.col("sequence").isNull(), F.col("place")), ignorenulls=True).over(backwards)
    return both.select(*session, "sequence", following.alias("place")).where(F.col("sequence").isNotNull())


def frequent_sequences(steps: DataFrame, min_users: int = 10) -> DataFrame:
    """Every sequence of two or more queries that sessions of at least ``min_users`` users contain.

    Sequences grow by one query at a time.  For each session that holds a
    sequence, only the earliest place where it can end is kept, because every
    longer sequence can be found from there.  A longer sequence is tried only
    if it is frequent without its first query, too.

    A session with very many steps holds far too many sequences to list.  The
    few users with the most crowded sessions cannot make a sequence frequent by
    themselves, so the other sessions show every sequence that can be frequent,
    and only those are looked up in the crowded ones.
    """
    if min_users < 1:
        raise ValueError("min_users must be at least 1")
    steps = stored(steps, "session-steps")
    users = steps.groupBy("query").agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= min_users)
    # Stored, the frequent queries are found once for both the sizes and the steps below.
    steps = stored(steps.join(users.select("query"), "query", "left_semi"), "steps-of-frequent-queries")
    sizes = stored(steps.groupBy("user_id", "session").agg(F.count(F.lit(1)).alias("steps")).where("steps > 1"), "session-sizes")
    crowded = (F.col("steps") > _crowded_from(sizes, min_users)).alias("crowded")
    steps = stored(steps.join(sizes.select("user_id", "session", crowded), ["user_id", "session"]), "frequent-steps")

    session = ["user_id", "session", "crowded"]
    # A query can still follow a place if its last step in the session comes later.
    ends = steps.groupBy(*session, "query").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    ends = stored(ends, "session-queries")
    lasts = ends.select(*session, F.col("query").alias("to"), "last")
    held = ends.select(*session, F.array("query").alias("sequence"), F.col("first").alias("place"))
    longer = F.concat("sequence", F.array("to")).alias("sequence")
    results = []
    while True:
        listed = held.where("NOT crowded").join(lasts, session).where("place < last").select(*session, longer, "place")
        if results:
            ending = F.slice("sequence", 2, len(results) + 1).alias("ending")
            known = results[-1].select(F.col("sequence").alias("ending"))
            listed = listed.withColumn("ending", ending).join(known, "ending", "left_semi").drop("ending")
        listed = stored(listed, "sequences")
        possible = listed.select(
            F.slice("sequence", 1, len(results) + 1).alias("sequence"), F.element_at("sequence", -1).alias("to")
        ).distinct()
        looked_up = held.where("crowded").join(possible, "sequence").join(lasts, [*session, "to"]).where("place < last")
        found = listed.union(stored(looked_up.select(*session, longer, "place"), "crowded-sequences"))
        counts = found.groupBy("sequence").agg(
            F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_sessions")
        )
        frequent = stored(counts.where(F.col("n_users") >= min_users), "frequent-sequences")
        results.append(frequent)
        if frequent.isEmpty():
            break
        held = stored(_next_places(found.join(frequent.select("sequence"), "sequence", "left_semi").select(*found.columns), steps), "held-sequences")
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    return every

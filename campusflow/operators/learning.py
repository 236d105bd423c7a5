"""Reports on how people learn and buy: retention, journeys, related courses, category trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date
from campusflow.operators.relay import COURSE_VIEWED

# Courses of one user that are paired with each other in one go.
PAIR_BLOCK = 256


def weekly_retention(lms_fact: DataFrame) -> DataFrame:
    """Of the users first active in a week, how many are active in each later week.

    Weeks start on Monday.  A user is reduced to the set of their active weeks before any
    shuffle, so that very active users weigh no more than others.
    """
    week = F.date_trunc("week", "date_key").cast("date")
    users = (lms_fact.where("user_id is not null and date_key is not null")
             .groupBy("user_id").agg(F.collect_set(week).alias("weeks")))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7)
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("users"))
    cohort = F.max("users").over(Window.partitionBy("cohort_week"))  # all are active in their first week
    return (counts.withColumn("cohort_users", cohort)
            .withColumn("share", F.col("users") / F.col("cohort_users")))


def purchase_journey(payment_fact: DataFrame, lms_fact: DataFrame) -> DataFrame:
    """For each purchase, the buyer's earlier looks at the course and its discussions.

    A look counts once for its second, however often it was delivered.  Looks are counted up
    to each purchase within its day, and whole days before it are added from one row a day,
    so that no purchase meets every look.
    """
    purchases = payment_fact.select("stripe_event_id", "user_id", "course_id",
                                    F.col("created_at").alias("at"))
    kinds = F.array_compact(F.array(
        F.when(F.col("eventname") == COURSE_VIEWED, F.struct(
            F.lit(True).alias("course"), F.lit(None).cast("bigint").alias("discussion"))),
        F.when(F.col("discussion_id").isNotNull(), F.struct(
            F.lit(False).alias("course"), F.col("discussion_id").alias("discussion")))))
    buyers = purchases.select("user_id", "course_id").distinct()
    looks = (lms_fact.where("created_at is not null").join(buyers, ["user_id", "course_id"], "left_semi")
             .select("user_id", "course_id", F.col("created_at").alias("at"), F.explode(kinds).alias("look"))
             .distinct())
    line = (looks.withColumn("stripe_event_id", F.lit(None).cast("string")).withColumn("bought", F.lit(False))
            .unionByName(purchases.where("user_id is not null and course_id is not null and at is not null")
                         .withColumn("bought", F.lit(True)), allowMissingColumns=True)
            .withColumn("day", utc_date(F.col("at"))))
    seen = F.when(~F.col("bought"), F.col("at"))
    figures = {"course_views": F.count(F.when(F.col("look.course"), 1)),
               "discussion_views": F.count("look.discussion"),
               "first_look_at": F.min(seen), "last_look_at": F.max(seen)}
    place = ["user_id", "course_id", "day"]
    today = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*place[:2]).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"course_views": F.sum, "discussion_views": F.sum, "first_look_at": F.min, "last_look_at": F.max}
    days = line.groupBy(*place).agg(*(x.alias(name) for name, x in figures.items())).select(
        *place, *(merge[name](name).over(before).alias(f"old_{name}") for name in figures))
    bought = (line.select("*", *(x.over(today).alias(name) for name, x in figures.items()))
              .where("bought").join(days, place)
              .select(F.col("stripe_event_id").alias("bought_id"),
                      *((F.col(x) + F.coalesce(f"old_{x}", F.lit(0))).alias(x)
                        for x in ("course_views", "discussion_views")),
                      F.least("first_look_at", "old_first_look_at").alias("first_look_at"),
                      F.greatest("last_look_at", "old_last_look_at").alias("last_look_at")))
    same = F.col("stripe_event_id").eqNullSafe(F.col("bought_id"))  # a payment may lack its id
    return purchases.join(bought, same, "left").select(
        "stripe_event_id", "user_id", "course_id", F.col("at").alias("purchased_at"),
        F.coalesce("course_views", F.lit(0)).alias("course_views"),
        F.coalesce("discussion_views", F.lit(0)).alias("discussion_views"),
        "first_look_at", "last_look_at",
        F.expr("timestampdiff(SECOND, first_look_at, at)").alias("seconds_to_buy"))


def related_courses(lms_fact: DataFrame, dim_course: DataFrame, k: int = 10) -> DataFrame:
    """For each course the ``k`` others whose viewers overlap most with its own.

    Similarity is the number of common viewers over that of viewers of either.  Courses are
    paired within each user; the pairs of a user with very many courses are dealt out in
    blocks, and equal pairs are added up before the shuffle.
    """
    views = (lms_fact.where((F.col("eventname") == COURSE_VIEWED) & F.col("user_id").isNotNull())
             .join(dim_course.select("course_id"), "course_id", "left_semi")
             .select("user_id", "course_id").distinct())
    blocks = views.groupBy("user_id").agg(F.ceil(F.count("*") / PAIR_BLOCK).alias("blocks"))
    placed = views.join(blocks, "user_id")
    left = placed.select("user_id", F.col("course_id").alias("a"),
                         F.pmod(F.xxhash64("course_id"), "blocks").alias("block"))
    right = placed.select("user_id", F.col("course_id").alias("b"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    shared = (left.join(right, ["user_id", "block"]).where("a < b")
              .groupBy("a", "b").agg(F.count("*").alias("shared_viewers")))
    viewers = views.groupBy("course_id").agg(F.count("*").alias("n"))
    pairs = (shared.join(viewers.select(F.col("course_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(viewers.select(F.col("course_id").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("shared_viewers") / F.expr("n_a + n_b - shared_viewers")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("course_id"), F.col("b").alias("related_course_id")),
        F.struct(F.col("b").alias("course_id"), F.col("a").alias("related_course_id")))).alias("p"),
        "shared_viewers", "similarity").select("p.*", "shared_viewers", "similarity")
    order = Window.partitionBy("course_id").orderBy(
        F.desc("similarity"), F.desc("shared_viewers"), "related_course_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("course_id", F.col("rank").cast("bigint").alias("rank"), "related_course_id",
                    "shared_viewers", "similarity"))


def category_branches(categories: DataFrame, folder: str) -> DataFrame:
    """Every category with each category of its branch: itself and all below it.

    ``categories`` has ``category_id`` and ``parent``; the result ``top`` and ``category_id``.
    Known ways up are joined with each other until no pair is new, so the number of rounds
    follows the logarithm of the depth and loops end.  Rounds are written to ``folder``.
    """
    spark = categories.sparkSession
    ids = categories.select("category_id").where("category_id is not null").distinct()
    parents = (categories.where("parent <> 0").select("category_id", F.col("parent").alias("top"))
               .join(ids.select(F.col("category_id").alias("top")), "top", "left_semi"))
    pairs = ids.select(F.col("category_id").alias("top"), "category_id").union(
        parents.select("top", "category_id")).distinct()
    size, step = -1, 0
    while True:
        pairs.write.parquet(f"{folder}/{step}")
        pairs = spark.read.parquet(f"{folder}/{step}")
        last, size = size, pairs.count()
        if size == last:
            return pairs
        upper = pairs.select("top", F.col("category_id").alias("middle"))
        lower = pairs.select(F.col("top").alias("middle"), "category_id")
        pairs, step = upper.join(lower, "middle").select("top", "category_id").distinct(), step + 1


def category_rollup(dim_category: DataFrame, branches: DataFrame, stg_course: DataFrame,
                    lms_fact: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Courses, activity and purchases of each category with all categories below it.

    Facts are counted by category and user before they meet the tree; a user counts once in
    each branch.
    """
    def rolled(fact: DataFrame, rows: str, users: str) -> DataFrame:
        counted = fact.groupBy("category_id", "user_id").agg(F.count("*").alias("n"))
        return counted.join(branches, "category_id").groupBy("top").agg(
            F.sum("n").alias(rows), F.count_distinct("user_id").alias(users))

    courses = (stg_course.groupBy(F.col("category").alias("category_id")).agg(F.count("*").alias("n"))
               .join(branches, "category_id").groupBy("top").agg(F.sum("n").alias("courses")))
    sizes = branches.groupBy("top").agg((F.count("*") - 1).alias("subcategories"))
    out = dim_category.select("category_id", "category_name", F.col("category_id").alias("top"))
    for part in (sizes, courses, rolled(lms_fact, "events", "users"),
                 rolled(payment_fact, "payments", "buyers")):
        out = out.join(part, "top", "left")
    return out.drop("top").fillna(0, ["subcategories", "courses", "events", "users", "payments", "buyers"])


def active_user_bits(activity: DataFrame) -> DataFrame:
    """Daily summaries of who was active: ``date_key, bucket, users``, a bitmap for each 32,768
    user ids.  Bitmaps of several days combine to their distinct users."""
    known = activity.filter(F.col("user_id").isNotNull() & F.col("date_key").isNotNull())
    return (known.groupBy("date_key", F.bitmap_bucket_number("user_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))


def add_active_days(activity: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``activity``; those of other days stay."""
    (active_user_bits(activity).repartition("date_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(path))


def active_user_trend(summaries: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Distinct users of each active day and of the ``week`` and ``month`` days that end with it,
    and ``stickiness``, the share of the month's users who came on the day."""
    days = summaries.select(F.col("date_key").alias("day")).distinct()
    until = summaries.select("bucket", "users", "date_key", F.explode(F.sequence(
        "date_key", F.date_add("date_key", month - 1))).alias("day")).join(days, "day", "left_semi")
    age = F.datediff("day", "date_key")
    merged = until.groupBy("day", "bucket").agg(
        *(F.bitmap_or_agg(F.when(age < n, F.col("users")).otherwise(F.lit(b""))).alias(name)
          for name, n in (("day_users", 1), ("week_users", week), ("month_users", month))))
    counted = merged.groupBy(F.col("day").alias("date_key")).agg(
        *(F.sum(F.bitmap_count(x)).alias(x) for x in ("day_users", "week_users", "month_users")))
    return counted.withColumn("stickiness", F.col("day_users") / F.col("month_users"))

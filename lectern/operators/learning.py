"""Models learned from the viewing and subtitle tables: topic clusters of
courses and viewer segments (Spark ML k-means), an early completion
predictor (Spark ML logistic regression) and co-viewing course
recommendations. Features are built with DataFrame expressions; fitting and
scoring use Spark ML's distributed estimators."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import seconds_between
from lectern.session import stored


def hashed_tfidf_vectors(counts: DataFrame, dim: int = 2048) -> DataFrame:
    """(course_id, features): L2-normalised tf-idf over hashed word slots.
    Input (course_id, word, n). Each course's vector is assembled from its
    own (slot, weight) pairs, so no row holds more than one course's
    distinct words."""
    n_courses = counts.select("course_id").distinct().count()
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    totals = counts.groupBy("course_id").agg(F.sum("n").alias("_total"))
    weighted = (counts.join(df, "word").join(totals, "course_id")
                .select("course_id", F.pmod(F.xxhash64("word"), F.lit(dim)).cast("int").alias("_slot"),
                        (F.col("n") / F.col("_total") *
                         F.log((F.lit(float(n_courses)) + 1) / (F.col("_df") + 1))).alias("_w")))
    slots = weighted.groupBy("course_id", "_slot").agg(F.sum("_w").alias("_w"))
    per_course = slots.groupBy("course_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_w"))).alias("_m"),
        F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)) /
                        F.when(F.col("_norm") > 0, F.col("_norm")).otherwise(F.lit(1.0)))
    return per_course.select("course_id", array_to_vector(dense).alias("features"))


def topic_clusters(counts: DataFrame, k: int = 8, dim: int = 2048, seed: int = 7,
                   top_words: int = 5) -> DataFrame:
    """Cluster courses by their normalised tf-idf vectors with k-means
    (k-means++ init); report each course's topic and the topic's most
    weighted words (summed occurrence share over its courses)."""
    vectors = hashed_tfidf_vectors(counts, dim).cache()
    n = vectors.count()
    if n == 0:
        vectors.unpersist()
        return counts.sparkSession.createDataFrame(
            [], "course_id bigint, topic int, topic_size bigint, topic_words array<string>")
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="topic").fit(vectors)
    vectors.unpersist()
    topics = model.transform(vectors).select("course_id", F.col("topic").cast("int"))
    share = counts.join(counts.groupBy("course_id").agg(F.sum("n").alias("_t")), "course_id") \
        .select("course_id", "word", (F.col("n") / F.col("_t")).alias("_s"))
    words = (share.join(topics, "course_id").groupBy("topic", "word").agg(F.sum("_s").alias("_s")))
    w = Window.partitionBy("topic").orderBy(F.desc("_s"), "word")
    labels = (words.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_words)
              .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("_r", "word"))).alias("_l"))
              .select("topic", F.transform("_l", lambda x: x["word"]).alias("topic_words")))
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_size"))
    return topics.join(sizes, "topic").join(labels, "topic", "left") \
        .select("course_id", "topic", "topic_size", "topic_words")


def viewer_features(plays: DataFrame, progress: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per user: plays, distinct courses, mean completion percent, courses
    over 90%, sessions, plays per session and mean session minutes."""
    p = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    c = progress.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses"), F.avg("percent").alias("mean_percent"),
        F.count(F.when(F.col("viewed") * 100 > F.col("total") * 90, 1)).alias("completed"))
    s = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("plays").alias("plays_per_session"),
        F.avg(seconds_between("session_end", "session_start") / 60).alias("session_minutes"))
    return (p.join(c, "user_id", "left").join(s, "user_id", "left")
            .fillna(0, ["courses", "mean_percent", "completed", "sessions", "plays_per_session",
                        "session_minutes"]))


SEGMENT_FEATURES = ["plays", "courses", "mean_percent", "completed", "sessions", "plays_per_session",
                    "session_minutes"]


def segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments over standardised, log-scaled engagement features.

    The features are read several times, to scale, fit and assign, so they are stored first."""
    features = stored(features, "viewer-features")
    logged = features.select("user_id", *SEGMENT_FEATURES,
                             *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in SEGMENT_FEATURES])
    assembled = VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="_raw") \
        .transform(logged)
    if assembled.limit(1).count() == 0:
        return features.sparkSession.createDataFrame(
            [], "user_id bigint, segment int, " + ", ".join(f"{c} double" for c in SEGMENT_FEATURES))
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled).cache()
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_x", predictionCol="segment").fit(scaled)
    scaled.unpersist()
    return model.transform(scaled).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def early_play_features(plays: DataFrame, chapters: DataFrame, first_plays: int = 3) -> DataFrame:
    """Per (course, user): features of the first ``first_plays`` plays (by
    time, resent rows once) of the course -- distinct chapters, their share of the course,
    whether the first play was the course's first chapter, hours spanned --
    and the label: final completion over 90 percent."""
    cc = chapters.select("chapter_id", "course_id")
    first_chapter = chapters.groupBy("course_id").agg(F.min("chapter_id").alias("_first_chapter"),
                                                      F.count(F.lit(1)).alias("total"))
    v = (plays.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull() &
                     F.col("viewed_at").isNotNull())
         .select("user_id", "chapter_id", "viewed_at").distinct().join(cc, "chapter_id"))
    w = Window.partitionBy("course_id", "user_id").orderBy("viewed_at", "chapter_id")
    early = v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= first_plays)
    feats = early.groupBy("course_id", "user_id").agg(
        F.count_distinct("chapter_id").alias("early_chapters"),
        F.min_by("chapter_id", "_r").alias("_opening"),
        (seconds_between(F.max("viewed_at"), F.min("viewed_at")) / 3600).alias("early_hours"))
    final = (v.select("course_id", "user_id", "chapter_id").distinct()
             .groupBy("course_id", "user_id").agg(F.count(F.lit(1)).alias("viewed")))
    return (feats.join(first_chapter, "course_id").join(final, ["course_id", "user_id"])
            .select("course_id", "user_id", "early_chapters",
                    (F.col("early_chapters") / F.col("total")).alias("early_share"),
                    (F.col("_opening") == F.col("_first_chapter")).cast("double").alias("starts_at_first"),
                    "early_hours", F.log1p(F.col("total").cast("double")).alias("log_total"),
                    (F.col("viewed") * 100 > F.col("total") * 90).cast("double").alias("label")))


PREDICTOR_FEATURES = ["early_chapters", "early_share", "starts_at_first", "early_hours", "log_total"]


def completion_model(features: DataFrame, folds: int = 3) -> DataFrame:
    """Whether each user completes each course: (course_id, user_id, probability,
    predicted, actual).

    Every user is scored by a logistic regression that was fitted on the users of
    the other folds. Completions are rare, so both outcomes weigh the same in the
    fit; a probability of one half is then the point where the two are as likely
    to be found."""
    assembler = VectorAssembler(inputCols=PREDICTOR_FEATURES, outputCol="features")
    rows = stored(features.withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(folds))), "early-plays")
    scored = []
    for fold in range(folds):
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        if len(sizes) < 2:
            # one outcome only (or no rows): nothing to learn; predict that outcome
            part = test.withColumn("p", F.lit(float(max(sizes, default=0.0))))
        else:
            weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0])
            weighted = train.withColumn("weight", weight * sum(sizes.values()) / 2)
            model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50,
                                       regParam=0.01).fit(assembler.transform(weighted))
            part = model.transform(assembler.transform(test)).withColumn(
                "p", vector_to_array("probability")[1])
        scored.append(part.select("course_id", "user_id", F.col("p").alias("probability"),
                                  (F.col("p") > 0.5).cast("int").alias("predicted"),
                                  F.col("label").cast("int").alias("actual")))
    return reduce(DataFrame.union, scored)


def recommend_courses(progress: DataFrame, k: int = 5, listed: int = 100) -> DataFrame:
    """Top ``k`` courses each viewer has not started, scored by co-viewing:
    a candidate's score is the number of other viewers it shares with each
    of the user's started courses, summed (item-to-item collaborative
    filtering).

    Most candidates cannot reach the top, so they are not scored. First only the
    ``listed`` strongest links of each course are summed. What a candidate may
    gain from weaker links is at most the next link of each course. The
    candidates that may still be among the best are then scored with all links.
    Viewers for whom a course outside the lists may be among them get longer lists."""
    from lectern.operators.pairs import pair_sums
    started = stored(progress.select("user_id", "course_id").distinct(), "started-courses")
    shared = stored(pair_sums(started, "user_id", "course_id").withColumnRenamed("total", "shared"), "shared-viewers")
    links = (shared.select(F.col("course_id_a").alias("source"), F.col("course_id_b").alias("course_id"), "shared")
             .unionByName(shared.select(F.col("course_id_b").alias("source"),
                                        F.col("course_id_a").alias("course_id"), "shared")))
    viewers = started.groupBy("course_id").agg(F.count(F.lit(1)).alias("viewers"))
    strongest = Window.partitionBy("source").orderBy(F.desc("shared"), F.desc("viewers"), "course_id")
    by_user = Window.partitionBy("user_id")
    sources = started.withColumnRenamed("course_id", "source")
    waiting, found = sources, []
    while not waiting.isEmpty():
        lists = stored(links.join(waiting.select("source").distinct(), "source", "left_semi")
                       .join(viewers, "course_id").withColumn("place", F.row_number().over(strongest))
                       .where(F.col("place") <= listed + 1).drop("viewers"), "strongest-links")
        weaker = lists.where(F.col("place") == listed + 1).select("source", F.col("shared").alias("weaker"))
        mine = waiting.join(weaker, "source", "left").fillna(0, ["weaker"])
        outside = mine.groupBy("user_id").agg(F.sum("weaker").alias("outside"))
        sums = (mine.join(lists.where(F.col("place") <= listed), "source").groupBy("user_id", "course_id")
                .agg(F.sum("shared").alias("least"), F.sum("weaker").alias("counted"))
                .join(started, ["user_id", "course_id"], "left_anti").join(outside, "user_id")
                .withColumn("rank", F.row_number().over(by_user.orderBy(F.desc("least"))))
                .withColumn("bar", F.coalesce(F.max(F.when(F.col("rank") == k, F.col("least"))).over(by_user),
                                              F.lit(0))))
        candidates = stored(
            sums.where(((F.col("outside") == 0) | (F.col("bar") > F.col("outside")))
                       & (F.col("least") + F.col("outside") - F.col("counted") >= F.col("bar")))
            .select("user_id", "course_id"), "candidate-courses")
        found.append(candidates)
        open_users = outside.where("outside > 0").join(candidates, "user_id", "left_anti")
        waiting = stored(waiting.join(open_users, "user_id", "left_semi"), "open-viewers")
        listed *= 8
    candidates = reduce(DataFrame.union, found, started.limit(0))
    scores = (candidates.join(sources, "user_id").join(links, ["source", "course_id"])
              .groupBy("user_id", "course_id").agg(F.sum("shared").cast("double").alias("score")))
    best = by_user.orderBy(F.desc("score"), "course_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "course_id", "score"))

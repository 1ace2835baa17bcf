"""Contact scoring learned from past dialer outcomes.

Both scores are Beta-binomial estimates: a phone's own effective-contact rate shrunk toward
the rate of similar calls (same line type and, for hours, the same hour of day) with a
prior strength `m`, which counts like that many calls. A phone with few calls takes the group's rate; a phone with many calls
takes its own. Everything is grouped aggregation plus joins to small per-group tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.plans import feedback as fb
from outreach.plans.portfolio import one_row_per_account, read_portfolio, valid_phone_array


#: As many calls the rate of all calls counts for in the rate of a line type and stage.
GROUP_SUPPORT = 50.0


def scored_calls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct calls that name a phone: account, phone, line type, time, hour and outcome."""
    calls = fb.distinct_decoded_calls(spark, base)
    return calls.select(
        tx.campaign_account("source_id").alias("account"),
        ph.clean_phone("phone_number").alias("phone"),
        F.col("line_type"), F.col("call_time"), F.hour("call_time").alias("hour"),
        F.col("effective").cast("int").alias("hit"),
    ).where(F.col("phone") != "")


def propensity_from(calls: DataFrame, stages: DataFrame | None = None, m: float | None = None,
                    known: DataFrame | None = None) -> DataFrame:
    """Score per (account, phone): smoothed chance that the next call is effective.

    The prior is the effective rate of calls of the same line type (and portfolio stage when
    `stages` maps accounts to stages), itself shrunk toward the rate of all calls as if by
    `GROUP_SUPPORT` calls. Without `m` its strength is learned: the more the phones of a group
    differ beyond chance, the more a phone's own record counts. `known` adds phones (account,
    phone, line_type) that may never have been called: they take the prior.
    """
    group_cols = ["line_type"] if stages is None else ["line_type", "stage"]
    if known is not None:
        calls = calls.select("account", "phone", "line_type", "hit").unionByName(
            known.withColumn("hit", F.lit(None).cast("int")))
    # Calls are summed per phone first, so an account with a large share of them joins as few rows.
    per = calls.groupBy("account", "phone", "line_type").agg(
        F.count("hit").alias("calls"), F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("effective_calls"))
    if stages is not None:
        per = per.join(stages, "account", "left")
    n, k = F.col("calls").cast("double"), F.col("effective_calls").cast("double")
    groups = per.groupBy(*group_cols).agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * n).alias("nn"),
                                          F.sum(n * k).alias("nk"), F.sum(k * k).alias("kk"))
    # One row per line type and stage: small enough for one window over all of them.
    everywhere = Window.partitionBy(F.lit(0))
    overall = F.coalesce(F.try_divide(F.sum("k").over(everywhere), F.sum("n").over(everywhere)), F.lit(0.0))
    rated = groups.withColumn("rate", (F.col("k") + GROUP_SUPPORT * overall) / (F.col("n") + GROUP_SUPPORT))
    # Moments: the spread of hits around n x rate is that of independent calls, rate x (1 - rate) x n,
    # plus the share `alike` of rate x (1 - rate) x n x (n - 1) that calls to one phone have in common.
    rate, chance = F.col("rate"), F.col("rate") * (1 - F.col("rate"))
    spread = F.sum(F.col("kk") - 2 * rate * F.col("nk") + rate * rate * F.col("nn")).over(everywhere)
    alike = F.try_divide(spread - F.sum(chance * F.col("n")).over(everywhere),
                         F.sum(chance * (F.col("nn") - F.col("n"))).over(everywhere))
    alike = F.greatest(F.least(F.coalesce(alike, F.lit(0.0)), F.lit(0.5)), F.lit(1e-6))
    strength = F.lit(m) if m is not None else 1 / alike - 1
    prior = rated.select(*[F.col(c).alias(f"__{c}") for c in group_cols], rate.alias("prior_rate"), strength.alias("__m"))
    joined = per.join(prior, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group_cols]).select(
        "account", "phone", *group_cols, "calls", "effective_calls", "prior_rate", "__m")
    score = (F.col("effective_calls") + F.col("__m") * F.col("prior_rate")) / (F.col("calls") + F.col("__m"))
    return joined.withColumn("score", score).drop("__m")


def contact_propensity(spark: SparkSession, base: str, m: float | None = None) -> DataFrame:
    """Per account and phone, the chance that the next dialer call reaches an effective
    contact, from past calls shrunk toward calls of the same line type and stage. Covers every
    called phone and every valid phone of the portfolio."""
    portfolio = read_portfolio(spark, base)
    stages = one_row_per_account(portfolio).select(
        F.col("acct").alias("account"), F.lower(F.trim("marca")).alias("stage"))
    known = portfolio.select(tx.campaign_account("cuenta").alias("account"), F.explode(valid_phone_array()).alias("phone"))
    return propensity_from(scored_calls(spark, base), stages, m, known.withColumn("line_type", ph.line_type_label("phone")))


def best_hour_from(calls: DataFrame, m: float = 5.0, support: float = 50.0) -> DataFrame:
    """Per phone, the hour with the highest smoothed effective rate.

    Hours the phone was called use its own record shrunk toward the line type's rate at that
    hour; the line type's best hour is always a candidate, so a phone with little history
    gets what works for similar phones. An hour's rate is shrunk toward the line type's whole
    rate as if by `support` calls, so a few lucky calls do not set the hour for all. Calls
    without a readable time are left out. Ties go to the earlier hour.
    """
    calls = calls.where(F.col("hour").isNotNull())
    hours = calls.groupBy("line_type", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("k"))
    whole_day = Window.partitionBy("line_type")
    type_rate = F.sum("k").over(whole_day) / F.sum("n").over(whole_day)
    hour_prior = hours.select("line_type", "hour", (
        (F.col("k") + F.lit(support) * type_rate) / (F.col("n") + F.lit(support))).alias("prior_rate"))
    type_best = hour_prior.groupBy("line_type").agg(
        F.min(F.struct((F.lit(0) - F.col("prior_rate")).alias("k"), F.col("hour"), F.col("prior_rate"))).alias("b")
    ).select("line_type", F.col("b.hour").alias("hour"), F.col("b.prior_rate").alias("prior_rate"))
    per = calls.groupBy("phone", "line_type", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hit").alias("k"))
    own = per.join(hour_prior, ["line_type", "hour"]).select(
        "phone", "line_type", "hour", "n",
        ((F.col("k") + F.lit(m) * F.col("prior_rate")) / (F.col("n") + F.lit(m))).alias("score"))
    phones = calls.groupBy("phone", "line_type").agg(F.count(F.lit(1)).alias("calls"))
    fallback = phones.join(type_best, "line_type").select(
        "phone", "line_type", "hour", F.lit(0).cast("long").alias("n"), F.col("prior_rate").alias("score"))
    candidates = own.unionByName(fallback)
    best = candidates.groupBy("phone", "line_type").agg(
        F.min(F.struct((F.lit(0) - F.col("score")).alias("s"), F.col("hour"), F.col("n"))).alias("b"))
    return best.join(phones, ["phone", "line_type"]).select(
        "phone", "line_type", F.col("b.hour").alias("best_hour"), (F.lit(0) - F.col("b.s")).alias("score"),
        F.col("b.n").alias("calls_at_hour"), "calls")


def best_call_hour(spark: SparkSession, base: str, m: float = 5.0) -> DataFrame:
    """Recommended hour of day per phone for the next dialer call."""
    return best_hour_from(scored_calls(spark, base), m)


def holdout_log_loss(calls: DataFrame, cutoff: date, m: float | None = None) -> DataFrame:
    """Train on calls before `cutoff`, score calls from `cutoff` on, and compare the mean log
    loss of the propensity score with that of the training set's overall rate (`baseline`)."""
    cut = F.lit(cutoff.isoformat()).cast("date")
    train = calls.where(F.to_date("call_time") < cut)
    test = calls.where(F.to_date("call_time") >= cut)
    model = propensity_from(train, None, m).select("account", "phone", "line_type", "score")
    type_rate = train.groupBy("line_type").agg((F.sum("hit") / F.count(F.lit(1))).alias("type_rate"))
    overall = train.agg(F.avg("hit")).first()[0] or 0.0
    overall = min(max(overall, 1e-6), 1 - 1e-6)
    scored = test.join(F.broadcast(type_rate), "line_type", "left").join(model, ["account", "phone", "line_type"], "left")
    p = F.least(F.greatest(F.coalesce("score", "type_rate", F.lit(overall)), F.lit(1e-6)), F.lit(1 - 1e-6))
    hit = F.col("hit")

    def log_loss(prob):
        return -(hit * F.log(prob) + (F.lit(1) - hit) * F.log(F.lit(1) - prob))

    return scored.agg(F.avg(log_loss(p)).alias("model"), F.avg(log_loss(F.lit(overall))).alias("baseline"),
                      F.count(F.lit(1)).alias("n"))

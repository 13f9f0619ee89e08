"""Predict and explain each school's renewal probability from past contract outcomes.

To avoid target leakage, features use only what was known at the end of a term: the school's
profile, account mix and prior usage. The school master's current expiry date and the accounts'
``active`` and ``last_active`` fields reflect the outcome, so they are never read. For the same
reason the master is not cleaned here: two cleaning rules depend on the expiry date.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.text import first_match, map_labels
from schoolpulse.functions.timestamps import timestamp_column, utc_date
from schoolpulse.models import classifier
from schoolpulse.operators.activity import school_days, with_prior_totals
from schoolpulse.operators.ordering import with_global_row_number
from schoolpulse.operators.rollups import login_rollup, filter_school_users
from schoolpulse.operators.skew import lookup_join
from schoolpulse.rules import DEFAULT_RULES, DEGREE_LABELS, OTHER_DEGREE, Rules

_LOGIN_COUNTS = ("month_logins", "quarter_logins", "lifetime_logins")

# Model features, grouped into the factors reported to account managers. Correlated features share
# a factor because their coefficients offset each other and would be misleading individually.
FACTORS = {
    "logins": ("login_idleness", "quarter_days", *_LOGIN_COUNTS),
    "study": ("study_idleness", "quarter_lessons"),
    "accounts": ("accounts", "dummy_share", "teacher_share"),
    "tenure": ("tenure", "start_unknown"),
    "school_type": ("is_state", "is_private"),
    "education_level": tuple(f"degree_{degree_id}" for degree_id in DEGREE_LABELS),
}
FEATURES = tuple(feature for features in FACTORS.values() for feature in features)

MONTH_DAYS, QUARTER_DAYS = 30, 90
LONGEST_IDLE_DAYS, LONGEST_TENURE_DAYS = 365, 3650
# Imputed tenure for schools with no start date.
TYPICAL_TENURE_DAYS = 730
# Usage is normalized per this many non-dummy accounts so that it is not a proxy for school size.
ACCOUNTS_PER_UNIT = 10


def build_term_features(
    terms: DataFrame,
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add point-in-time ``FEATURES`` for each ``school_id`` and ``term_end`` in ``terms``.

    The ``usage`` struct holds the raw counts used in explanations. Terms with no matching school
    get the default feature values for missing data.
    """
    dated_terms = terms.withColumn("term_day", utc_date("term_end"))
    term_days = dated_terms.select("school_id", "term_day").dropna().distinct()
    profile = schools.select(
        F.col("id").alias("school_id"), "school_type", "degree_id", "active_date"
    )
    account_mix = (
        filter_school_users(users)
        .groupBy("school_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if("dummy").alias("dummies"),
            F.count_if(F.col("user_type_id").isin(*rules.teacher_types)).alias(
                "teachers"
            ),
        )
    )
    feature_inputs = (
        _usage_before(term_days, school_days(users, activity))
        .join(profile, "school_id", "left")
        .join(account_mix, "school_id", "left")
    )
    enriched_terms = lookup_join(
        dated_terms, feature_inputs, ["school_id", "term_day"], "left"
    )
    return enriched_terms.select(
        *terms.columns,
        F.struct("quarter_logins", "lifetime_logins", "quarter_lessons").alias("usage"),
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in _feature_columns().items()
        ),
    )


def _usage_before(term_days: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Compute usage before each term end by differencing running totals at three cutoffs."""
    day, offset = F.col("day"), F.col("back")
    events = daily_usage.withColumns(
        {
            "login_days": (F.col("logins") > 0).cast("int"),
            "last_login": F.when(F.col("logins") > 0, day),
            "last_lesson": F.when(F.col("lessons") > 0, day),
        }
    )
    cutoffs = term_days.withColumn(
        "back", F.explode(F.lit([0, MONTH_DAYS, QUARTER_DAYS]))
    )
    aggregations = dict.fromkeys(["logins", "lessons", "login_days"], F.sum)
    aggregations |= dict.fromkeys(["last_login", "last_lesson"], F.max)
    cutoff_totals = with_prior_totals(
        events,
        cutoffs.withColumn("day", F.col("term_day") - offset),
        ["school_id"],
        "day",
        aggregations,
    )

    def trailing_sum(num_days: int, name: str) -> Column:
        return sum_or_zero(
            F.when(offset == 0, F.col(name)).when(offset == num_days, -F.col(name))
        )

    return cutoff_totals.groupBy("school_id", "term_day").agg(
        trailing_sum(MONTH_DAYS, "logins").alias("month_logins"),
        trailing_sum(QUARTER_DAYS, "logins").alias("quarter_logins"),
        trailing_sum(QUARTER_DAYS, "login_days").alias("quarter_days"),
        trailing_sum(QUARTER_DAYS, "lessons").alias("quarter_lessons"),
        F.max("logins").alias("lifetime_logins"),
        F.max("last_login").alias("last_login"),
        F.max("last_lesson").alias("last_lesson"),
    )


def _feature_columns() -> dict[str, Column]:
    def log_idle_days(date_col: str) -> Column:
        return F.log1p(
            F.least(F.datediff("term_day", date_col) - 1, F.lit(LONGEST_IDLE_DAYS))
        )

    def log_usage_rate(count_col: str) -> Column:
        real_accounts = F.greatest(F.col("users") - F.col("dummies"), F.lit(1))
        return F.log1p(ACCOUNTS_PER_UNIT * F.col(count_col) / real_accounts)

    days = F.coalesce(
        F.datediff("term_day", utc_date("active_date")), F.lit(TYPICAL_TENURE_DAYS)
    )
    tenure = F.greatest(days, F.lit(0))
    return {
        "login_idleness": log_idle_days("last_login"),
        "quarter_days": F.log1p("quarter_days"),
        **{count_col: log_usage_rate(count_col) for count_col in _LOGIN_COUNTS},
        "study_idleness": log_idle_days("last_lesson"),
        "quarter_lessons": log_usage_rate("quarter_lessons"),
        "accounts": F.log1p("users"),
        "dummy_share": F.col("dummies") / F.col("users"),
        "teacher_share": F.col("teachers") / F.col("users"),
        "tenure": F.log1p(F.least(tenure, F.lit(LONGEST_TENURE_DAYS))),
        "start_unknown": F.isnull("active_date"),
        "is_state": F.col("school_type") == "B2G",
        "is_private": F.col("school_type") == "B2B",
        **{
            f"degree_{degree_id}": F.col("degree_id") == degree_id
            for degree_id in DEGREE_LABELS
        },
    }


def train(outcomes: DataFrame, cutoff: datetime, path: str) -> LogisticRegressionModel:
    """Train on labelled feature rows for terms that ended before ``cutoff`` and save the model."""
    train_df = outcomes.filter(F.col("term_end") < timestamp_column(cutoff))
    return classifier.train(train_df, FEATURES, "renewed", path)


def predict(model: LogisticRegressionModel, terms: DataFrame) -> DataFrame:
    """Add ``renew_probability`` to ``terms``, which must contain ``FEATURES``."""
    return classifier.predict(model, terms, FEATURES, "renew_probability")


def with_effects(model: LogisticRegressionModel, terms: DataFrame) -> DataFrame:
    """Score ``terms`` and add the ``effects`` of all factors, most negative first.

    An effect is a factor's contribution to the log-odds relative to the average school in
    ``terms``. The model is linear, so the effects sum to the total log-odds difference.
    """
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    means = terms.agg(
        *(F.zeroifnull(F.avg(name)).alias(name) for name in FEATURES)
    ).first()

    def factor_effect(factor: str) -> Column:
        contribution = sum(
            (F.col(name) - means[name]) * weights[name] for name in FACTORS[factor]
        )
        rounded = F.round(contribution, classifier.PROBABILITY_DECIMALS)
        return F.struct(rounded.alias("effect"), F.lit(factor).alias("factor"))

    return predict(model, terms).withColumn(
        "effects", F.sort_array(F.array(*map(factor_effect, FACTORS)))
    )


def explain(
    model: LogisticRegressionModel, terms: DataFrame, max_factors: int = 3
) -> DataFrame:
    """Return the factors that most reduce each school's renewal probability.

    ``log_odds_effect`` comes from ``with_effects``. ``probability_if_average`` is the probability
    with only that factor set to its mean, and ``evidence`` summarizes the school's values as text.
    A school with no negative effects gets one row with a null factor.
    """
    negative_effects = F.filter("effects", lambda x: x.effect < 0)
    probability = F.col("renew_probability")
    contribution = F.col("found")
    counterfactual = probability / (
        probability + (1 - probability) * F.exp(contribution.effect)
    )
    return (
        with_effects(model, terms)
        .select(
            "*",
            F.posexplode_outer(F.slice(negative_effects, 1, max_factors)).alias(
                "index", "found"
            ),
        )
        .select(
            "school_id",
            probability,
            (F.zeroifnull("index") + 1).alias("position"),
            contribution.factor.alias("factor"),
            contribution.effect.alias("log_odds_effect"),
            F.round(counterfactual, classifier.PROBABILITY_DECIMALS).alias(
                "probability_if_average"
            ),
            map_labels(contribution.factor, _describe_factors()).alias("evidence"),
        )
    )


def _describe_factors() -> dict[str, Column]:
    """Build a human-readable description of each factor's feature values."""

    def to_count(feature: str) -> Column:
        return F.rint(F.expm1(feature)).cast("long")

    def format_recency(event: str, recency_col: str) -> Column:
        message = F.format_string(f"Last {event} %d day(s) ago", to_count(recency_col))
        is_capped = to_count(recency_col) == LONGEST_IDLE_DAYS
        return F.when(is_capped, f"No {event} in the last year").otherwise(message)

    tenure_prefix = F.when(
        to_count("tenure") == LONGEST_TENURE_DAYS, "at least "
    ).otherwise("")
    types = [
        (F.col("is_state") > 0, "State school"),
        (F.col("is_private") > 0, "Private school"),
    ]
    levels = (
        (F.col(f"degree_{key}") > 0, label) for key, label in DEGREE_LABELS.items()
    )
    return {
        "logins": F.format_string(
            f"%s; %d in the last {QUARTER_DAYS} days, %d in all",
            format_recency("login", "login_idleness"),
            F.zeroifnull("usage.quarter_logins"),
            F.zeroifnull("usage.lifetime_logins"),
        ),
        "study": F.format_string(
            f"%s; %d in the last {QUARTER_DAYS} days",
            format_recency("study record", "study_idleness"),
            F.zeroifnull("usage.quarter_lessons"),
        ),
        "accounts": F.format_string(
            "%d account(s), %.0f%% placeholders and %.0f%% teachers",
            to_count("accounts"),
            F.col("dummy_share") * 100,
            F.col("teacher_share") * 100,
        ),
        "tenure": F.when(
            F.col("start_unknown") > 0, "Start of the contract unknown"
        ).otherwise(
            F.format_string(
                "Customer for %s%d day(s)", tenure_prefix, to_count("tenure")
            )
        ),
        "school_type": first_match(types, "Business type unknown"),
        "education_level": F.concat(F.lit("Level "), first_match(levels, OTHER_DEGREE)),
    }


def build_worklist(
    predictions: DataFrame,
    mart: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Rank contracts that expire soon by the expected number of users lost.

    The mart invalidates all of a school's logins if any is future-dated. Here only future-dated
    logins are dropped, because large schools are the most likely to have a device with clock skew.
    """
    is_future = (F.col("last_active") > timestamp_column(as_of)).eqNullSafe(True)
    user_counts = login_rollup(users, logins.filter(~is_future)).select(
        "school_id", "users_tracked"
    )
    tracked_users = F.zeroifnull("users_tracked")
    probability = F.col("renew_probability")
    contract_cols = ["school_id", "school_name", "days_to_expire", "churn_risk"]
    expiring = (
        mart.filter("renewal_risk_flag")
        .select(*contract_cols)
        .join(user_counts, "school_id", "left")
        .join(predictions.select("school_id", probability), "school_id")
        .select(*contract_cols, tracked_users.alias("users_with_logins"), probability)
        .withColumn(
            "users_at_risk", F.round((1 - probability) * F.col("users_with_logins"), 2)
        )
    )
    return with_global_row_number(
        expiring, [-F.col("users_at_risk"), "days_to_expire", "school_id"]
    )

"""Estimate the probability that a release revises a previously published figure.

Recent quarters are revised most often, and a total is revised whenever one of its members is.
Updates are therefore bucketed by quarter age and row type, and the model is each bucket's revision
rate. The buckets are few and fixed, and do not depend on quantities.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import timestamp_ntz_literal
from barrelbook.functions.labels import is_section_total, is_section_member
from barrelbook.functions.quantities import is_finite
from barrelbook.functions.quarters import date_to_quarter_index, index_of_key
from barrelbook.operators.timeline import Timeline, previous_row
from barrelbook.operators.versions import FIGURE_KEY, VERSION_ORDER, has_valid_key
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table

log = logging.getLogger(__name__)

# Age is capped at this many quarters; older quarters are all equally stable.
MAX_AGE = 24
NUM_ROW_TYPES = 3
# Pseudo-count used to smooth each bucket's rate towards the rate for its age, and that rate
# towards the overall rate.
PRIOR_WEIGHT = 20


def build_revision_examples(updates: DataFrame) -> DataFrame:
    """Build bucket features and a ``revised`` label for every update after a figure's first."""
    valid_updates = updates.filter(has_valid_key() & is_finite())
    valid_updates = valid_updates.select(*FIGURE_KEY, *VERSION_ORDER, "quantity")
    age = date_to_quarter_index("published_at") - index_of_key()
    timeline = Timeline(valid_updates, FIGURE_KEY, VERSION_ORDER)
    return (
        timeline.annotate(
            timeline.gathered(valid_updates).distinct(), before=previous_row("quantity")
        )
        .filter(F.isnotnull("before"))
        .select(
            *VERSION_ORDER,
            F.greatest(F.least(age, F.lit(MAX_AGE)), F.lit(0)).alias("age"),
            F.when(is_section_total(), 0)
            .when(is_section_member(), 1)
            .otherwise(2)
            .alias("kind"),
            (F.col("quantity") != F.col("before.quantity")).alias("revised"),
        )
    )


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit smoothed revision rates and return a column expression that scores an example's risk."""
    totals = (
        examples.rollup("age", "kind")
        .agg(F.count_if("revised"), F.count("*"))
        .collect()
    )
    counts = {
        (age, row_type): (revised, total) for age, row_type, revised, total in totals
    }

    def smoothed_rate(age: int | None, row_type: int | None, prior: float) -> float:
        revised, total = counts.get((age, row_type), (0, 0))
        return (revised + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)

    overall_rate = smoothed_rate(None, None, 0.5)
    rates = [
        smoothed_rate(age, row_type, smoothed_rate(age, None, overall_rate))
        for age in range(MAX_AGE + 1)
        for row_type in range(NUM_ROW_TYPES)
    ]
    return F.get(F.lit(rates), F.col("age") * NUM_ROW_TYPES + F.col("kind"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a revised example scores above an unrevised one.

    Ties count as half. The unpartitioned window only covers distinct risks, at most one per bucket.
    """
    revised = F.col("revised")
    unrevised = F.col("unrevised")
    counts_by_risk = scored.groupBy("risk").agg(
        F.count_if(revised).alias("revised"), F.count_if(~revised).alias("unrevised")
    )
    unrevised_below = F.sum(unrevised).over(Window.orderBy("risk")) - unrevised / 2
    total_pairs = F.sum(revised).cast("double") * F.sum(unrevised)
    concordant_pairs = counts_by_risk.withColumn("wins", revised * unrevised_below)
    return concordant_pairs.agg(F.try_divide(F.sum("wins"), total_pairs)).first()[0]


def score_holdout(updates: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on updates published before ``holdout_start`` and score those from then on."""
    is_holdout = F.col("published_at") >= timestamp_ntz_literal(holdout_start)
    examples = reliable_checkpoint(build_revision_examples(updates))
    risk = fit_risk_model(examples.filter(~is_holdout))
    scored = examples.filter(is_holdout).select(
        "update_id", "revised", risk.alias("risk")
    )
    log.info("Held-out area under the ROC curve: %s", area_under_roc(scored))
    return scored


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score revision risk for updates from July 2008 onwards, training on earlier updates."""
    return score_holdout(
        read_table(spark, data_dir, "balance_updates"), datetime(2008, 7, 1)
    )

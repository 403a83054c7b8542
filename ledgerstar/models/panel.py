"""Training data that shows each account as it was known at earlier month ends.

Time is counted in months back from the last day of history: ``age`` 0 is its month. A ``cutoff``
of 3 stands for the month end three months earlier, and only sees the postings that were both
dated and posted by then. So training rows are as incomplete as the rows that get scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgerstar.bank.snapshot import dated_through, posted_through
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import months_crossed
from ledgerstar.storage.scratch import stage

KNOWN_AT_CUTOFF = "known_since >= cutoff"


def history_through(ledger: DataFrame, day: date) -> DataFrame:
    """All that a model may learn from: the postings both dated and posted through ``day``."""
    return dated_through(posted_through(ledger, day), day)


def months_by_cutoff(
    ledger: DataFrame,
    month_end: date,
    cutoffs: Sequence[int],
    lookback: int,
    **measures: str,
) -> DataFrame:
    """History aggregated by account, ``age`` and ``known_since``, repeated for every ``cutoff``.

    Months more than ``lookback`` before the earliest cutoff are lumped together.
    """

    def age(day: str) -> str:
        months = months_crossed(day, f"DATE'{month_end}'")
        return f"least({months}, {max(cutoffs) + lookback})"

    known_on = "greatest(transaction_date, CAST(posted_at AS date))"
    return (
        history_through(ledger.filter("account_id IS NOT NULL"), month_end)
        .groupBy(
            "account_id",
            *named_exprs(age=age("transaction_date"), known_since=age(known_on)),
        )
        .agg(*named_exprs(**measures))
        .repartition("account_id")
        .selectExpr("*", f"explode(array({', '.join(map(str, cutoffs))})) AS cutoff")
    )


def known_sum(measure: str, first_lag: int, last_lag: int) -> str:
    """Aggregate: a measure's sum over some months before the cutoff, as known at the cutoff."""
    in_range = f"age - cutoff BETWEEN {first_lag} AND {last_lag}"
    return f"coalesce(sum(double({measure})) FILTER (WHERE {KNOWN_AT_CUTOFF} AND {in_range}), 0)"


def fit_and_score(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Learn the boolean ``label`` from earlier cutoffs; returns cutoff 0's ``probability``.

    Where history has seen only one outcome or none, its smoothed rate is the prediction.
    """
    staged = stage(
        panel.selectExpr("account_id", "cutoff", "double(label) AS label", *features),
        examples="count_if(cutoff > 0)",
        positives="count_if(cutoff > 0 AND label = 1)",
    )
    examples = staged.figures["examples"]
    positives = staged.figures["positives"]
    if positives in (0, examples):
        probability = f"{(positives + 1) / (examples + 2)}D"
    else:
        probability = _fit_logistic(staged.rows.filter("cutoff > 0"), features)
    return staged.rows.filter("cutoff = 0").selectExpr(
        "account_id", f"{probability} AS probability"
    )


def _fit_logistic(examples: DataFrame, features: Sequence[str]) -> str:
    """Fit a logistic regression, and return it as SQL so that scoring stays in generated code."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(vectors)
    weights = zip(features, model.coefficients, strict=True)
    log_odds = " + ".join(f"{name} * {weight}D" for name, weight in weights)
    return f"1 / (1 + exp(-({log_odds} + {model.intercept}D)))"

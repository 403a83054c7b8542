"""Account segmentation by usage pattern."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.bank.accounts import filter_known_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import aggregate_by_account_month
from ledgerstar.functions.columns import named_exprs
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import BankSources, open_sources
from ledgerstar.storage.scratch import stage

SEGMENT_FEATURES = ("ln(per_month)", "inflow_share", "atm_share")
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 30
# A run has converged once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.005


def usage_profiles(sources: BankSources) -> DataFrame:
    """Compute transactions per active month and inflow and ATM shares for each active account."""
    monthly_df = aggregate_by_account_month(
        with_atm_flag(sources.ledger.filter("amount <> 0"), sources),
        movements="count(*)",
        inflows="count_if(amount > 0)",
        withdrawals="count_if(amount < 0 AND is_atm)",
    )
    profiles = monthly_df.groupBy("account_id").agg(
        *named_exprs(
            per_month="sum(movements) / count(*)",
            inflow_share="sum(inflows) / sum(movements)",
            atm_share="sum(withdrawals) / sum(movements)",
        )
    )
    return filter_known_accounts(profiles, sources)


def cluster(df: DataFrame, features: Sequence[str], segments: int) -> DataFrame:
    """Add ``segment`` by running k-means on standardised ``features``, given as SQL expressions.

    Segments are numbered from 0, ordered by their centroid's first coordinate.
    """
    staged = stage(
        df,
        means=f"array({', '.join(f'avg({feature})' for feature in features)})",
        spreads=f"array({', '.join(f'stddev_pop({feature})' for feature in features)})",
    )
    if not any(staged.figures["spreads"]):
        return staged.rows.withColumn("segment", F.lit(0))
    stats = zip(
        features, staged.figures["means"], staged.figures["spreads"], strict=True
    )
    scaled_cols = [
        (F.expr(feature) - mean) / (stddev or 1.0) for feature, mean, stddev in stats
    ]
    vectors = staged.rows.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    k_means = partial(KMeans, k=segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    fit_jobs = [
        partial(k_means(seed=seed).fit, vectors) for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(df.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return best_model.transform(vectors).select(*df.columns, segment)


def segment_accounts(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts by transaction frequency, inflow share and ATM withdrawal share."""
    return cluster(
        usage_profiles(open_sources(spark, source_dir)), SEGMENT_FEATURES, segments
    )

"""Jobs that fit models on historical data, save them, and use them to score later data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from opslake.operators import firewall
from opslake.operators.metrics import count_anomalies, fit_baselines
from opslake.sinks.tables import Table


def find_anomalies(points: DataFrame, cutoff: datetime, baselines: Table) -> DataFrame:
    """Fit and save baselines on samples before ``cutoff``, then count anomalies in the rest."""
    measured_at = col("measured_at")
    stored_baselines = baselines.replace(
        fit_baselines(points.filter(measured_at < lit(cutoff)))
    )
    return count_anomalies(points.filter(measured_at >= lit(cutoff)), stored_baselines)


def score_firewall(request_log: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on the firewall's decisions before ``cutoff`` and score the later ones.

    ``folder`` must be new. The model is saved to ``folder/model`` and reloaded for scoring. The
    ``folder/quality`` table compares its log loss with that of a constant-probability baseline.
    """
    decisions = firewall.get_firewall_decisions(request_log).distinct()
    requested_at = col("requested_at")
    block_rate = firewall.train(
        decisions.filter(requested_at < lit(cutoff)), f"{folder}/model"
    )
    scored = firewall.score(
        decisions.filter(requested_at >= lit(cutoff)), f"{folder}/model"
    )
    quality = Table(request_log.sparkSession, f"{folder}/quality")
    quality.replace(firewall.compute_log_loss(scored, block_rate))
    return scored.select("request_id", "blocked", "block_probability")

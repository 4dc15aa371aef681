"""Fit the hospital score weights to the destinations that crews actually chose.

A crew is assumed to choose each hospital in range with a probability proportional to the exponential of its score
(McFadden's conditional logit). Newton's method maximizes the likelihood; each iteration is one Spark
aggregation that returns 21 numbers.

A zero duration is a routing service error, and its travel term would outweigh hundreds of valid ones. Such a
candidate stays in the choice set, with a fifth fitted coefficient in place of that term.
"""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import double
from geodispatch.operators.ranking import first_per_key
from geodispatch.plans.dispatch.scoring import Weights, current_profiles, score_terms
from geodispatch.plans.incidents.closures import get_latest_destinations
from geodispatch.plans.incidents.parsing import HAS_ID, load_live_incidents
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize

_TERMS = list(asdict(Weights()))
_IS_ZERO_DURATION = "(duration_sec <=> 0)"
_FEATURES = [
    f"if({_IS_ZERO_DURATION}, 0, travel_term)",
    *(f"{term}_term" for term in _TERMS[1:]),
    f"double({_IS_ZERO_DURATION})",
]
_FEATURE_PAIRS = list(combinations_with_replacement(range(len(_FEATURES)), 2))
_DEFAULT_WEIGHTS = np.array([*asdict(Weights()).values(), 1.0])
# A weak prior centred on the default weights keeps the fit finite when the data is sparse or perfectly separable.
_PRIOR_PRECISION = np.diag((10 * _DEFAULT_WEIGHTS) ** -2.0)
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-3
_IS_HOLDOUT = "pmod(xxhash64(msg_id), 5) = 0"


@dataclass(frozen=True)
class WeightFit:
    """Fitted weights, their standard errors, and the coefficient of the zero-duration indicator."""

    weights: Weights
    errors: Weights
    zero_duration_score: float


def build_observed_choices(
    incidents: DataFrame,
    closures: DataFrame,
    profiles: DataFrame,
    travel_times: DataFrame,
) -> DataFrame:
    """Return score terms per incident and hospital in range; ``chose`` flags the crew's last reported destination."""
    latest_incidents = first_per_key(
        incidents.where(HAS_ID), ["incident_id"], "msg_id DESC"
    )
    labeled_incidents = latest_incidents.join(
        get_latest_destinations(closures), "incident_id"
    )
    candidates = score_terms(labeled_incidents, profiles, travel_times).where(
        "facility_id IS NOT NULL"
    )
    term_columns = (f"{term}_term" for term in _TERMS)
    return candidates.selectExpr(
        "msg_id",
        "distance_m",
        "duration_sec",
        "facility_id = taken_to AS chose",
        *term_columns,
    )


def fit_weights(choices: DataFrame) -> WeightFit:
    """Fit the maximum a posteriori weights. Incidents whose destination is not a hospital in range are ignored."""
    weights = np.zeros(len(_FEATURES))
    log_posterior, gradient, neg_hessian = _compute_log_posterior(choices, weights)
    step = np.linalg.solve(neg_hessian, gradient)
    for _ in range(_MAX_ITERATIONS):
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            std_errors = np.sqrt(np.diag(np.linalg.inv(neg_hessian)))
            *fitted_weights, zero_duration_score = (weights + step).tolist()
            return WeightFit(
                Weights(*fitted_weights),
                Weights(*std_errors[:-1].tolist()),
                zero_duration_score,
            )
        trial = _compute_log_posterior(choices, weights + step)
        if trial[0] > log_posterior:
            weights, (log_posterior, gradient, neg_hessian) = weights + step, trial
            step = np.linalg.solve(neg_hessian, gradient)
        else:
            step = step / 2
    raise RuntimeError(f"The weights did not settle in {_MAX_ITERATIONS} steps.")


def _with_log_odds(
    choices: DataFrame, weights: Sequence[float], output_column: str
) -> DataFrame:
    """Add each candidate's log odds against its incident's best. They are never positive, so ``exp`` cannot overflow."""
    score = " + ".join(
        f"{double(weight)} * {feature}" for weight, feature in zip(weights, _FEATURES)
    )
    return choices.selectExpr(
        "*", f"{score} - max({score}) OVER (PARTITION BY msg_id) AS {output_column}"
    )


def _log_likelihood(log_odds_column: str) -> str:
    return f"max(if(chose, {log_odds_column}, NULL)) - ln(sum(exp({log_odds_column})))"


def _compute_log_posterior(
    choices: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log posterior, its gradient and its negative Hessian at ``weights``."""
    x = _FEATURES
    per_incident = (
        _with_log_odds(choices, weights, "odds")
        .groupBy("msg_id")
        .agg(
            F.expr(f"{_log_likelihood('odds')} AS fitness"),
            *(
                F.expr(f"max(if(chose, {feature}, NULL)) AS seen_{i}")
                for i, feature in enumerate(x)
            ),
            *(
                F.expr(f"sum(exp(odds) * {feature}) / sum(exp(odds)) AS mean_{i}")
                for i, feature in enumerate(x)
            ),
            *(
                F.expr(f"sum(exp(odds) * {x[i]} * {x[j]}) / sum(exp(odds)) AS m_{i}{j}")
                for i, j in _FEATURE_PAIRS
            ),
        )
    )
    sums = per_incident.where("seen_0 IS NOT NULL").selectExpr(
        "sum(fitness)",
        *(f"sum(seen_{i} - mean_{i})" for i in range(len(x))),
        *(f"sum(m_{i}{j} - mean_{i} * mean_{j})" for i, j in _FEATURE_PAIRS),
    )
    log_likelihood, *derivatives = (value or 0.0 for value in sums.first())
    neg_hessian = np.zeros_like(_PRIOR_PRECISION)
    for (i, j), value in zip(_FEATURE_PAIRS, derivatives[len(x) :]):
        neg_hessian[i, j] = neg_hessian[j, i] = value
    penalty_gradient = _PRIOR_PRECISION @ (weights - _DEFAULT_WEIGHTS)
    return (
        log_likelihood - penalty_gradient @ (weights - _DEFAULT_WEIGHTS) / 2,
        derivatives[: len(x)] - penalty_gradient,
        neg_hessian + _PRIOR_PRECISION,
    )


def evaluate_fit(fit: WeightFit, choices: DataFrame) -> DataFrame:
    """Return one row per weight, with metrics for how well the default and fitted weights predict ``choices``.

    Both are evaluated under the fitted model's specification, on all candidates and with the same zero-duration score.
    """
    weight_sets = {"default": Weights(), "fitted": fit.weights}
    for name, weights in weight_sets.items():
        choices = _with_log_odds(
            choices, [*astuple(weights), fit.zero_duration_score], f"{name}_odds"
        )
    per_incident = choices.groupBy("msg_id").agg(
        F.expr("any(chose) AS in_range"),
        *(
            F.expr(f"max(struct({name}_odds, -distance_m, chose)).chose AS {name}_hit")
            for name in weight_sets
        ),
        *(
            F.expr(f"{_log_likelihood(f'{name}_odds')} AS {name}_fitness")
            for name in weight_sets
        ),
    )
    metric_exprs = [
        *(f"avg(int({name}_hit)) AS {name}_hit_rate" for name in weight_sets),
        *(f"avg({name}_fitness) AS {name}_log_likelihood" for name in weight_sets),
    ]
    weights = ", ".join(
        f"struct('{term}' AS term, {double(default)} AS default_weight,"
        f" {double(getattr(fit.weights, term))} AS fitted_weight, {double(getattr(fit.errors, term))} AS std_error)"
        for term, default in zip(_TERMS, _DEFAULT_WEIGHTS)
    )
    return (
        per_incident.where("in_range")
        .selectExpr("count(*) AS n_held_out", *metric_exprs)
        .selectExpr(f"inline(array({weights}))", "*")
    )


def scoring_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four score weights to the crews' choices and evaluate them on a 20% holdout of the incidents.

    Returns one row per weight with its standard error, plus the top-1 hit rate and the mean log-likelihood of the
    crew's choice under both the default and the fitted weights.
    """
    closures, travel_times = (
        read_table(spark, data_dir, name)
        for name in ("incident_closures", "travel_times")
    )
    incidents = load_live_incidents(spark, data_dir)
    profiles = current_profiles(spark, data_dir)
    choices = materialize(
        build_observed_choices(incidents, closures, profiles, travel_times)
    )
    return evaluate_fit(
        fit_weights(choices.where(f"NOT {_IS_HOLDOUT}")), choices.where(_IS_HOLDOUT)
    )

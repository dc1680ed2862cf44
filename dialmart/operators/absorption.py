"""Absorption probabilities of an absorbing Markov chain."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.operators.joins import lookup_join, union_all
from dialmart.scratch import Workspace, materialise

_RESULT_SCHEMA = "state string, outcome string, probability double"


def absorption_probabilities(
    transitions: DataFrame, states_per_block: int = 1_000, tolerance: float = 1e-12
) -> DataFrame:
    """Return (state, outcome, probability) for absorption in each outcome from each state.

    `transitions` has one row per distinct transition: `state`, either `next_state` or `outcome`,
    and `weight`. Every state must lead to an outcome. The result includes zero probabilities.

    Uses block Jacobi iteration, hashing states into blocks of about `states_per_block`. Each
    iteration solves every block exactly, using the current estimates for states outside it, until
    no state has more than `tolerance` of its probability mass unabsorbed. Intermediate tables are
    bounded by the number of transitions or the number of states times outcomes.
    """

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        state_idx, states = pd.factorize(pdf.state)
        outcome_idx, outcomes = pd.factorize(pdf.outcome)
        is_absorbing = outcome_idx >= 0
        probs = pdf.share.to_numpy()
        coefficients = np.eye(len(states))
        rhs = np.zeros((len(states), len(outcomes)))
        np.add.at(
            rhs,
            (state_idx[is_absorbing], outcome_idx[is_absorbing]),
            probs[is_absorbing],
        )
        next_idx = states.get_indexer(pdf.next_state)
        np.subtract.at(
            coefficients,
            (state_idx[next_idx >= 0], next_idx[next_idx >= 0]),
            probs[next_idx >= 0],
        )
        solution = pd.DataFrame(
            np.linalg.solve(coefficients, rhs).clip(0), states, outcomes
        )
        return (
            solution.stack()
            .rename_axis(["state", "outcome"])
            .reset_index(name="probability")
        )

    with Workspace(transitions.sparkSession) as workspace:
        transitions = workspace.save(
            transitions.select("state", "next_state", "outcome", "weight")
        )
        totals = transitions.groupBy("state").agg(F.sum("weight").alias("total"))
        num_states = totals.count()
        transition_prob = F.col("weight") / F.col("total")
        transitions = workspace.save(
            lookup_join(transitions, totals, ["state"]).withColumn(
                "share", transition_prob
            )
        )
        transitions = transitions.drop("weight", "total")

        def get_block_id(state_col: str) -> Column:
            return F.pmod(
                F.xxhash64(state_col), max(math.ceil(num_states / states_per_block), 1)
            )

        cross_block = transitions.where(
            get_block_id("state") != get_block_id("next_state")
        ).drop("outcome")
        solver_input, estimates, previous_mass = transitions, None, -1.0
        while True:
            blocks = solver_input.withColumn("block", get_block_id("state")).groupBy(
                "block"
            )
            solution = blocks.applyInPandas(solve_block, _RESULT_SCHEMA)
            estimates, previous_estimates = workspace.save(solution), estimates
            workspace.release(previous_estimates)

            absorbed_mass = estimates.groupBy("state").agg(
                F.sum("probability").alias("finished")
            )
            num_converged, total_mass = absorbed_mass.agg(
                F.count_if(F.col("finished") >= 1 - tolerance),
                F.zeroifnull(F.sum("finished")),
            ).first()
            # Rounding error may prevent a slowly converging chain from reaching the tolerance.
            if num_converged == num_states or total_mass <= previous_mass:
                return materialise(_fill_zero_probabilities(estimates))
            solver_input, previous_mass = (
                union_all([transitions, _propagate_outcomes(cross_block, estimates)]),
                total_mass,
            )


def _propagate_outcomes(transitions: DataFrame, estimates: DataFrame) -> DataFrame:
    """Convert transitions into direct transitions to outcomes, using next-state estimates."""
    joined = transitions.join(
        estimates.withColumnRenamed("state", "next_state"), "next_state"
    )
    transition_prob = F.sum(F.col("share") * F.col("probability")).alias("share")
    return joined.groupBy("state", "outcome").agg(transition_prob)


def _fill_zero_probabilities(estimates: DataFrame) -> DataFrame:
    outcomes = estimates.agg(F.collect_set("outcome")).scalar()
    state_outcomes = (
        estimates.select("state").distinct().withColumn("outcomes", outcomes)
    )
    pairs = union_all(
        [
            estimates,
            state_outcomes.select("state", F.explode("outcomes").alias("outcome")),
        ]
    )
    probability = F.least(F.zeroifnull(F.sum("probability")), F.lit(1.0))
    return pairs.groupBy("state", "outcome").agg(probability.alias("probability"))

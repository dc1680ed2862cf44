"""Model IVR menu navigation as a Markov chain to predict next modules and call outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import (
    VISIT_ORDER,
    deduplicate_calls,
    build_module_transitions,
    routing_group,
)
from dialmart.functions.conditions import all_not_null
from dialmart.functions.text import is_known
from dialmart.operators.absorption import absorption_probabilities
from dialmart.operators.joins import lookup_join
from dialmart.operators.picks import top_per_group
from dialmart.scratch import materialise
from dialmart.sources.schemas import CALL_KEY

# Columns that predictions are conditioned on, from least to most specific.
_BACKOFF_CONTEXTS = (
    ("module_name",),
    ("module_name", "vdn_aggregation", "shows_number"),
    (
        "module_name",
        "vdn_aggregation",
        "shows_number",
        "ivr_language",
        "previous_module",
    ),
)


def compute_outcome_probabilities(calls: DataFrame, modules: DataFrame) -> DataFrame:
    """Compute each call result's probability from each module under a first-order Markov model."""
    call_results = deduplicate_calls(
        calls.filter(all_not_null("ivr_result")), "ivr_result"
    )
    outcome = F.when(F.col("next_module").isNull(), F.col("ivr_result"))
    transition_counts = (
        lookup_join(build_module_transitions(modules), call_results, CALL_KEY, "inner")
        .groupBy("module_name", "next_module", outcome)
        .count()
        .toDF("state", "next_state", "outcome", "weight")
    )
    return absorption_probabilities(transition_counts).toDF(
        "module_name", "ivr_result", "probability"
    )


def predict_next_modules(
    calls: DataFrame, modules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual and predicted next module for each visit in calls from `cutoff` onwards.

    A back-off model is trained on earlier calls. It uses the most specific context whose most
    frequent successor has a clear lead, falling back to the module's overall most frequent
    successor. Null marks the end of the call.
    """
    has_caller_id = is_known(F.col("phone_number")).alias("shows_number")
    is_training = (F.col("start_date") < cutoff).alias("is_past")
    call_features = deduplicate_calls(
        calls.filter(all_not_null("start_date")),
        routing_group(),
        has_caller_id,
        "ivr_language",
        is_training,
    )
    visits = materialise(
        lookup_join(build_module_transitions(modules), call_features, CALL_KEY, "inner")
    )
    # Count distinct calls rather than visits so that a call stuck in a loop cannot skew the model.
    transition_counts = materialise(
        visits.filter("is_past")
        .groupBy(*_BACKOFF_CONTEXTS[-1], "next_module")
        .agg(F.count_distinct("ivr_id").alias("calls"))
    )

    predictions = visits.filter("NOT is_past").withColumn("guess", F.lit(None))
    for context in _BACKOFF_CONTEXTS:
        top_successors = _most_frequent_successors(
            transition_counts, context, must_be_clear=context != _BACKOFF_CONTEXTS[0]
        )
        predictions = (
            lookup_join(predictions, top_successors, context, nulls_match=True)
            .withColumn("guess", F.coalesce("favourite", "guess"))
            .drop("favourite")
        )
    return predictions.select(
        "ivr_id",
        *VISIT_ORDER,
        F.col("next_module").alias("actual_next"),
        F.col("guess.next_module").alias("predicted_next"),
    )


def _most_frequent_successors(
    transition_counts: DataFrame, context: tuple[str, ...], must_be_clear: bool
) -> DataFrame:
    """Return each context's top successor. `must_be_clear` requires a lead with z-score above 1."""
    successors = transition_counts.groupBy(*context, "next_module").agg(
        F.sum("calls").alias("calls")
    )
    top_two = top_per_group(
        successors, context, [F.desc("calls"), "next_module"], 2, "place"
    )
    runner_up_calls = F.lead("calls", default=0).over(
        Window.partitionBy(*context).orderBy("place")
    )
    z_score = (F.col("calls") - runner_up_calls) / F.sqrt(
        F.col("calls") + runner_up_calls + 2
    )
    top_successors = top_two.withColumn("lead", z_score).filter("place = 1")
    if must_be_clear:
        top_successors = top_successors.filter("lead > 1")
    return top_successors.select(*context, F.struct("next_module").alias("favourite"))

"""Customer identity reports based on documents, phone numbers and billing accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import (
    IDENTITIES,
    get_distinct_identities,
    filter_linked_steps,
    outage_calls,
)
from dialmart.calls.records import deduplicate_calls, get_traceable_calls
from dialmart.functions.aggregates import all_known
from dialmart.functions.conditions import any_of
from dialmart.functions.dates import WEEK
from dialmart.functions.text import is_known, known_or_null, looks_missing
from dialmart.operators.components import find_clusters
from dialmart.operators.joins import having_match, lookup_join, union_all
from dialmart.operators.ordered import with_running_aggregates
from dialmart.operators.proximity import flag_nearby_events
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY

_ACCOUNT_COLUMN = "billing_account_id"


def find_identity_conflicts(tables: CallTables) -> DataFrame:
    """Return calls whose steps contain more than one distinct document, phone or account."""
    known_conditions = {
        f"{name}s": all_known(columns) for name, columns in IDENTITIES.items()
    }
    identities = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.when(condition, F.array(*columns)).alias("value"),
            )
            for (kind, condition), columns in zip(
                known_conditions.items(), IDENTITIES.values()
            )
        )
    )
    conflicts = (
        filter_linked_steps(
            tables.steps.filter(any_of(known_conditions.values())), tables.modules
        )
        .select("ivr_id", F.inline(identities))
        .filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("ivr_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in known_conditions
            )
        )
        .filter(F.greatest(*known_conditions) > 1)
    )
    return having_match(conflicts, tables.calls, CALL_KEY)


def backfill_accounts(calls: DataFrame, steps: DataFrame) -> DataFrame:
    """For each call without an account, return the latest prior call from its phone with one."""
    account_steps = steps.filter(is_known(F.col(_ACCOUNT_COLUMN)))
    call_accounts = account_steps.groupBy("ivr_id").agg(
        F.min(_ACCOUNT_COLUMN).alias(_ACCOUNT_COLUMN)
    )
    timeline = (
        get_traceable_calls(calls)
        .join(call_accounts, "ivr_id", "left")
        .withColumn("lacks_account", F.col(_ACCOUNT_COLUMN).isNull())
    )
    source_call = F.when(
        ~F.col("lacks_account"), F.struct("start_date", "ivr_id", _ACCOUNT_COLUMN)
    )
    # When start times tie, calls with an account sort first so they can serve as the source.
    order_by = ["start_date", "lacks_account", "ivr_id"]
    return (
        with_running_aggregates(
            timeline, ["phone_number"], order_by, maxima={"source": source_call}
        )
        .filter("lacks_account")
        .select(
            "ivr_id",
            "phone_number",
            F.col("source.ivr_id").alias("source_ivr_id"),
            F.col("source.start_date").alias("source_start_date"),
            f"source.{_ACCOUNT_COLUMN}",
        )
    )


def flag_repeat_contacts(tables: CallTables, horizon: timedelta = WEEK) -> DataFrame:
    """Flag, per call and document, whether the customer also called within `horizon` before or after."""
    call_starts = deduplicate_calls(tables.calls, "start_date")
    contacts = lookup_join(
        get_distinct_identities(tables, "document"), call_starts, CALL_KEY, "inner"
    )
    customer_key = IDENTITIES["document"]
    flag_names = ("called_before", "called_after")
    flagged = flag_nearby_events(
        contacts, customer_key, "start_date", "ivr_id", horizon, flag_names
    )
    return flagged.drop("start_date")


def build_account_profiles(tables: CallTables) -> DataFrame:
    """Aggregate call counts, distinct phones, date range and latest result per billing account."""
    phone = known_or_null(F.col("phone_number")).alias("phone")
    calls = deduplicate_calls(tables.calls, phone, "start_date", "ivr_result").join(
        outage_calls(tables.modules), "ivr_id", "left"
    )
    return (
        lookup_join(
            get_distinct_identities(tables, "account"), calls, CALL_KEY, "inner"
        )
        .groupBy(_ACCOUNT_COLUMN)
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("phone").alias("phones"),
            F.count("masiva_lg").alias("outage_calls"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
            F.max_by("ivr_result", F.struct("start_date", "ivr_id")).alias(
                "last_result"
            ),
        )
    )


def cluster_identities(calls: DataFrame, steps: DataFrame) -> DataFrame:
    """Cluster phones, documents and accounts into connected components linked by shared calls."""

    def build_identifier(kind: str, column: str) -> Column:
        value = F.col(column)
        return F.when(
            is_known(value) & ~looks_missing(value), F.concat(F.lit(f"{kind}:"), value)
        )

    step_identifiers = F.array(
        build_identifier("phone", "customer_phone"),
        build_identifier("document", "document_identification"),
        build_identifier("account", _ACCOUNT_COLUMN),
    )
    call_identifiers = union_all(
        [
            calls.select(
                "ivr_id", build_identifier("phone", "phone_number").alias("identifier")
            ),
            steps.select("ivr_id", F.explode(step_identifiers).alias("identifier")),
        ]
    ).filter("ivr_id IS NOT NULL AND identifier IS NOT NULL")
    return find_clusters(call_identifiers, "identifier", CALL_KEY)

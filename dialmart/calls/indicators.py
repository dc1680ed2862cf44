"""Call indicators: customer identity, identification method and mass-outage flag.

These read the source tables rather than the detail table. Few steps carry customer data, so the
rest are filtered out at scan time, before any shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.aggregates import all_known, any_match
from dialmart.functions.conditions import any_of, all_not_null
from dialmart.operators.joins import having_match, with_attributes
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY, MODULE_KEY

# The platform's names for the mass-outage notice, the two customer lookups, and step results.
OUTAGE_MODULE = "AVERIA_MASIVA"
PHONE_LOOKUP = "CUSTOMERINFOBYPHONE.TX"
DOCUMENT_LOOKUP = "CUSTOMERINFOBYDNI.TX"
STEP_OK = "OK"
STEP_FAILED = "NOK"

LOOKUP_FLAGS = {"info_by_phone_lg": PHONE_LOOKUP, "info_by_dni_lg": DOCUMENT_LOOKUP}

# All columns of an identity are always taken from the same step.
IDENTITIES = {
    "document": ("document_type", "document_identification"),
    "phone": ("customer_phone",),
    "account": ("billing_account_id",),
}
IDENTITY_COLUMNS = tuple(name for columns in IDENTITIES.values() for name in columns)
STEP_ORDER = ("module_sequece", "step_sequence")


class StepIndicator(NamedTuple):
    """A step predicate and the value that matching steps contribute to their call."""

    condition: Column
    value: Column | bool = True


def succeeded(step_name: str) -> Column:
    """Return a predicate matching successful steps with the given name."""
    return (F.col("step_name") == step_name) & (F.col("step_result") == STEP_OK)


def filter_linked_steps(steps: DataFrame, modules: DataFrame) -> DataFrame:
    """Keep steps whose module exists. The detail table and all metrics exclude orphan steps."""
    return having_match(steps, modules, MODULE_KEY)


def aggregate_step_indicators(
    steps: DataFrame, modules: DataFrame, indicators: Mapping[str, StepIndicator]
) -> DataFrame:
    """Return `ivr_id` and each indicator's minimum per existing module with a matching step."""
    matching_steps = steps.filter(
        any_of(indicator.condition for indicator in indicators.values())
    ).select(
        *MODULE_KEY,
        *(F.when(*indicator).alias(name) for name, indicator in indicators.items())
    )
    module_keys = modules.filter(all_not_null(*MODULE_KEY)).select(*MODULE_KEY)
    return (
        with_attributes(module_keys, [matching_steps], MODULE_KEY)
        .filter(any_of(map(F.isnotnull, indicators)))
        .drop("module_sequece")
    )


def extract_step_attributes(
    tables: CallTables,
    identities: Sequence[str] = tuple(IDENTITIES),
    flags: Sequence[str] = tuple(LOOKUP_FLAGS),
) -> DataFrame:
    """Extract the given identities and lookup flags, to be added to calls by `with_attributes`.

    Each identity is a struct that starts with the step's position, so its minimum comes from the
    earliest step. Each flag is 1 or null.
    """
    indicators = {
        name: StepIndicator(
            all_known(IDENTITIES[name]), F.struct(*STEP_ORDER, *IDENTITIES[name])
        )
        for name in identities
    }
    indicators |= {
        name: StepIndicator(succeeded(LOOKUP_FLAGS[name]), F.lit(1).cast("bigint"))
        for name in flags
    }
    return aggregate_step_indicators(tables.steps, tables.modules, indicators)


def identity_columns(*identities: str) -> dict[str, Column]:
    """Return expressions that flatten the identity structs from `extract_step_attributes`."""
    return {
        column: F.col(name)[column]
        for name in identities
        for column in IDENTITIES[name]
    }


def get_first_identities(
    tables: CallTables, identities: Sequence[str] = tuple(IDENTITIES)
) -> DataFrame:
    """Return every call with its first known document, phone and account, null where missing."""
    attributes = extract_step_attributes(tables, identities, flags=())
    calls = with_attributes(tables.calls.select("ivr_id"), [attributes], CALL_KEY)
    return calls.withColumns(identity_columns(*identities)).drop(*identities)


def get_identified_calls(tables: CallTables, identity: str) -> DataFrame:
    """Return the first known document, phone or account for each call that has one."""
    return get_first_identities(tables, [identity]).filter(
        all_not_null(*IDENTITIES[identity])
    )


def get_distinct_identities(tables: CallTables, identity: str) -> DataFrame:
    """Return the distinct known documents, phones or accounts in each `ivr_id`'s linked steps."""
    columns = IDENTITIES[identity]
    identity_steps = filter_linked_steps(
        tables.steps.filter(all_known(columns)), tables.modules
    )
    return identity_steps.select("ivr_id", *columns).distinct()


def compute_lookup_flags(
    tables: CallTables, flags: Sequence[str] = tuple(LOOKUP_FLAGS)
) -> DataFrame:
    """Return every call with a flag per lookup: 1 if it succeeded at least once, otherwise 0."""
    attributes = extract_step_attributes(tables, identities=(), flags=flags)
    return with_attributes(
        tables.calls.select("ivr_id"), [attributes], CALL_KEY
    ).fillna(0, list(flags))


def compute_outage_flags(modules: DataFrame) -> DataFrame:
    """Compute `masiva_lg` per `ivr_id` with modules: 1 if any is the mass-outage notice."""
    is_outage = F.col("module_name") == OUTAGE_MODULE
    return modules.groupBy("ivr_id").agg(any_match(is_outage).alias("masiva_lg"))


def outage_calls(modules: DataFrame) -> DataFrame:
    """Return only ids where `masiva_lg` is 1, for jobs that don't distinguish 0 from null."""
    return compute_outage_flags(modules.filter(F.col("module_name") == OUTAGE_MODULE))

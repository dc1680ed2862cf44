"""Load related tables together while enforcing their constraints.

Foreign keys may form cycles, in which case no ordering of tables or rows loads parents first. Both
load modes therefore validate all tables at once, against each other and the stored rows.

The input to one call is a batch, called a *delivery* in the audit tables. Each batch is written as
one staged change and then logged, which makes loads idempotent: rerunning a completed or
interrupted load neither loses nor duplicates rows.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from dialmart.constraints.checks import (
    find_stored_key_conflicts,
    as_staged,
    digest,
    violations,
)
from dialmart.constraints.declarations import (
    ALL_RULES,
    FOREIGN_KEY,
    PRIMARY_KEY,
    UNIQUE,
    Tables,
    TableSpec,
)
from dialmart.constraints.ordering import assign_node_ids, compute_orphan_depths
from dialmart.constraints.serials import with_serial_ids
from dialmart.operators.joins import lookup_join, union_all
from dialmart.scratch import checkpoint, materialise
from dialmart.session import run_concurrently
from dialmart.sources.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    conform_to_schema,
    create_literal_df,
    build_schema,
)
from dialmart.sources.staging import StagedChange
from dialmart.sources.warehouse import Warehouse

RULE_SCHEMA = build_schema(table_name=STRING, rule=STRING, column_name=STRING)
REPORT_SCHEMA = build_schema(RULE_SCHEMA, violations=BIGINT, loaded=BOOLEAN)
BATCH_SCHEMA = build_schema(
    delivery=IntegerType(), fingerprint=STRING, is_whole=BOOLEAN
)
_VALIDATED_SCHEMA = build_schema(
    table_name=STRING,
    stage_id=BIGINT,
    row_id=BIGINT,
    verdict=STRING,
    dropped_round=IntegerType(),
)
VERDICT_SCHEMA = build_schema(_VALIDATED_SCHEMA, delivery=IntegerType())
QUARANTINE_SCHEMA = build_schema(
    _VALIDATED_SCHEMA, staged_row=STRING, delivery=IntegerType()
)

LOADED = "loaded"
INVALID = "invalid"
TAKEN = "taken"
ORPHAN = "orphan"

_ROW_KEY = ["table_name", "stage_id"]


class ConstraintViolationError(RuntimeError):
    """Raised when stored tables violate a declared constraint."""


class ConstrainedTables:
    """A set of stored tables with enforced constraints. `name` prefixes their audit tables."""

    def __init__(self, warehouse: Warehouse, name: str, specs: Iterable[TableSpec]):
        self._warehouse = warehouse
        self._name = name
        self._tables = {spec: warehouse.table(spec.name, spec.schema) for spec in specs}
        self._deliveries = warehouse.table(f"{name}_deliveries", BATCH_SCHEMA)
        self._verdicts = warehouse.table(
            f"{name}_verdicts", VERDICT_SCHEMA, ["delivery"]
        )
        self._quarantine = warehouse.table(
            f"{name}_quarantine", QUARANTINE_SCHEMA, ["delivery"]
        )
        self._load = StagedChange(warehouse, name, self._publish)
        self._load.finish()

    def read(self) -> Tables:
        """Read the stored rows of every table."""
        return {spec: table.read() for spec, table in self._tables.items()}

    def load_all_or_nothing(self, staged: Tables) -> DataFrame:
        """Append all staged rows if they are all valid; otherwise append none.

        Writes and returns a report with one row per declared constraint. A batch that was already
        fully loaded is skipped and is not reported as conflicting with its own rows.
        """
        digest_df, stored_df = self._prepare(staged)
        counts_df = checkpoint(
            violations(digest_df, stored=stored_df).groupBy(*RULE_SCHEMA.names).count()
        )
        is_valid = counts_df.isEmpty()
        if is_valid or stored_df is not None:
            fingerprint = _fingerprint(staged.values())
            number, log_entry = self._look_up(fingerprint)
            if log_entry:
                is_valid = log_entry.is_whole
            elif is_valid:
                loaded_cols = {
                    "row_id": digest_df.key,
                    "verdict": F.lit(LOADED),
                    "dropped_round": F.lit(None),
                }
                self._store(
                    staged, digest_df.withColumns(loaded_cols), number, fingerprint
                )

        declared_rules = [(spec.name, *rule) for spec in staged for rule in spec.rules]
        report = self._warehouse.table(f"{self._name}_report", REPORT_SCHEMA)
        report.overwrite(
            create_literal_df(self._warehouse.spark, RULE_SCHEMA, declared_rules)
            .join(counts_df.filter(F.lit(not is_valid)), RULE_SCHEMA.names, "left")
            .withColumns(
                {"violations": F.zeroifnull("count"), "loaded": F.lit(is_valid)}
            )
        )
        return report.read()

    def load_what_is_sound(self, staged: Tables) -> DataFrame:
        """Run `load_delivery` and return each row's `dropped_round` and `loaded` flag."""
        is_loaded = (F.col("verdict") == LOADED).alias("loaded")
        return self.load_delivery(staged).select(*_ROW_KEY, "dropped_round", is_loaded)

    def load_delivery(
        self,
        staged: Tables,
        number: int | None = None,
        unrouted_df: DataFrame | None = None,
    ) -> DataFrame:
        """Append valid rows, quarantine the rest as JSON, and return every row's verdict.

        A row is `invalid` if it violates a constraint other than a foreign key within the batch,
        or if it is in `unrouted_df`, which holds rows for unknown tables. It is `taken` if its key
        or a unique value conflicts with a stored row; stored rows are never updated. Both have
        `dropped_round` 0. An `orphan` references a parent that is missing or was rejected in the
        previous round. If `number` is omitted, the batch is identified by its content fingerprint.
        """
        fingerprint = _fingerprint(
            [*staged.values(), *([] if unrouted_df is None else [unrouted_df])]
        )
        number, log_entry = self._look_up(fingerprint, number)
        if not log_entry:
            verdicts_df = materialise(_validate_with_cascade(*self._prepare(staged)))
            self._store(staged, verdicts_df, number, fingerprint, unrouted_df)
        self.confirm()
        return self._verdicts.read().filter(F.col("delivery") == number)

    def confirm(self) -> None:
        """Validate the stored tables and raise `ConstraintViolationError` on any violation."""
        violation = violations(checkpoint(digest(as_staged(self.read())))).first()
        if violation:
            raise ConstraintViolationError(
                f"the stored tables break a rule: {violation}"
            )

    def _prepare(self, staged: Tables) -> tuple[DataFrame, DataFrame | None]:
        """Return the staged digest with serial ids, and the digest of the stored rows if any."""
        non_empty_tables = {
            spec: df for spec, df in self.read().items() if df.inputFiles()
        }
        stored_df = (
            digest(as_staged(non_empty_tables), {PRIMARY_KEY, UNIQUE})
            if non_empty_tables
            else None
        )
        return with_serial_ids(checkpoint(digest(staged)), stored_df), stored_df

    def _look_up(
        self, fingerprint: str, number: int | None = None
    ) -> tuple[int, Row | None]:
        """Return the batch number and, if the batch was already loaded, its log entry."""
        log_df = self._deliveries.read()
        entries = log_df.collect() if log_df.inputFiles() else []
        if number is None:
            next_number = 1 + max((entry.delivery for entry in entries), default=0)
            matching_numbers = (
                entry.delivery for entry in entries if entry.fingerprint == fingerprint
            )
            number = min(matching_numbers, default=next_number)
        log_entry = next((entry for entry in entries if entry.delivery == number), None)
        if log_entry and log_entry.fingerprint != fingerprint:
            raise ValueError(
                f"delivery {number} has been loaded before, with other rows"
            )
        return number, log_entry

    def _store(
        self,
        staged: Tables,
        verdicts_df: DataFrame,
        number: int,
        fingerprint: str,
        unrouted_df: DataFrame | None = None,
    ) -> None:
        """Write accepted rows to their tables with their assigned keys and quarantine the rest."""
        is_loaded = F.col("verdict") == LOADED
        row_json = F.to_json(F.struct("*")).alias("staged_row")
        dfs, quarantine_dfs = {}, []
        for spec, df in staged.items():
            keys_df = verdicts_df.filter(is_loaded & (F.col("table_name") == spec.name))
            keys_df = keys_df.select("stage_id", F.col("row_id").alias(spec.key))
            accepted_df = df.drop(spec.key).join(keys_df, "stage_id")
            dfs[spec.name] = spec.with_stored_values(accepted_df).select(
                *spec.schema.names
            )
            rejected = verdicts_df.filter(
                ~is_loaded & (F.col("table_name") == spec.name)
            )
            payloads_df = df.select("stage_id", F.struct("*").alias("sent")).join(
                rejected, "stage_id"
            )
            quarantine_dfs.append(
                payloads_df.withColumn("staged_row", F.to_json("sent")).drop("sent")
            )

        quarantine_df = union_all(quarantine_dfs)
        if unrouted_df is not None:
            rejected = {"verdict": F.lit(INVALID), "dropped_round": F.lit(0)}
            unrouted_df = unrouted_df.select(*_ROW_KEY, row_json).withColumns(rejected)
            verdicts_df = union_all([verdicts_df, unrouted_df])
            quarantine_df = union_all([quarantine_df, unrouted_df])
        for table, df in (
            (self._verdicts, verdicts_df),
            (self._quarantine, quarantine_df),
        ):
            dfs[table.name] = conform_to_schema(
                df.withColumn("delivery", F.lit(number)), table.schema
            )
        self._load.apply(dfs, number=number, fingerprint=fingerprint)

    def _publish(self, number: int, fingerprint: str, **dfs: DataFrame) -> None:
        def append_new_rows(spec: TableSpec) -> None:
            table = self._tables[spec]
            df, stored_df = dfs[spec.name], table.read()
            # Keys already exist only in a resumed load; other loads can avoid shuffling full rows.
            if (
                stored_df.inputFiles()
                and not df.join(stored_df, spec.key, "left_semi").isEmpty()
            ):
                df = df.join(stored_df, spec.key, "left_anti")
            table.insert(df)

        writes = [
            partial(append_new_rows, spec) for spec in self._tables if spec.name in dfs
        ]
        writes += [
            partial(t.overwrite, dfs[t.name])
            for t in (self._verdicts, self._quarantine)
        ]
        run_concurrently(self._warehouse.spark, writes)
        if not self._look_up(fingerprint, number)[1]:
            is_fully_loaded = dfs[self._quarantine.name].isEmpty()
            self._deliveries.insert_values(number, fingerprint, is_fully_loaded)


def _validate_with_cascade(
    digest_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Assign each row a verdict, cascading rejections through foreign keys.

    A row is rejected one round after its first rejected parent, so its round is a shortest-path
    distance.
    """
    violation_dfs = [
        violations(digest_df, ALL_RULES - {FOREIGN_KEY}).withColumn(
            "at_once", F.lit(INVALID)
        )
    ]
    if stored_df is not None:
        violation_dfs.append(
            find_stored_key_conflicts(digest_df, stored_df).withColumn(
                "at_once", F.lit(TAKEN)
            )
        )
    reject_reason = F.when(F.bool_or(F.col("at_once") == INVALID), INVALID).otherwise(
        TAKEN
    )
    rejected_df = (
        union_all(violation_dfs).groupBy(*_ROW_KEY).agg(reject_reason.alias("at_once"))
    )

    nodes_df = assign_node_ids(
        lookup_join(digest_df, rejected_df, _ROW_KEY).select(
            *_ROW_KEY, "key", "links", "at_once"
        )
    )
    orphans_df = compute_orphan_depths(
        nodes_df.filter(F.col("at_once").isNull()), stored_df
    )
    cascade_verdict = F.when(F.col("hops").isNull(), LOADED).otherwise(ORPHAN)
    return nodes_df.join(orphans_df, "node", "left").select(
        *_ROW_KEY,
        F.col("key").alias("row_id"),
        F.coalesce("at_once", cascade_verdict).alias("verdict"),
        F.when(F.col("at_once").isNull(), F.col("hops"))
        .otherwise(0)
        .alias("dropped_round"),
    )


def _fingerprint(dfs: Iterable[DataFrame]) -> str:
    """Compute an order-independent batch fingerprint. Assumes `stage_id` is unique per table."""
    hashes_df = union_all(
        df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash")) for df in dfs
    )
    count, checksum = hashes_df.agg(F.count("*"), F.bit_xor("hash")).first()
    return f"{count}:{checksum}"

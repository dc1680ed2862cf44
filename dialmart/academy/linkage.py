"""Record linkage across the student, teacher and employee tables.

To avoid pairwise comparison, each row generates *match keys*: a `clue` (the hash of one or two full
contact values) and a `spelling` (the hash of a variant of the full name). Weaker name matches
require stronger contact matches.

1. Rows are linked if they share a `clue` and their names differ by at most one typo.
2. An abbreviated name, such as "María García" for "María José García Soto", is linked to the longer
   name only if its strongest matches resolve to one person. This avoids merging two relatives.
3. A *public* contact, such as a switchboard number, is weaker evidence. On its own it links only
   exact full-name matches, excluding people with the same name who each have their own home address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.academy.tables import EMPLOYEES, STUDENTS, TEACHERS
from dialmart.constraints.declarations import Tables
from dialmart.operators.components import find_clusters
from dialmart.operators.joins import lacking_match, lookup_join, union_all
from dialmart.scratch import checkpoint, materialise

PERSON_TABLES = (STUDENTS, TEACHERS, EMPLOYEES)

# Accented letters and their ASCII equivalents.
_ACCENTED = "áàâãäçéèêëíìîïñóòôõöúùûü"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuu"
# An international prefix and a country calling code, whose first digits determine its length.
_COUNTRY_CODE = (
    r"^(\+|00)([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# Match strengths, in order: a public contact alone; a phone or address; an email or id; an email
# or id combined with another contact.
_PUBLIC = 0
_HOUSEHOLD = 1
_PERSONAL = 3
_CONFIRMED = 4
_MATCH_KEY = ["clue", "spelling"]


def link_people(staged: Tables, max_household_names: int = 20) -> DataFrame:
    """Return each staged person row with its resolved `person` id and that person's row count.

    A contact used by more than `max_household_names` distinct names is public. It has full strength
    when paired with a private contact. Two public contacts have the strength of a household phone.
    """
    people_df = union_all(
        staged[spec].select(
            F.lit(spec.name).alias("table_name"),
            "stage_id",
            F.col(spec.key).alias("row_id"),
            *("nombres", "apellidos", "email", "telefono", "direccion"),
        )
        for spec in PERSON_TABLES
    ).withColumn("record", F.concat_ws(":", "table_name", "stage_id"))

    contacts_df = checkpoint(_extract_shared_contacts(people_df, max_household_names))
    is_public = F.col("strength") == _PUBLIC
    public_contacts_df = contacts_df.filter(is_public)
    contacts_df = contacts_df.filter(~is_public).drop("kind")
    candidates_df = _filter_by_blocks(
        contacts_df, _find_candidate_blocks([contacts_df], "record")
    )
    clusters_df = checkpoint(
        find_clusters(_spelt(candidates_df), "record", _MATCH_KEY).select(
            "record", "cluster_id"
        )
    )

    def add_cluster_id(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, clusters_df, ["record"])
        return joined_df.withColumn("cluster_id", F.coalesce("cluster_id", "record"))

    abbreviation_matches_df = _match_abbreviated_names(
        checkpoint(add_cluster_id(contacts_df).drop("record").distinct())
    )
    linked_df = lookup_join(
        add_cluster_id(people_df), abbreviation_matches_df, ["cluster_id"]
    )
    linked_df = checkpoint(
        linked_df.withColumn("person", F.coalesce("fuller", "cluster_id", "record"))
    )
    linked_df = lookup_join(
        linked_df, _match_exact_names(public_contacts_df, linked_df), ["person"]
    )
    linked_df = linked_df.withColumn("person", F.coalesce("equal", "person"))
    row_counts_df = linked_df.groupBy("person").agg(F.count("*").alias("person_rows"))
    return lookup_join(linked_df, row_counts_df, ["person"], "inner").select(
        "table_name",
        "stage_id",
        "row_id",
        "nombres",
        "apellidos",
        "email",
        "person",
        "person_rows",
    )


def _extract_shared_contacts(
    people_df: DataFrame, max_household_names: int
) -> DataFrame:
    """Return (record, given, surname, clue, strength, kind) for contacts found in multiple rows."""
    phone = F.regexp_replace("telefono", r"[^\d+]", "")
    email = F.lower(F.regexp_replace("email", r"\s", ""))
    contact_specs = [
        ("phone", _HOUSEHOLD, F.regexp_replace(phone, _COUNTRY_CODE, "")),
        ("phone", _HOUSEHOLD, F.regexp_replace(phone, r"^(\+|00)", "")),
        ("address", _HOUSEHOLD, _words("direccion")),
        ("email", _PERSONAL, F.when(email.contains("@"), email)),
        ("id", _PERSONAL, F.concat("table_name", F.lit("#"), "row_id")),
    ]
    contact_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(strength).alias("strength"),
            value.alias("value"),
        )
        for kind, strength, value in contact_specs
    )
    contacts_df = people_df.select(
        "record",
        _words("nombres").alias("given"),
        _words("apellidos").alias("surname"),
        F.explode(F.array_distinct(F.array(*contact_structs))).alias("contact"),
    )
    contacts_df = checkpoint(contacts_df.filter(F.col("contact.value") != ""))
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("given", "surname").alias("names"),
        )
        .filter(F.col("rows") > 1)
        .select("contact", (F.col("names") > max_household_names).alias("public"))
    )
    grouped_by_record = (
        lookup_join(contacts_df, shared_contacts_df, ["contact"], "inner")
        .withColumn("contact", F.col("contact").withField("public", F.col("public")))
        .groupBy("record", "given", "surname")
    )

    first, second = F.col("first"), F.col("second")
    full_strength = first["strength"] + F.when(
        first != second, second["strength"]
    ).otherwise(0)
    public_strength = F.when(first != second, _HOUSEHOLD).otherwise(_PUBLIC)
    strength = F.when(first["public"] & second["public"], public_strength).otherwise(
        full_strength
    )
    return (
        grouped_by_record.agg(F.collect_list("contact").alias("contacts"))
        .withColumn("first", F.explode("contacts"))
        .withColumn("second", F.explode("contacts"))
        .filter((first == second) | (first["kind"] < second["kind"]))
        .withColumns(
            {
                "clue": _hash_pair(first, second),
                "strength": strength,
                "kind": first["kind"],
            }
        )
        .drop("contacts", "first", "second")
    )


def _spelt(clues: DataFrame) -> DataFrame:
    """Explode each row into the name variants (`spelling`) allowed by its match strength.

    Names one typo apart share a variant, formed by deleting a character from one or both. The final
    vowel of a given name is never a typo: it distinguishes Mario from María and Daniel from Daniela.
    """
    given = F.col("given")
    surname = F.col("surname")
    strength = F.col("strength")

    def get_char_positions(name: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.length(name)), lambda pos: pos > 0)

    def delete_char(name: Column, pos: Column) -> Column:
        return F.overlay(name, F.lit(""), pos, 1)

    def is_typo_allowed(pos: Column) -> Column:
        return (strength >= _CONFIRMED) & ~F.substr(given, pos, F.lit(2)).rlike(
            "^[aeo] ?$"
        )

    given_typo_positions = F.filter(get_char_positions(given), is_typo_allowed)
    name_variants = F.concat(
        F.array(_hash_pair(given, surname)),
        F.transform(
            get_char_positions(surname),
            lambda pos: _hash_pair(given, delete_char(surname, pos)),
        ),
        F.transform(
            given_typo_positions,
            lambda pos: _hash_pair(delete_char(given, pos), surname),
        ),
    )
    num_missing_parts = (given == "").cast("int") + (surname == "").cast("int")
    min_strength = F.lit([_HOUSEHOLD, _PERSONAL, _CONFIRMED])[num_missing_parts]
    return clues.filter(strength >= min_strength).withColumn(
        "spelling", F.explode(name_variants)
    )


def _blocking_key() -> Column:
    """Return a hash shared by rows with a common match key. Collisions only add candidates."""
    return F.xxhash64("clue", F.when(F.col("strength") < _CONFIRMED, F.col("given")))


def _find_candidate_blocks(input_dfs: list[DataFrame], owner: str) -> DataFrame:
    """Return the blocks that need name variants: those in every input with multiple `owner` values.

    One person's rows share many contacts, so blocks with identical members are deduplicated. Only
    the strongest is kept, since it produces every match that the others would.
    """
    members_df = union_all(
        df.withColumn("side", F.lit(1 << i)) for i, df in enumerate(input_dfs)
    )
    blocks_df = members_df.groupBy(_blocking_key().alias("block")).agg(
        F.bit_or("side").alias("sides"),
        F.max("strength").alias("strength"),
        F.min(owner).alias("least"),
        F.max(owner).alias("greatest"),
        F.sum(F.xxhash64("side", owner, "given", "surname").cast("decimal(19)")).alias(
            "members"
        ),
    )
    is_shared = (F.col("sides") == (1 << len(input_dfs)) - 1) & (
        F.col("least") != F.col("greatest")
    )
    strongest_block = F.max(F.struct("strength", "block"))["block"].alias("block")
    deduplicated_df = (
        blocks_df.filter(is_shared)
        .groupBy("least", "greatest", "members")
        .agg(strongest_block)
    )
    return materialise(deduplicated_df.select("block"))


def _filter_by_blocks(clues: DataFrame, blocks_df: DataFrame) -> DataFrame:
    return lookup_join(
        clues.withColumn("block", _blocking_key()), blocks_df, ["block"], "left_semi"
    ).drop("block")


def _match_abbreviated_names(clues: DataFrame) -> DataFrame:
    """Return (cluster_id, fuller) for clusters whose name abbreviates that of exactly one other."""

    def explode_abbreviations(column: str) -> Column:
        without_last_word = F.regexp_replace(column, " [^ ]*$", "")
        variants = F.array(
            column, without_last_word, F.substring_index(column, " ", 1), F.lit("")
        )
        return F.explode(F.array_distinct(variants))

    name = F.struct("given", "surname")
    abbreviated_df = (
        clues.withColumn("whole", name)
        .withColumn("given", explode_abbreviations("given"))
        .withColumn("surname", explode_abbreviations("surname"))
        .filter(name != F.col("whole"))
    )
    blocks_df = _find_candidate_blocks([clues, abbreviated_df], "cluster_id")
    candidates_df = checkpoint(
        _spelt(_filter_by_blocks(abbreviated_df, blocks_df)).select(
            *_MATCH_KEY, "cluster_id"
        )
    )
    probe_df = _spelt(checkpoint(_filter_by_blocks(clues, blocks_df)))
    min_id, max_id = F.col("least"), F.col("greatest")

    def find_matches(lookup_df: DataFrame) -> DataFrame:
        id_bounds = F.min("cluster_id").alias("least"), F.max("cluster_id").alias(
            "greatest"
        )
        matched_df = lookup_join(
            probe_df,
            lookup_df.groupBy(*_MATCH_KEY).agg(*id_bounds),
            _MATCH_KEY,
            "inner",
        )
        return matched_df.filter(
            (min_id != F.col("cluster_id")) | (max_id != F.col("cluster_id"))
        )

    full_name_candidates_df = lacking_match(
        candidates_df, find_matches(candidates_df), ["cluster_id"]
    )
    best_matches_df = (
        find_matches(full_name_candidates_df)
        .groupBy("cluster_id")
        .agg(
            F.min(F.struct(-F.col("strength"), min_id))["least"].alias("least"),
            F.max(F.struct("strength", max_id))["greatest"].alias("greatest"),
        )
    )
    return best_matches_df.filter(min_id == max_id).select(
        "cluster_id", min_id.alias("fuller")
    )


def _match_exact_names(
    public_contacts_df: DataFrame, linked_df: DataFrame
) -> DataFrame:
    """Return (person, equal) for people matched on a public contact and an exact full name.

    If several matches have home addresses, they are treated as different people with the same name.
    Those without a home address are then ambiguous, so they are linked only to each other.
    """
    public_addresses_df = public_contacts_df.filter(F.col("kind") == "address")
    home_addresses_df = lacking_match(
        linked_df.filter(_words("direccion") != ""), public_addresses_df, ["record"]
    )
    home_flags_df = home_addresses_df.select(
        "person", F.lit(True).alias("housed")
    ).distinct()

    given, surname = F.col("given"), F.col("surname")
    match_keys_df = (
        public_contacts_df.filter((given != "") & (surname != ""))
        .join(linked_df.select("record", "person"), "record")
        .select("person", "clue", _hash_pair(given, surname).alias("spelling"))
        .distinct()
    )
    match_keys_df = checkpoint(lookup_join(match_keys_df, home_flags_df, ["person"]))
    group_cols = [*_MATCH_KEY, "housed"]
    ambiguous_keys_df = (
        match_keys_df.filter("housed")
        .groupBy(*group_cols)
        .count()
        .filter(F.col("count") > 1)
    )
    clusters_df = find_clusters(
        lacking_match(match_keys_df, ambiguous_keys_df, group_cols),
        "person",
        _MATCH_KEY,
    )
    return clusters_df.select("person", F.col("cluster_id").alias("equal"))


def _words(column: str) -> Column:
    """Normalize text to lowercase, unaccented, single-spaced words, or an empty string if none."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(column), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return F.coalesce(
        F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )


def _hash_pair(first: Column, second: Column) -> Column:
    """Return a 16-byte MD5 digest of two values, without truncating either."""
    return F.unhex(
        F.md5(F.concat_ws("\n", first.cast("string"), second.cast("string")))
    )

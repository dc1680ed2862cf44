"""Tests for record linkage on full names and contact details. All personal data is synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from dialmart.academy.queries import student_record_linkage
from tests.support import write_data_dir

GIVEN_NAMES = (
    "Ana Luis Marta Maria Mario Daniel Daniela Elena Pablo Irene Hugo Sara".split()
)
SURNAMES = "Ruiz Soto García Peña Ibáñez Prieto Navarro Molina Ortega Castro".split()
COLUMNS = ("nombres", "apellidos", "email", "telefono", "direccion")


def get_linked_groups(spark, folder, people: list[tuple]) -> list[list[int]]:
    rows = [
        {"stage_id": n, "omitted": [], **dict(zip(COLUMNS, p))}
        for n, p in enumerate(people)
    ]
    groups = defaultdict(list)
    for row in student_record_linkage(
        spark, write_data_dir(folder, {"estudiantes": rows})
    ).collect():
        groups[row.person, row.person_rows].append(row.stage_id)
    assert all(len(members) == size for (_, size), members in groups.items())
    return sorted(map(sorted, groups.values()))


def make_people_sharing_contacts(*contacts: str | None) -> list[tuple]:
    """Return 30 distinct people who share the given contact details."""
    return [
        (given, surname, *contacts)
        for given in GIVEN_NAMES[:10]
        for surname in SURNAMES[:3]
    ]


def test_matches_on_full_names_and_full_contact_values(spark, tmp_path):
    long_name = "Buenaventura " * 12
    people = [
        ("María José", "García Soto", "a@a.test", "600000001"),
        ("María Luisa", "García Peña", "b@a.test", "600000001"),
        ("María", "García", "c@a.test", "600000001"),
        ("Iker", "Lema", "d@a.test", "2212 3456"),
        ("Iker", "Lema", "e@a.test", "+506 22123456"),
        ("Pedro", "Ruiz", "f@a.test", "600000002", "Calle Luna 2"),
        ("Pedro", "Riuz", "f@a.test", "600000002", "Calle Luna 2"),
        ("Pdero", "Ruiz", "f@a.test", "600000002"),
        ("Daniel", "Prieto", "g@a.test", "600000003", "Calle Mar 3"),
        ("Daniela", "Prieto", "h@a.test", "600000003", "Calle Mar 3"),
        ("Noa", "Vidal", "i@a.test", "1600000004"),
        ("Noa", "Vidal", "j@a.test", "2600000004"),
        ("Teo", f"{long_name}Sanz", "k@a.test"),
        ("Teo", f"{long_name}Snaz", "k@a.test"),
    ]
    groups = get_linked_groups(spark, tmp_path, people)
    assert [group for group in groups if len(group) > 1] == [
        [3, 4],
        [5, 6, 7],
        [12, 13],
    ]


def test_links_records_sharing_only_high_frequency_contacts(spark, tmp_path):
    office = email, phone, address = "office@a.test", "900100100", "Plaza Mayor 1"
    people = [
        ("Iker", "Lema", "a@a.test", phone),
        ("Iker", "Lema", "b@a.test", f"+34 {phone}"),
        ("Noa", "Vidal", email, "600000001"),
        ("Noa", "Vidal", email, "600000002"),
        ("Teo", "Sanz", "c@a.test", "600000003", address),
        ("Teo", "Sanz", "d@a.test", "600000004", address),
        ("Olga", "Marín Rey", *office),
        ("Olga", "Marín Rey", *office),
        ("Olga", "Mraín Rey", *office),
        ("Olga", "Marín", *office),
        ("Pedro", "Lago", "e@a.test", phone),
        ("Pdero", "Lago", "e@a.test", phone),
        ("Iker", "Lima", "f@a.test", phone),
        (None, None, *office),
        (None, None, *office),
    ]
    groups = get_linked_groups(
        spark, tmp_path, people + make_people_sharing_contacts(*office)
    )
    linked = [group for group in groups if len(group) > 1]
    assert linked == [[0, 1], [2, 3], [4, 5], [6, 7, 8, 9], [10, 11]]


def test_only_distinct_home_addresses_separate_namesakes_with_shared_phone(
    spark, tmp_path
):
    phone = "900100100"
    office_address = "Plaza Mayor 1"
    people = [
        ("Iker", "Lema", "a@a.test", phone, "Calle Luna 1"),
        ("Iker", "Lema", "b@a.test", phone, "Calle Mar 2"),
        ("Iker", "Lema", "c@a.test", phone),
        ("Iker", "Lema", "d@a.test", phone),
        ("Noa", "Vidal", "e@a.test", phone, "Calle Sol 3"),
        ("Noa", "Vidal", "e@a.test", phone, "Calle Río 4"),
        ("Noa", "Vidal", "f@a.test", phone, office_address),
        ("Noa", "Vidal", "g@a.test", phone),
    ]
    groups = get_linked_groups(
        spark,
        tmp_path,
        people + make_people_sharing_contacts(None, phone, office_address),
    )
    assert [group for group in groups if len(group) > 1] == [[2, 3], [4, 5, 6, 7]]


def test_precision_and_recall_with_relatives_and_shared_phone(spark, tmp_path):
    rng, people, expected_groups = random.Random(4), [], []

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name) - 2)
        return name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]

    for household in range(130):
        surname = " ".join(rng.sample(SURNAMES, 2))
        address = f"Calle Real {household}"
        phone = "900100100" if household % 3 == 0 else f"6{household:08}"
        for given in rng.sample(GIVEN_NAMES, 3):
            email = f"{given}.{household}@a.test"
            variants = [
                (given.upper(), surname, f" {email.upper()}", f"+34 {phone}", None),
                (given, add_typo(surname), f"work.{email}", phone, address.lower()),
                (given, surname.split()[0], f"old.{email}", phone, address),
                (add_typo(given), surname, email, None, address),
            ]
            rows = [
                (given, surname, email, phone, address),
                *rng.sample(variants, household % 4),
            ]
            expected_groups.append(range(len(people), len(people) + len(rows)))
            people += rows

    actual_pairs, expected_pairs = (
        {pair for group in groups for pair in combinations(group, 2)}
        for groups in (get_linked_groups(spark, tmp_path, people), expected_groups)
    )
    assert len(actual_pairs & expected_pairs) >= 0.99 * len(actual_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.97 * len(expected_pairs)

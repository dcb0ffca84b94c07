"""Test edit-distance matching against a brute-force reference, and the address cleanup using it."""

import random

from tallymill.operators.spelling import one_edit_neighbours
from tallymill.reports.places import reseller_place_name_cleanup
from tests.support import make_df, collect_sorted_rows


def is_within_one_edit(a, b):
    shorter, longer = sorted([a, b], key=len)
    return len(longer) - len(shorter) <= 1 and any(
        shorter.startswith(longer[:i]) and shorter.endswith(longer[i + 1 :])
        for i in range(len(longer))
    )


def test_min_neighbour_label_matches_brute_force(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("abé\U0001d49c", k=rng.randint(1, 7))) for _ in range(260)
    }
    for length in (63, 64, 900):
        long_text = "z" * length
        texts |= {
            long_text,
            long_text + "q",
            long_text[:30] + "w" + long_text[31:],
            "qq" + long_text,
        }
    rows = [(rng.choice("NS"), text, n) for n, text in enumerate(sorted(texts))]

    neighbours_df = one_edit_neighbours(
        make_df(spark, rows, area="string", text="string", label="int"),
        ["area"],
        "text",
        "label",
    )
    expected = []
    for area, text, label in rows:
        matching_labels = [
            n
            for other_area, other_text, n in rows
            if other_area == area and is_within_one_edit(text, other_text)
        ]
        if len(matching_labels) > 1:
            expected.append((label, min(matching_labels)))
    assert (
        collect_sorted_rows(neighbours_df.groupBy("label").min("neighbour")) == expected
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(6).choices("abcdefgh", k=60_000))
    variants = [text, text[:45_000] + "é" + text[45_001:], text[:-2] + "xy"]
    df = make_df(spark, enumerate(variants), label="int", text="string")
    neighbours_df = one_edit_neighbours(df, [], "text", "label")
    assert set(collect_sorted_rows(neighbours_df.drop("text"))) == {(0, 0), (1, 0)}


def test_addresses_are_corrected_only_when_match_is_unambiguous(spark, tables):
    # All places and their misspellings are synthetic.
    canonical_address = ("Velmouth", "Ostrava Vale", "Norway")
    clean_addresses = [
        *[canonical_address] * 12,
        *[("Twinford", "Eastmark", "Norway")] * 2,
        *[("Twinford", "Highmoor", "Norway")] * 2,
        *[("Belmouth", "Ostrava Vale", "Norway")] * 4,
        *[("Aro", "Highmoor", "Norway")] * 3,
        *[("Paris", "Eastmark", "Norway")] * 100,
    ]
    cases = {
        ("Velmuth", "Ostrava Vale", "Norway"): (*canonical_address, "city_respelled"),
        (" VELMOUTH ", "Ostrava Vale", "norway"): (
            *canonical_address,
            "city_respelled,country_respelled",
        ),
        ("Velmouth", "Ostrava Vaale", "Norway"): (
            *canonical_address,
            "state_province_respelled",
        ),
        ("Velmouth", "", None): (
            *canonical_address,
            "state_province_filled,country_filled",
        ),
        ("Velmoouth", None, "Norway"): (
            *canonical_address,
            "city_respelled,state_province_filled",
        ),
        ("Velmoth", "Highmoor", "Norway"): ("Velmoth", "Highmoor", "Norway", ""),
        ("Twinford", None, "Norway"): ("Twinford", None, "Norway", ""),
        ("Ara", "Highmoor", "Norway"): ("Ara", "Highmoor", "Norway", ""),
        ("Pars", "Eastmark", "Norway"): (
            "Paris",
            "Eastmark",
            "Norway",
            "city_respelled",
        ),
        ("Lone", None, "Deutschland"): ("Lone", None, "Germany", "country_respelled"),
        (None, None, None): (None, None, None, ""),
    }
    addresses = [*clean_addresses, *cases]
    source = tables(
        reseller_csv=[
            (n, "Shop", None, *address) for n, address in enumerate(addresses)
        ]
    )

    result = reseller_place_name_cleanup(spark, source)
    assert collect_sorted_rows(
        result, "resellerkey", "city", "state_province", "country", "changes"
    ) == [
        (n, *cases.get(address, (*address, ""))) for n, address in enumerate(addresses)
    ]

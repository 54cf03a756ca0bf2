"""Test the edit distance join against a brute-force comparison of all pairs."""

import random

import pytest
from pyspark.sql.functions import concat, lit, repeat

from taxaloom.operators.similarity import edit_distance_join
from taxaloom.plans.atlas.worklists import fuzzy_name_candidates
from tests.support import to_multiset, read_rows, get_sample_folder


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]


def brute_force_near_pairs(probes, references) -> list[tuple]:
    pairs = (
        (a, b, edit_distance(a, b))
        for a in set(probes)
        for b in set(references)
        if abs(len(a) - len(b)) <= 2
    )
    return [pair for pair in pairs if pair[2] <= 2]


def add_typos(rng: random.Random, word: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(word) + 1)
        word = (
            word[:index]
            + rng.choice(["", *alphabet])
            + word[index + rng.randrange(2) :]
        )
    return word


@pytest.mark.parametrize(
    "crowded_block", [1000, 3], ids=["blocks_compared", "blocks_split"]
)
def test_edit_distance_join_matches_brute_force(spark, crowded_block):
    # About half of the synthetic words share a long prefix, which skews the block sizes.
    rng, alphabet = random.Random(5), "ab é\N{BIRD}"
    suffixes = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(200)]
    references = [
        rng.choice(["", "Longistemmus communis "]) + suffix for suffix in suffixes
    ]
    probes = [add_typos(rng, rng.choice(references), alphabet) for _ in range(250)]
    dfs = (
        spark.createDataFrame([*zip(texts), (None,)], "text string")
        for texts in (probes, references)
    )
    assert to_multiset(edit_distance_join(*dfs, crowded_block)) == to_multiset(
        brute_force_near_pairs(probes, references)
    )


def test_long_strings_are_compared_in_full(spark):
    prefix = repeat(lit("lorem ipsum "), 500)
    reference_df = spark.range(1).select(concat(prefix, lit("abc")))
    probes_df = spark.createDataFrame([("abd",), ("xyz",)], "ending string").select(
        concat(prefix, "ending")
    )
    assert [
        (row.probe[-3:], row.distance)
        for row in edit_distance_join(probes_df, reference_df).collect()
    ] == [("abd", 1)]


@pytest.mark.parametrize("tables", ["tiny", "awkward", "empty"])
def test_fuzzy_name_candidates_match_brute_force(spark, request, tables):
    source = (
        get_sample_folder("sf0.001")
        if tables == "tiny"
        else request.getfixturevalue(tables)
    )
    entries = [
        (row["taxon_id"], row["taxon_scientific_name"])
        for row in read_rows(source, "checklist")
    ]
    checklist_names = {name for _, name in entries} - {None}
    atlas_names = {
        row["species_name"] for row in read_rows(source, "atlas_records")
    } - {None}
    pairs = brute_force_near_pairs(
        {name.strip(" ") for name in atlas_names} - checklist_names, checklist_names
    )
    expected = [
        (a, taxon_id, b, distance)
        for a, b, distance in pairs
        for taxon_id, name in entries
        if name == b
    ]
    assert to_multiset(fuzzy_name_candidates(spark, source)) == to_multiset(expected)

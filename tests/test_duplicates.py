"""Test near-duplicate matching and connected components against brute-force implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from lintel.analytics import queries
from lintel.analytics.duplicates import find_relisted_homes, find_similar_addresses
from lintel.operators.components import connected_components
from lintel.operators.near_texts import find_similar_pairs
from tests.support.builders import sighting, sightings_frame
from tests.support.compare import assert_same_rows, table_rows


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def groups(nodes, edges):
    """Map each node to its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 1), (2, 2), (2, 1000), (3, 20)])
def test_finds_all_similar_pairs_regardless_of_block_splitting(spark, max_edits, crowd):
    rng = random.Random(max_edits)

    def generate_affix():
        return "".join(rng.choices("abé", k=rng.randint(0, 4)))

    texts = {
        (
            rng.randint(0, 1),
            generate_affix() + rng.choice(["", "town"]) + generate_affix(),
        )
        for _ in range(300)
    }
    expected = [
        (key, a, b, distance)
        for (key, a), (other_key, b) in combinations(sorted(texts), 2)
        if key == other_key and (distance := edit_distance(a, b)) <= max_edits
    ]
    texts_df = spark.createDataFrame(sorted(texts), "key int, text string")
    actual = find_similar_pairs(texts_df, ["key"], max_edits, crowd).collect()
    assert_same_rows(
        [(key, *sorted(pair), distance) for key, *pair, distance in actual], expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(400), 400)
    edges = [*zip(path, path[1:]), *[(699, n) for n in range(400, 700)]]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)]
    expected = [
        (node, min(component))
        for node, component in groups(range(1000), edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


def test_relisted_homes_match_reference(spark, data_dir):
    rows_by_id = defaultdict(list)
    ids_by_match_key = defaultdict(list)
    for row in table_rows(data_dir, "daily_listings"):
        rows_by_id[row["id"]].append(row)
    for listing_id, rows in rows_by_id.items():
        earliest_row = min(rows, key=lambda row: (row["snapshot_date"], row["row_id"]))
        for column, min_length in (("address", 1), ("description", 40)):
            text = re.sub(
                r"[ \t\r\n]+", " ", (earliest_row[column] or "").lower()
            ).strip(" ")
            if len(text) >= min_length:
                ids_by_match_key[
                    earliest_row["area"], earliest_row["bedrooms"], column, text
                ].append(listing_id)

    expected = []
    edges = [pair for ids in ids_by_match_key.values() for pair in combinations(ids, 2)]
    for listing_id, component in groups(rows_by_id, edges).items():
        dates = [
            row["snapshot_date"]
            for member_id in component
            for row in rows_by_id[member_id]
        ]
        expected.append(
            (listing_id, min(component), len(component), min(dates), max(dates))
        )
    assert_same_rows(queries.relisted_homes(spark, data_dir), expected)


def test_links_relistings_transitively_by_address_and_description(spark):
    rows = [
        sighting(
            f"h{n:02d}", address=f"{n // 2} Road", description=f"{(n + 1) // 2:040d}"
        )
        for n in range(20)
    ]
    homes_df = find_relisted_homes(sightings_frame(spark, *rows))
    assert_same_rows(homes_df.select("home_id", "n_ids"), [("h00", 20)] * 20)

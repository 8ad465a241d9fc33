"""Tests for fuzzy matching and connected components against brute-force results."""

import json
import random
import string
from collections import Counter
from shelfscope.operators.components import connected_components
from shelfscope.plans.catalog import cross_store_fuzzy_match
from tests.helpers import collect_sorted_tuples, write_table


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_fuzzy_matches_equal_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(8)

    def generate_names(count):
        return {
            "".join(rng.choices("abé🌱", k=rng.randint(1, 5))) for _ in range(count)
        }

    long_name = "ab" * 150
    play_names = generate_names(200) | {long_name}
    appstore_names = generate_names(200) | {
        long_name + "x",
        "x" + long_name[1:],
        "ba" + long_name[2:],
    }
    write_table(
        tmp_path,
        "play_listings",
        [{"app": name} for name in [*play_names, *play_names, "", " ", None]],
    )
    bodies = [
        json.dumps({"name": f" {name.replace('a', 'A')}"})
        for name in [*appstore_names, ""]
    ]
    write_table(
        tmp_path,
        "store_responses",
        [{"http_status": 200, "body": body} for body in bodies],
    )

    pairs = [
        (left, right)
        for left in appstore_names - play_names
        for right in play_names
        if edit_distance(left, right) == 1
    ]
    match_counts = Counter(left for left, _ in pairs)
    assert collect_sorted_tuples(
        cross_store_fuzzy_match(spark, str(tmp_path))
    ) == sorted((*pair, match_counts[pair[0]]) for pair in pairs)


def make_listings_table(spark, play_names, appstore_names):
    rows = [
        *(("play", name) for name in play_names),
        *(("appstore", name) for name in appstore_names),
    ]
    return spark.createDataFrame(rows, "store string, app string")


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(9).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [tuple(pair), tuple(pair[::-1]), (999, 999)]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )

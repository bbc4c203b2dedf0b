"""Tests for nearest-place matching and account linking, checked against brute-force search."""

import math
import random
import re

import pytest

from tablewright.operators.components import connected_components_by_value
from tablewright.operators.joins import join_null_safe, join_with_suffix
from tablewright.plans.shop.duckdb_sql import VALIDATED_CARDS
from tablewright.plans.shop.reports import link_accounts, linked_customer_groups
from tests.comparison import assert_rows_equal, connect_duckdb, collect_sorted_rows

PLACES_SCHEMA = "place int, latitude double, longitude double"
POINTS_SCHEMA = "point int, latitude double, longitude double"


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_chain_and_star_graphs_each_form_one_component(frame):
    nodes = random.Random(4).sample(range(-(2**61), 2**61), 200)
    chain = nodes[:120]
    star = nodes[120:197]
    pair = nodes[197:199]
    isolated = nodes[199]
    node_values = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [
        *((node, "hub") for node in star),
        *((node, "pair") for node in pair * 2),
    ]
    node_values += [(isolated, "own"), (isolated, None), (chain[0], None)]
    components = {}
    labels_df = connected_components_by_value(
        frame("n bigint, v string", node_values), "n", "v"
    )
    for node, label in collect_sorted_rows(labels_df):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, pair)))
    assert all(label in members for label, members in components.items())


def test_accounts_are_linked_by_well_formed_cards_and_emails(frame):
    # These accounts are synthetic.
    accounts = [
        (5, "19", "a@shop.example"),
        (2, " 19 ", "b@shop.example"),
        (9, "18", " B@SHOP.EXAMPLE"),
        (3, "**19", ""),
        (4, "**19", " "),
        (6, None, "19"),
        (7, "019", None),
    ]
    linked_df = link_accounts(
        frame("customerid bigint, creditcard string, email string", accounts)
    )
    singletons = [(3, 3, 1, 0), (4, 4, 1, 0), (6, 6, 1, 0), (7, 7, 1, 1)]
    assert_rows_equal(
        linked_df, [(5, 2, 3, 2), (2, 2, 3, 2), (9, 2, 3, 2), *singletons]
    )


def test_linked_groups_match_brute_force_search(spark, awkward_dir):
    accounts_sql = f"""SELECT customerid, trim(creditcard, ' '), lower(trim(email, ' ')), is_valid
        FROM store_customers JOIN ({VALIDATED_CARDS}) USING (customerid)"""
    link_keys, invalid_accounts = {}, set()
    for account, card, email, is_valid in (
        connect_duckdb(awkward_dir).execute(accounts_sql).fetchall()
    ):
        link_keys[account] = {("email", email)} if email else set()
        if re.fullmatch("[0-9]+", card or ""):
            link_keys[account].add(("card", card))
        if is_valid is False:
            invalid_accounts.add(account)

    def summarize_group(account):
        group, previous_size = {account}, 0
        while len(group) > previous_size:
            previous_size, group_keys = len(group), set().union(
                *map(link_keys.get, group)
            )
            group |= {other for other in link_keys if link_keys[other] & group_keys}
        return account, min(group), len(group), len(group & invalid_accounts)

    assert_rows_equal(
        linked_customer_groups(spark, awkward_dir), map(summarize_group, link_keys)
    )


def test_null_safe_join_matches_null_keys(frame):
    left_df = frame("k int, a int", [(None, 1), (1, 2)])
    right_df = frame("k int, b int", [(None, 3), (2, 4)])
    joined_df = join_null_safe(left_df, right_df, ["k"], "full")
    assert_rows_equal(joined_df, [(None, 1, 3), (1, 2, None), (2, None, 4)])


def test_join_suffixes_column_names_differing_only_in_case(frame):
    left_df = frame("k int, id int", [(1, 2)])
    right_df = frame("k int, ID int, x int", [])
    assert join_with_suffix(left_df, right_df, ["k"], "_r").columns == [
        "k",
        "id",
        "ID_r",
        "x",
    ]

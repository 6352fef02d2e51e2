"""Queries with no SQL equivalent, checked against brute-force results or error bounds."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from orderloom.audits.queries import product_name_variant_groups
from orderloom.streaming.queries import stream_schema_evolution
from tests import brute_force
from tests.support import assert_rows, for_each_folder, collect_rows, select


def test_name_variant_groups_match_brute_force(spark, folders):
    def check(folder):
        counts = dict(
            select("product_name, count(*) FROM order_feed GROUP BY ALL", folder)
        )
        counts.pop(None, None)
        normalized = {
            name: re.sub("[ \t\xa0]", "", name.encode().lower().decode())
            for name in counts
        }
        distinct_names = {*normalized.values()}
        components = brute_force.components(
            distinct_names, brute_force.one_edit_pairs(distinct_names)
        )
        groups = defaultdict(list)
        for name in sorted(counts, key=lambda name: (-counts[name], name)):
            groups[components[normalized[name]]].append(name)
        assert_rows(
            product_name_variant_groups(spark, folder),
            [
                (n, counts[n], names[0], len(names))
                for names in groups.values()
                for n in names
            ],
        )

    for_each_folder(spark, folders, check)


def test_schema_evolution_preserves_all_rows_fields_and_values(spark, folders):
    def check(folder):
        ((line_count,),) = select("count(*) FROM json_lines", folder)
        source_counts = select(
            "field_name, count(*) FILTER (value_kind <> 'json_null') FROM json_values "
            "GROUP BY ALL",
            folder,
        )
        source_counts = [
            (name if name == name.lower() else "rescued_fields", n)
            for name, n in source_counts
        ]
        history_df = stream_schema_evolution(spark, folder)
        final_df = history_df.filter(
            "refresh_no = 3 AND table_name = 'bronze_orders_evolving'"
        )
        bronze_counts = collect_rows(
            final_df.select("column_name", "non_null_rows", "table_rows")
        )
        assert {(name, n, line_count) for name, n in source_counts} < set(bronze_counts)

    for_each_folder(spark, folders, check)

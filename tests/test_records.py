"""Tests for parsing, formatting, nesting, validating and generating purchases."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from spendmap.jobs.quarantine import ValidatedFeed
from spendmap.operators import records, repair
from spendmap.plans import records as jobs
from spendmap.schemas import NUMBERED_LINES
from spendmap.session import create_local_df
from spendmap.sources.inputs import Inputs
from spendmap.sources.synthetic import generate_purchases
from spendmap.streaming.feeds import read_text_stream
from tests.support import (
    to_multiset,
    create_single_column_df,
    line,
    create_networks_df,
    purchase,
    create_purchases_df,
)

WEEK = datetime(2017, 10, 1), datetime(2017, 10, 8)


def test_lines_split_at_every_comma(spark):
    lines = ["", "pen", 'a "b,c",1,t,toys,ip', " pen , 2 ,,,,extra"]
    assert records.parse_purchases(create_single_column_df(spark, lines)).collect() == [
        ("", None, None, None, None),
        ("pen", None, None, None, None),
        ('a "b', None, "1", "t", "toys"),
        (" pen ", 2.0, "", "", ""),
    ]


@pytest.mark.parametrize("faulty", ["pen,1,now,toys", "pen,$1,now,toys,1.0.0.5"])
def test_strict_parsing_fails_even_if_invalid_field_is_not_selected(spark, faulty):
    assert (
        records.parse_purchases(
            create_single_column_df(spark, [line()]), strict=True
        ).count()
        == 1
    )
    parsed_df = records.parse_purchases(
        create_single_column_df(spark, [line(), faulty]), strict=True
    )
    with pytest.raises(SparkRuntimeException, match="Short line or unreadable price"):
        parsed_df.select("category").collect()


def test_record_operators_support_streaming_dataframes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(line(client="0.0.1.1") + "\n")
    parsed_df = records.with_ip_number(
        records.parse_purchases(read_text_stream(spark, str(tmp_path)))
    )
    writer = (
        parsed_df.writeStream.format("memory")
        .queryName("parsed")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    assert spark.table("parsed").select("product", "ip_num").collect() == [("pen", 257)]


def test_nest_and_flatten_round_trip(spark, awkward_dir):
    purchases_df = Inputs(spark, awkward_dir).purchases
    nested_df = records.nest_purchases(purchases_df)
    assert nested_df.filter("product IS NULL").isEmpty()
    assert to_multiset(records.flatten_purchases(nested_df)) == to_multiset(
        purchases_df.drop("dt")
    )


def test_validation_routes_each_line_to_one_output_and_is_idempotent(spark, tmp_path):
    lines = [
        line(),
        "",
        line(product=""),
        line(price="x"),
        line(category=""),
        line(client="::1"),
    ]
    outputs = ValidatedFeed(spark, str(tmp_path / "validated"))
    for _ in range(2):
        outputs.replace(create_local_df(spark, list(enumerate(lines)), NUMBERED_LINES))
    valid_row = (0, "pen", 1.0, datetime(2017, 10, 2, 12), "office", "1.0.0.5")
    error_codes = ["short", "no_product", "bad_price", "no_category", "bad_ip"]
    assert outputs.purchases().collect() == [valid_row]
    assert to_multiset(outputs.quarantined()) == to_multiset(
        zip(range(1, 6), lines[1:], error_codes, strict=True)
    )

    outputs.replace(create_local_df(spark, [(0, line())], NUMBERED_LINES))
    assert outputs.quarantined().isEmpty()


def test_repairs_only_lines_shifted_by_commas_in_product_name(spark):
    names = ['"pen, large"', "a,b,c", "issue 2017-10-04,5", ","]
    ineligible = [
        line(),
        line() + ",extra",
        line(product="a,b", price="x"),
        "a,b,c,d,e,f",
        "",
    ]
    ineligible += [line(product="a,b", client="junk"), line(category="a,b")]
    lines_df = create_single_column_df(
        spark, [line(product=name) + ",retry" for name in names] + ineligible
    )
    expected = [purchase(product=name)[:5] for name in names]
    assert repair.repair_shifted_lines(lines_df).collect() == expected


def test_repair_recovers_sample_product_names_with_commas(spark, sample_dir):
    repaired = jobs.repair_shifted_lines(spark, sample_dir).collect()
    statuses = dict(jobs.validate_purchase_lines(spark, sample_dir).collect())
    assert repaired
    assert all("," in row.product and statuses[row.line_no] != "ok" for row in repaired)


def test_category_variants_map_to_most_frequent_spelling(spark):
    variants = ["Décor", " décor ", "de\u0301cor", "toys"]
    categories = [*variants, "décor", "décor", "Toys", "decor", "", None]
    purchases_df = create_purchases_df(
        spark, [purchase(category=name) for name in categories]
    )
    result_df = repair.find_category_variants(purchases_df)
    assert to_multiset(result_df) == to_multiset(
        zip(variants, ["décor"] * 3 + ["Toys"], [1] * 4, strict=True)
    )


def test_generated_purchases_are_uniform_and_round_trip_through_wire_format(spark):
    networks_df = create_networks_df(
        spark, [("10.0.0.9/24", 1), ("192.0.2.8/31", 2), ("junk", 3)]
    )
    generated_df = generate_purchases(networks_df, 8000, *WEEK)
    rows = generated_df.collect()
    assert len(rows) == 8000
    for field, prefix in (("product", "prod_"), ("category", "cat_")):
        counts = Counter(row[field] for row in rows)
        assert set(counts) == {f"{prefix}{i}" for i in range(20)}
        assert 300 < min(counts.values()) <= max(counts.values()) < 500
    assert len({(row.product, row.category) for row in rows}) == 400
    assert {row.client_ip for row in rows} == {"10.0.0.1", "0.0.0.0"}
    assert {row.datetime[:10] for row in rows} == {
        f"2017-10-0{day}" for day in range(1, 8)
    }
    assert all(0 <= row.price < 1000 for row in rows)
    assert to_multiset(
        records.parse_purchases(records.format_purchases(generated_df))
    ) == to_multiset(rows)


def test_generated_purchases_depend_on_seed_not_partitioning(spark, either_join):
    networks_df = create_networks_df(spark, [(f"10.0.{i}.0/24", 1) for i in range(20)])
    first_run = to_multiset(generate_purchases(networks_df, 200, *WEEK, seed=1))
    assert (
        to_multiset(generate_purchases(networks_df.repartition(3), 200, *WEEK, seed=1))
        == first_run
    )
    assert to_multiset(generate_purchases(networks_df, 200, *WEEK, seed=2)) != first_run


def test_generate_purchases_requires_valid_cidr_block(spark):
    with pytest.raises(ValueError, match="no valid block"):
        generate_purchases(create_networks_df(spark, [("junk", 1)]), 1, *WEEK)

"""Test condition selection, record linkage and derived columns. All patient data is synthetic."""

import logging
import re
from collections import Counter
from datetime import date

import pytest

from epitally import joins
from epitally.operators import conditions, derive
from epitally.operators.deprivation import link_deprivation
from epitally.operators.practice_moves import union_sources
from epitally.operators.record_link import link_records, repeated_ids
from epitally.plans import (
    cleaning,
    crude,
    linkage,
    linkage_sql,
    processing,
    processing_sql,
)
from epitally.plans.standard_sql import parse_day_first_date
from epitally.sources.tables import read_table
from epitally.study.process import build_cohort
from epitally.study.settings import ConditionChoice, Processing
from tests.support import (
    assert_same_table,
    physical_plan,
    rows,
    run_sql,
    spark_settings,
    table,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_falls_back_to_equivalent_salted_join(spark, monkeypatch, how):
    facts = spark.range(0, 3000, 1, 6).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup = spark.range(30).selectExpr("id AS key", "-id AS score")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in physical_plan(
            joins.join_lookup(facts, lookup, ["key"], how)
        )
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        salted_df = joins.join_lookup(facts, lookup, ["key"], how)
        assert re.search(r"SortMergeJoin \[key#\w+, _salt", physical_plan(salted_df))
        assert_same_table(salted_df, facts.join(lookup, "key", how))


def test_hot_keys_and_null_ids_do_not_skew_joins(spark):
    cohort = spark.range(0, 9000, 1, 1).selectExpr(
        "id", "IF(id < 6000, NULL, id) AS patient_id", "id DIV 6000 AS key"
    )
    records = spark.range(9000).selectExpr("id AS patid", "id AS line_no", "'1' AS imd")
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        salted_df = joins.join_salted(
            cohort, spark.range(2).toDF("key"), ["key"], "inner"
        )
        for df in (
            salted_df,
            link_records(cohort, records),
            link_deprivation(cohort, [records]),
        ):
            partition_sizes = Counter(
                row.task
                for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
            )
            assert (
                partition_sizes.total() == 9000 and max(partition_sizes.values()) < 3000
            )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_null_id_does_not_match_on_placeholder_join_key(spark, kind):
    cohort = table(spark, f"patient_id {kind}, practice_id string", [(None, "p1")])
    records = cohort.selectExpr(
        f"{kind}(hash(practice_id)) AS patid", "'2001-01-01' AS hes_stroke"
    )
    assert rows(link_records(cohort, records), "link_status", "hes_stroke") == [
        ("none", None)
    ]


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_selects_listed_condition_slot_from_csv_and_parquet(spark, out, kind):
    schema = "ID string, `BD_MEDI:CPRD_A:1` string, `BD_MEDI:CPRD_A:2` string, `BD_MEDI:CPRD_B:3` string"
    getattr(out, f"write_{kind}")(
        "extract", table(spark, schema, [("1", "first", "second", "other")]).coalesce(1)
    )
    cohort = build_cohort(
        out,
        Processing(
            out.path("extract"), conditions=ConditionChoice(["BD_MEDI:CPRD_A:2"])
        ),
    )
    assert cohort.first().asDict() == {"ID": "1", "BD_A": "second"}


def test_delivery_columns_are_matched_and_reported_per_file(
    spark, awkward_tables, out, caplog
):
    result = processing.process_mapped_delivery(
        spark, awkward_tables, out.root, age_threshold=30
    )
    expected_names = {
        None,
        "Hay fever",
        "Rosacea",
        "rosacea",
        "BD_ASTHMA",
        "BD_KNEEP_AIN",
    }
    assert {name for (name,) in rows(result, "condition_name")} == expected_names
    assert set(rows(result, "age_binary")) == {(None,), ("Under 30",), ("30 and over",)}
    report = out.read_csv(
        "selected_columns",
        {"file_name": "STRING", "n_selected": "INT", "matched": "BOOLEAN"},
    )
    assert rows(report) == [
        ("broken header.csv", 0, False),
        ("order.csv", 4, True),
        ("slots.csv", 3, True),
        ("unmapped.csv", 3, False),
    ]
    assert "unmapped.csv" in caplog.text and "slots.csv" not in caplog.text


def test_gold_only_mapped_condition_is_recognised_after_union(spark, out):
    gold = conditions.coalesce_condition_columns(
        table(spark, "id int, x string", []), {"Gout": ["x"]}, dropped=["x"]
    )
    out.write_parquet("cohort", union_sources(gold, table(spark, "id int", [1])))
    assert conditions.condition_columns(out.read_parquet("cohort")) == ["Gout"]


def test_unmatched_condition_list_keeps_all_columns_and_warns(spark, caplog):
    extract = table(
        spark,
        "id int, `BD_MEDI:CPRD_PSEUDO_GOUT:1` string, `BD_MEDI:ASTHMA:2` string",
        [],
    )
    assert conditions.select_listed_conditions(extract, ["BD_GOUT"]).columns == [
        "id",
        "BD_MEDI:CPRD_PSEUDO_GOUT:1",
    ]
    assert not caplog.records
    assert (
        conditions.select_listed_conditions(extract, ["BD_STROKE"]).columns
        == extract.columns
    )
    assert "matches no condition column" in caplog.text


def test_renamed_conditions_are_recognised_after_parquet_round_trip(spark, out):
    extract = table(
        spark, "id int, `BD_MEDI:A` string, `BD_MEDI:CPRD_A` string", [(1, "", "x")]
    )
    coalesced_df = conditions.coalesce_condition_columns(
        extract, {"Café, any": extract.columns[1:]}, dropped=extract.columns[1:]
    )
    out.write_parquet("cohort", derive.blanks_to_null(coalesced_df))
    assert conditions.condition_columns(out.read_parquet("cohort")) == ["Café, any"]
    assert rows(out.read_parquet("cohort")) == [(1, "x")]
    with pytest.raises(ValueError, match="more than case"):
        conditions.coalesce_condition_columns(
            extract, {"Gout": [], "gout": []}, dropped=[]
        )


def test_union_sources_casts_mismatched_types_to_string(spark):
    gold = table(
        spark,
        "PATIENT_ID string, INDEX_DATE string, bmi double",
        [("no number", "7-3-2002", 20.0)],
    )
    aurum = table(
        spark,
        "patient_id bigint, index_date date, bmi double",
        [(1, date(2003, 4, 8), None)],
    )
    union_df = union_sources(gold, aurum, "d-M-yyyy")
    assert rows(union_df) == [
        ("aurum", "1", "8-4-2003", None),
        ("gold", "no number", "7-3-2002", 20),
    ]


def test_duplicate_ids_on_either_side_are_not_linked(spark):
    cohort = table(
        spark, "patient_id string", ["1", "2", "3", "3", "4", "not a number", None]
    )
    records = table(
        spark,
        "patid bigint, code string",
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (9, "d")],
    )
    duplicate_ids = repeated_ids(cohort, records)
    assert rows(duplicate_ids) == [("2", 1, 2), ("3", 2, 1)]
    assert rows(link_records(cohort, records, repeats=duplicate_ids)) == [
        (None, "none", None),
        ("1", "linked", "a"),
        ("2", "ambiguous", None),
        *[("3", "ambiguous", None)] * 2,
        ("4", "none", None),
        ("not a number", "none", None),
    ]


def test_strict_linkage_fails_before_writing_cohort(spark, awkward_tables, out):
    with pytest.raises(ValueError, match="not one to one"):
        linkage.hospital_link(spark, awkward_tables, out.root, strict=True)
    assert not out.has("cohort")
    expected = run_sql(
        "SELECT patid AS link_id FROM hospital_records GROUP BY 1 HAVING count(*) > 1",
        awkward_tables,
    )
    assert_same_table(out.read_parquet("repeated_ids").select("link_id"), expected)


def test_later_deprivation_file_takes_precedence_even_when_value_is_null(spark):
    cohort = table(
        spark,
        "patient_id int, practice_id string",
        [(1, "p1"), (2, "p2"), (3, "p3"), (4, None)],
    )
    schema = "line_no int, pracid string, imd string"
    earlier_df = table(spark, schema, [(8, "1", "1"), (9, "2", "2"), (10, "3", "3*")])
    later_df = table(spark, schema, [(1, "1", "'7'"), (2, "2", None), (3, None, "9")])
    linked_df = link_deprivation(cohort, [earlier_df, later_df])
    assert rows(linked_df, "patient_id", "imd_pracid") == [
        (1, "7"),
        (2, None),
        (3, "3"),
        (4, None),
    ]
    with pytest.raises(ValueError, match="keyed by patid or pracid"):
        link_deprivation(cohort, [later_df.withColumnRenamed("pracid", "postcode")])


def test_recode_applies_rules_sequentially(spark):
    cohort = table(spark, "original string", ["a", "b", "c", "d", "", None]).selectExpr(
        "*", "original AS level"
    )
    recoded_df = derive.recode(
        cohort, {"level": {"b": ["a"], "c": ["b"], "a": ["d"]}, "original": {}}
    )
    assert rows(recoded_df) == [
        (None, None),
        ("", ""),
        ("a", "c"),
        ("b", "c"),
        ("c", "c"),
        ("d", "a"),
    ]


def test_merge_earliest_dates_drops_inputs_but_keeps_composites(spark):
    cohort = table(
        spark,
        "a string, b string, c date, d string",
        [("2003-01-01", "NA", date(2002, 1, 1), "x")],
    )
    merged_df = derive.merge_earliest_dates(
        cohort, {"ab": ["a", "b"], "abc": ["ab", "c"], "alone": ["d"]}, drop_inputs=True
    )
    assert merged_df.first().asDict() == {
        "d": "x",
        "ab": date(2003, 1, 1),
        "abc": date(2002, 1, 1),
    }


def test_group_rules_validate_label_count():
    with pytest.raises(ValueError, match="five labels"):
        derive.QuintileRule(labels=("low", "high"))
    with pytest.raises(ValueError, match="two labels"):
        derive.AgeGroupRule(labels=("young",))


def test_default_age_labels_use_threshold(spark):
    result = derive.with_age_group(
        table(spark, "age string", ["40", "65"]), derive.AgeGroupRule(threshold=65)
    )
    assert rows(result) == [("40", "Under 65"), ("65", "65 and over")]


def test_derives_groups_from_numeric_columns(spark):
    cohort = table(
        spark, "imd_decile double, age double", [(3.7, 17.9), (float("nan"), 65.0)]
    )
    result = derive.with_age_group(
        derive.with_quintile(cohort),
        derive.AgeGroupRule(threshold=65, labels=("a", "b")),
    )
    assert rows(result, "imd_quintile", "age_binary") == [(None, "b"), ("Q2", "a")]


def test_processing_is_idempotent_and_writes_full_cohort_and_reports(
    spark, awkward_tables, out
):
    first_result = processing.process_enriched_cohort(
        spark, awkward_tables, out.root
    ).toArrow()
    assert_same_table(
        processing.process_enriched_cohort(spark, awkward_tables, out.root),
        first_result,
    )

    stored_columns = set(out.read_parquet("cohort").columns)
    assert {
        "bd_gout",
        "townsend",
        "hes_type_2_diabetes",
        "bd_any_stroke",
    } <= stored_columns
    assert not stored_columns & {
        "bd_stroke",
        "hes_stroke",
        "bd_heart_failure",
        "hes_heart_failure",
    }
    link_counts = run_sql(linkage_sql.PRACTICE_LINK_STATS, awkward_tables)
    assert_same_table(
        out.read_csv("link_counts", dict.fromkeys(link_counts.column_names, "BIGINT")),
        link_counts,
    )
    assert out.read_parquet("repeated_ids").filter("n_cohort > 1").count() > 0


def test_counts_unparseable_dates_in_merged_columns(spark, awkward_tables, out, caplog):
    cleaning.earliest_condition_dates(
        spark, awkward_tables, out.root, drop_inputs=False
    )
    assert "bd_stroke" in out.read_parquet("cohort").columns
    reported = dict(
        rows(
            out.read_csv(
                "unreadable_dates", {"column_name": "STRING", "n_unreadable": "BIGINT"}
            )
        )
    )
    errors = cleaning.validate_cohort_dates(spark, awkward_tables).filter(
        "problem = 'unreadable'"
    )
    patient_ids = read_table(spark, awkward_tables, "patients").select("patient_id")
    expected = dict(
        rows(errors.join(patient_ids, "patient_id").groupBy("column_name").count())
    )
    assert len(reported) == 6 and reported == {
        name: expected[name] for name in reported
    }
    assert "unreadable dates" in caplog.text


def test_rates_from_csv_report_rejected_lines_and_unparseable_follow_up_dates(
    spark, awkward_tables, out
):
    crude.crude_rates_from_csv(spark, awkward_tables, out.root)
    reported = dict(
        rows(
            out.read_csv(
                "unreadable_dates", {"column_name": "STRING", "n_unreadable": "BIGINT"}
            )
        )
    )
    count_exprs = (
        f"count(*) FILTER ({name} <> '' AND {parse_day_first_date(name)} IS NULL) AS {name}"
        for name in reported
    )
    expected = run_sql(
        f"SELECT {', '.join(count_exprs)} FROM ({processing_sql.PROCESS_CSV_EXTRACT})",
        awkward_tables,
    )
    assert (
        list(reported) == ["end_date", "index_date"]
        and [reported] == expected.to_pylist()
    )
    n_rejected = sum(
        run_sql(processing_sql.REJECTED_LINE_SUMMARY, awkward_tables)[
            "n_lines"
        ].to_pylist()
    )
    assert (
        out.read_csv(
            "rejected_lines", {"file_name": "STRING", "line_no": "BIGINT"}
        ).count()
        == n_rejected
    )


def test_validation_quarantines_invalid_rows_without_data_loss(
    spark, awkward_tables, out
):
    with pytest.raises(ValueError, match="cannot be read as yyyy-MM-dd"):
        cleaning.validate_cohort_dates(spark, awkward_tables, out.root, strict=True)
    assert not out.has("cohort")

    errors = cleaning.validate_cohort_dates(spark, awkward_tables, out.root)
    valid_df = out.read_parquet("cohort")
    quarantine_df = out.read_parquet("quarantine")
    assert (
        valid_df.count() + quarantine_df.count()
        == read_table(spark, awkward_tables, "patients").count()
    )
    assert set(rows(quarantine_df, "patient_id")) == set(
        rows(errors.filter("column_name LIKE '%date'"), "patient_id")
    )
    assert (
        dict(valid_df.dtypes)["bd_gout"]
        == dict(valid_df.dtypes)["index_date"]
        == "date"
    )

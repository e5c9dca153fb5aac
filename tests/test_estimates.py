"""Tests for sketch error bounds, model accuracy on held-out offers, and the code paths for very large groups."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean, median, mode

import pytest
from pyspark.sql import functions as F

from tests.brute_force import estimates as brute_force
from tests.brute_force.files import ingest_statistics
from tests.support import as_tuples, assert_same_rows, load
from wagelens.frames import create_literal_df
from wagelens.models.region import RegionModel
from wagelens.models.salary import SalaryModel
from wagelens.models.sector import assign_sectors
from wagelens.operators import sketches
from wagelens.operators.clipping import compute_clipped_pay_gap
from wagelens.operators.effects import estimate_region_pay_effects
from wagelens.operators.titles import cluster_titles
from wagelens.plans import estimates, offers, wages
from wagelens.sources.tables import read_table

EARLY = datetime(2025, 1, 1)
TEST_FROM = datetime(2025, 10, 1)


def assert_close_in_rank(percentiles, values):
    assert (
        list(percentiles) == sorted(percentiles)
        and min(values) <= percentiles[0]
        and percentiles[-1] <= max(values)
    )
    for fraction, estimate in zip((0.25, 0.5, 0.75, 0.9), percentiles, strict=True):
        assert sum(value < estimate for value in values) <= (fraction + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (fraction - 0.01) * len(
            values
        )


def group_by_region_and_period(rows):
    groups = defaultdict(list)
    for row in rows:
        for period in (
            (f"{row.scraped_at:%Y-%m}", "all") if row.region is not None else ()
        ):
            groups[row.region, period].append(row)
    return groups


def test_wage_percentiles(spark, data_dir):
    values = [
        row.value for row in load(data_dir, "wages_by_region") if row.value is not None
    ]
    values = list(filter(math.isfinite, values))
    [(count, *percentiles)] = as_tuples(wages.wage_percentiles(spark, data_dir))
    assert count == len(values)
    if values:
        assert_close_in_rank(percentiles, values)
    else:
        assert percentiles == [None] * 4


def test_salary_percentiles(spark, data_dir):
    groups = group_by_region_and_period(
        row for row in load(data_dir, "job_listings") if row.salary_offer is not None
    )
    result = as_tuples(offers.offer_percentiles_approx(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for region, period, _, *percentiles in result:
        assert_close_in_rank(
            percentiles, [row.salary_offer for row in groups[region, period]]
        )


def test_distinct_adverts(spark, data_dir):
    groups = group_by_region_and_period(load(data_dir, "job_listings"))
    result = as_tuples(offers.distinct_adverts_approx(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for region, period, _, estimate in result:
        exact = len(
            {
                (row.source, row.job_title, row.salary_offer)
                for row in groups[region, period]
            }
        )
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_stored_sketches_merge_over_any_date_range(spark, sample_dir, store):
    offers.offer_percentiles_approx(spark, sample_dir, store)
    sketches_df = store.read("salary_sketches").filter(
        F.col("month_start").between("2025-03-01", "2025-05-01")
    )
    groups = group_by_region_and_period(
        row for row in load(sample_dir, "job_listings") if row.salary_offer is not None
    )
    for region, _, _, *actual in as_tuples(
        sketches.estimate_salary_percentiles(sketches_df).filter("period = 'all'")
    ):
        assert_close_in_rank(
            actual,
            [
                row.salary_offer
                for month in "345"
                for row in groups[region, f"2025-0{month}"]
            ],
        )


def test_frequent_titles(spark, data_dir):
    rows = [(row.source, row.job_title) for row in load(data_dir, "job_listings")]
    counts = Counter(row for row in rows if None not in row)
    totals = Counter(source for source, _ in counts.elements())
    reported = {
        row[:2]: row[2:]
        for row in as_tuples(offers.frequent_titles_approx(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= reported.keys()
    for key, (total, estimate) in reported.items():
        assert (
            total == totals[key[0]]
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_frequent_titles_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    title = (
        F.when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(400_000).select(
        F.lit("portal").alias("source"), title.alias("job_title")
    )
    [result] = sketches.find_frequent_titles(df).collect()
    assert result.job_title == "just in" and abs(result.estimated_offers - 2_000) <= 400


@pytest.mark.parametrize("max_rounds", [1, 50])
def test_clipping_respects_max_rounds(spark, awkward_dir, max_rounds):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("job_listings", "wages_timeseries")
    ]
    result = compute_clipped_pay_gap(*tables, max_rounds=max_rounds)
    assert_same_rows(result, brute_force.clipped_pay_gap(awkward_dir, max_rounds))


def test_clipping_keeps_salary_at_exactly_three_standard_deviations(spark, tables):
    pay = {
        "On": [40_000] * 17 + [36_500, 43_500],
        "Beyond": [40_000] * 18 + [36_500, 43_500],
        "Lone": [-(2**31)],
    }
    rows = [
        (region, salary, None, None, 1, EARLY)
        for region, salaries in pay.items()
        for salary in salaries
    ]
    result = estimates.clipped_pay_gap(
        spark, tables(job_listings=rows, wages_timeseries=[])
    )
    expected = [("On", 0, 19, 0), ("Beyond", 1, 18, 2), ("Lone", 0, 1, 0)]
    assert_same_rows(
        result.select("region", "rounds", "kept_offers", "dropped_offers"), expected
    )


def test_title_clusters_match_brute_force_with_distributed_contraction(
    spark, awkward_dir
):
    result = cluster_titles(
        read_table(spark, awkward_dir, "job_listings"), edges_per_task=0
    )
    assert_same_rows(result, brute_force.title_families(awkward_dir))


def test_region_effects_with_chained_and_disconnected_regions(spark, tables):
    pay = [
        ("A", "x", 20),
        ("A", "x", 21),
        ("B", "x", 30),
        ("B", "y", 50),
        ("C", "y", 45),
        ("C", "only here", 99),
    ]
    pay += [("D", "z", 20), ("E", "z", 40), ("E", "z", 44), ("F", "alone", 33)]
    data_dir = tables(
        job_listings=[
            (region, amount * 1_000, title, None, 1, EARLY)
            for region, title, amount in pay
        ]
    )
    result = estimate_region_pay_effects(read_table(spark, data_dir, "job_listings"))
    assert_same_rows(result, brute_force.region_pay_effects(data_dir))


def test_region_effects_with_conjugate_gradient_solver(spark, small_dir):
    result = estimate_region_pay_effects(read_table(spark, small_dir, "job_listings"))
    assert_same_rows(result, brute_force.region_pay_effects(small_dir))


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_salary_model_beats_median_baseline_on_holdout(spark, store, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [
        row
        for row in load(data_dir, "job_listings")
        if 15_000 <= (row.salary_offer or 0) <= 200_000
    ]
    train_median = median(
        row.salary_offer for row in rows if row.scraped_at < TEST_FROM
    )
    holdout = defaultdict(list)
    for row in rows:
        if row.scraped_at >= TEST_FROM:
            holdout[row.job_title, row.region, row.source].append(row.salary_offer)
    result = as_tuples(estimates.predict_salary(spark, data_dir, store))

    assert_same_rows(
        [row[:5] for row in result],
        [(*key, len(pay), fmean(pay)) for key, pay in holdout.items()],
    )
    mae = fmean(abs(salary - row[5]) for row in result for salary in holdout[row[:3]])
    baseline_mae = fmean(
        abs(salary - train_median) for pay in holdout.values() for salary in pay
    )
    assert mae <= 0.7 * baseline_mae
    assert_same_rows(
        store.read("reports/salary_model_error"),
        [(sum(map(len, holdout.values())), mae, baseline_mae)],
    )


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_region_model_beats_majority_class_baseline_on_holdout(
    spark, store, request, folder
):
    data_dir = request.getfixturevalue(folder)
    known_regions = {row.region for row in load(data_dir, "region_names")}
    titled_rows = [
        row for row in load(data_dir, "job_listings") if row.job_title is not None
    ]
    holdout = [
        row
        for row in titled_rows
        if row.region in known_regions and row.scraped_at >= TEST_FROM
    ]
    mode_region = mode(
        row.region
        for row in titled_rows
        if row.region in known_regions and row.scraped_at < TEST_FROM
    )
    result = as_tuples(estimates.impute_region(spark, data_dir, store))

    unknown_counts = Counter(
        row.job_title for row in titled_rows if row.region in (None, "Neznamy")
    )
    test_counts = Counter(row.job_title for row in holdout)
    titles = {row.job_title for row in titled_rows}
    assert_same_rows(
        [row[:3] for row in result],
        [(t, unknown_counts[t], test_counts[t]) for t in titles],
    )
    assert all(
        region in known_regions and 0 <= confidence <= 1
        for *_, region, confidence in result
    )
    predictions = {row[0]: row[3] for row in result}
    accuracy = fmean(predictions[row.job_title] == row.region for row in holdout)
    baseline_accuracy = fmean(row.region == mode_region for row in holdout)
    assert accuracy >= 1.5 * baseline_accuracy
    assert_same_rows(
        store.read("reports/region_model_accuracy"),
        [(len(holdout), accuracy, baseline_accuracy)],
    )


def test_stored_models_score_unseen_inputs_without_holdout_leakage(
    spark, tables, store
):
    rows = [
        ("North", 30_000, "Cook", "portal", 1, EARLY),
        ("South", 190_000, "Cook", "portal", 1, TEST_FROM),
    ]
    data_dir = tables(job_listings=rows, region_names=[("n", "North"), ("s", "South")])
    estimates.predict_salary(spark, data_dir, store)
    estimates.impute_region(spark, data_dir, store)
    cases = [
        ("Cook", "South", "portal"),
        ("Never seen", "Nowhere", "new"),
        ("", "", ""),
        (None, None, None),
    ] * 2
    new_offers_df = create_literal_df(
        spark, cases, "job_title string, region string, source string"
    )
    assert_same_rows(
        SalaryModel.load(store).predict(new_offers_df),
        [(*case, 30_000.0) for case in cases],
    )
    assert_same_rows(
        RegionModel.load(store).predict(new_offers_df),
        [(*case, "North", 1.0) for case in cases],
    )


@pytest.mark.parametrize("job", [estimates.predict_salary, estimates.impute_region])
def test_empty_training_set_returns_no_predictions(spark, tables, job):
    data_dir = tables(
        job_listings=[("North", 30_000, "Cook", "portal", 1, TEST_FROM)],
        region_names=[("n", "North")],
    )
    assert job(spark, data_dir).isEmpty()


def test_assigns_sectors_by_label_or_title_similarity(spark, tables, store):
    health = "Zdravotnictví"
    building = "Stavebnictví"
    farming = "Zemědělství"
    wages_csv = f"a,b\n{health},50000\n{building},37000\n{building},38000\nCelkem,44000".encode()
    pay = [
        ("Zdravotní sestra", 45_000),
        ("ZEMEDELEC", 30_000),
        ("Stavební dělník", 40_000),
        ("Zedník", 42_000),
    ]
    pay += [("Zedník", None), ("Kuchař", 200), (None, 35_000)]
    labels = [
        (1, "zedník", building, EARLY),
        (2, "Lékař", health, EARLY),
        (3, "Oráč", farming, EARLY),
    ]
    labels += [
        (4, "Kuchař", health, TEST_FROM),
        (5, "Zedník", building, TEST_FROM),
        (6, "Lékař", farming, TEST_FROM),
    ]
    data_dir = tables(
        job_listings=[
            ("North", salary, title, None, 1, EARLY) for title, salary in pay
        ],
        sector_labels=[*labels, labels[4], (7, "Pilot", None, EARLY)],
        stat_files=[(1, 1, "wages_by_sector", 1, 1, "/a.csv", EARLY, 200, wages_csv)],
        landing_pages=[],
    )
    sectors = {
        (health, 1, 45_000.0, 50_000.0, -5_000.0): {"Zdravotní sestra": 1, "Lékař": 0},
        (building, 2, 41_000.0, 38_000.0, 3_000.0): {
            "Stavební dělník": 1,
            "Zedník": 1,
            "zedník": 0,
        },
        (farming, 1, 30_000.0, None, None): {"ZEMEDELEC": 1, "Oráč": 0},
        (None, 2, 17_600.0, None, None): {"Kuchař": 1, None: 1, "Pilot": 0},
    }
    expected = [
        (title, name, n, *stats)
        for (name, *stats), titles in sectors.items()
        for title, n in titles.items()
    ]
    assert_same_rows(estimates.sector_pay_gap(spark, data_dir, store), expected)
    columns = ["sector", "offers", "avg_offer", "avg_wage", "pay_gap", "offer_share"]
    assert_same_rows(
        store.read("sector_comparison")[columns],
        [(*stats, stats[1] / 6) for stats in sectors],
    )
    assert_same_rows(store.read("reports/sector_model_quality"), [(3, 2 / 3, 0.5)])


def test_low_similarity_titles_are_not_assigned_a_sector(spark):
    health = "Zdravotní a sociální péče"
    transport = "Doprava a skladování"
    farming = "Zemědělství, lesnictví"
    names = [
        health,
        transport,
        farming,
        "Stavebnictví",
        "Vzdělávání",
        "Peněžnictví a pojišťovnictví",
    ]
    expected = {
        "Zdravotní sestra": health,
        "Sociální pracovník": health,
        "Zemědělec": farming,
    }
    expected["Dispečer dopravy"] = transport
    negatives = [
        "Účetní",
        "Právník",
        "Sales manager",
        "Kuchař",
        "Opravář",
        "Asistentka ředitele",
        "Pekař",
        "Dělník",
    ]
    assigned_df = assign_sectors(
        create_literal_df(
            spark, [(title,) for title in [*expected, *negatives]], "job_title string"
        ),
        create_literal_df(spark, zip(names, names), "sector string, phrase string"),
    )
    assert dict(as_tuples(assigned_df.select("job_title", "sector"))) == expected


@pytest.mark.parametrize(
    ("folder", "share", "precision"),
    [("small_dir", 0.6, 0.7), ("sample_dir", 0.7, 0.9)],
)
def test_sector_model_meets_precision_and_coverage_on_holdout(
    spark, store, request, folder, share, precision
):
    data_dir = request.getfixturevalue(folder)
    labels = {
        row.label_id: row
        for row in load(data_dir, "sector_labels")
        if None not in (row.job_title, row.sector)
    }
    holdout = [row for row in labels.values() if row.labelled_at >= TEST_FROM]
    predictions = dict(
        as_tuples(
            estimates.sector_pay_gap(spark, data_dir, store).select(
                "job_title", "sector"
            )
        )
    )
    is_correct = [
        predictions[row.job_title] == row.sector
        for row in holdout
        if predictions[row.job_title]
    ]
    assert fmean(is_correct) >= precision and len(is_correct) >= share * len(holdout)
    expected_metrics = len(holdout), len(is_correct) / len(holdout), fmean(is_correct)
    assert_same_rows(store.read("reports/sector_model_quality"), [expected_metrics])


def test_sector_pay_gap_uses_keywords_csv_and_latest_run_wages(spark, tables, tmp_path):
    releases = [
        (
            run,
            run,
            "wages_by_sector",
            1,
            1,
            "/a.csv",
            EARLY,
            200,
            f"a,b\nBuilding,{wage}".encode(),
        )
        for run, wage in ((1, 30_000), (2, 35_000))
    ]
    data_dir = tables(
        stat_files=releases,
        landing_pages=[],
        job_listings=[("North", 40_000, "Mason", None, 1, EARLY)],
    )
    keywords_path = tmp_path / "keywords.csv"
    keywords_path.write_text(
        "phrase,sector\nmason,Building\nmason,No such sector\n,Building\n"
    )
    result = estimates.sector_pay_gap(spark, data_dir, keywords_csv=str(keywords_path))
    assert as_tuples(result.select("sector", "pay_gap")) == [("Building", 5_000.0)]


def test_each_title_has_stats_of_its_assigned_sector(spark, data_dir):
    labels = load(data_dir, "sector_labels")
    salaries_by_title = defaultdict(list)
    for row in [*load(data_dir, "job_listings"), *labels]:
        salaries_by_title[row.job_title] += (
            [] if getattr(row, "salary_offer", None) is None else [row.salary_offer]
        )
    wage_rows = [
        row for row in ingest_statistics(data_dir) if row[1] == "wages_by_sector"
    ]
    latest_run = max((row[0] for row in wage_rows), default=None)
    wage_by_sector = dict(sorted(row[4:] for row in wage_rows if row[0] == latest_run))
    result = as_tuples(estimates.sector_pay_gap(spark, data_dir))

    sector_by_title = {title: name for title, name, *_ in result}
    expected = []
    for name in {None, *[row.sector for row in labels if row.labelled_at < TEST_FROM]}:
        titles = [
            title for title in salaries_by_title if sector_by_title[title] == name
        ]
        salaries = [salary for title in titles for salary in salaries_by_title[title]]
        stats = fmean(salaries) if salaries else None, wage_by_sector.get(name)
        gap = None if None in stats else stats[0] - stats[1]
        expected += [
            (title, name, len(salaries_by_title[title]), len(salaries), *stats, gap)
            for title in titles
        ]
    assert_same_rows(result, expected)

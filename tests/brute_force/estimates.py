"""Row-level reference implementations of the iterative estimators."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix
from statistics import fmean

import numpy as np
import pandas as pd

from tests.support import load


def _load_valid_offers(data_dir):
    offers = load(data_dir, "job_listings")
    return [
        offer
        for offer in offers
        if offer.region not in (None, "Neznamy") and offer.salary_offer is not None
    ]


def clipped_pay_gap(data_dir, max_rounds=50):
    series = [
        (row.region, row.value)
        for row in load(data_dir, "wages_timeseries")
        if row.value is not None
    ]
    _, baseline_wage = max(
        (row for row in series if math.isfinite(row[1])), default=(None, None)
    )
    salaries_by_region = defaultdict(list)
    for offer in load(data_dir, "job_listings"):
        if offer.region is not None and offer.salary_offer is not None:
            salaries_by_region[offer.region].append(offer.salary_offer)
    rows = []
    for region, salaries in salaries_by_region.items():
        inliers, rounds = np.array(salaries), 0
        while rounds < max_rounds and len(inliers) > 1:
            is_outlier = abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            if not is_outlier.any():
                break
            inliers, rounds = inliers[~is_outlier], rounds + 1
        inliers = inliers.tolist()
        gap = None if baseline_wage is None else fmean(inliers) - baseline_wage
        rows.append(
            (
                region,
                rounds,
                len(inliers),
                len(salaries) - len(inliers),
                fmean(inliers),
                min(inliers),
                max(inliers),
                gap,
            )
        )
    return rows


def _find_connected_components(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def region_pay_effects(data_dir):
    offers = [row for row in _load_valid_offers(data_dir) if row.job_title is not None]
    offers = [row for row in offers if 15_000 <= row.salary_offer <= 200_000]
    if not offers:
        return []
    df = pd.DataFrame(map(vars, offers))
    design_matrix = pd.get_dummies(df["region"], dtype=float)
    variables = design_matrix, df["salary_offer"]
    demeaned = [
        variable - variable.groupby(df["job_title"]).transform("mean")
        for variable in variables
    ]
    effects = pd.Series(
        np.linalg.lstsq(*demeaned, rcond=1e-9)[0], design_matrix.columns
    )
    links = [
        (regions[0], other)
        for regions in df.groupby("job_title")["region"].unique()
        for other in regions
    ]
    rows = []
    for region, component in _find_connected_components(
        design_matrix.columns, links
    ).items():
        region_df = df[df["region"] == region]
        component_df = df[df["region"].isin(component)]
        adjusted_mean = (
            component_df["salary_offer"].mean()
            + effects[region]
            - component_df["region"].map(effects).mean()
        )
        rows.append(
            (region, len(region_df), region_df["salary_offer"].mean(), adjusted_mean)
        )
    return rows


def reweighted_offer_means(data_dir):
    offers = [
        offer for offer in _load_valid_offers(data_dir) if offer.source is not None
    ]
    if not offers:
        return []
    df = pd.DataFrame(map(vars, offers))
    df = df.assign(quarter=df["scraped_at"].dt.to_period("Q"), weight=1.0)
    for margin in ["source", "quarter"] * 20:
        target_share = df[margin].map(df[margin].value_counts(normalize=True))
        df["weight"] *= target_share / df.groupby(["region", margin])[
            "weight"
        ].transform("sum")
    return [
        (
            region,
            len(region_df),
            region_df["salary_offer"].mean(),
            np.average(region_df["salary_offer"], weights=region_df["weight"]),
            region_df["weight"].sum() ** 2 / (region_df["weight"] ** 2).sum(),
        )
        for region, region_df in df.groupby("region")
    ]


def _plain(title):
    base_chars = [
        char
        for char in unicodedata.normalize("NFD", title)
        if unicodedata.category(char)[0] != "M"
    ]
    return " ".join("".join(base_chars).lower().split())


def _is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or (a[0] != b[0] and a[-1] != b[-1]):
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def title_families(data_dir):
    offers = [
        offer for offer in load(data_dir, "job_listings") if offer.job_title is not None
    ]
    counts = Counter(offer.job_title for offer in offers)
    normalized = {title: _plain(title) for title in counts}
    long_titles = {title for title in normalized.values() if len(title) >= 10}
    components = _find_connected_components(
        normalized.values(),
        [pair for pair in combinations(long_titles, 2) if _is_one_edit_apart(*pair)],
    )
    clusters = defaultdict(list)
    for offer in offers:
        clusters[components[normalized[offer.job_title]]].append(offer)
    rows = []
    for members in clusters.values():
        titles = sorted(
            {offer.job_title for offer in members},
            key=lambda title: (-counts[title], title),
        )
        salaries = [
            offer.salary_offer for offer in members if offer.salary_offer is not None
        ]
        rows += [
            (
                title,
                counts[title],
                titles[0],
                len(members),
                fmean(salaries) if salaries else None,
            )
            for title in titles
        ]
    return rows

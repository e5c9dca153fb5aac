"""Reference implementations of the download and hand-off file jobs, processing one file at a time."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import fmean, median
from xml.dom import minidom

from tests.brute_force.pages import ingest_offers, parse_html
from tests.support import load

NULL_MARKERS = {"", "NA", "N/A", "NaN", "NULL", "null"}
END_SENTINEL = "\N{END OF TEXT}"


def parse_csv_records(text):
    """Return the header and records, padded to the header width, or None if the CSV is malformed."""
    lines = io.StringIO(f"{text.removeprefix(chr(0xFEFF))}\n{END_SENTINEL}", newline="")
    *records, last_record = [record for record in csv.reader(lines) if record]
    if last_record != [END_SENTINEL] or any(
        len(record) > len(records[0]) for record in records
    ):
        return None
    padded = [record + [""] * (len(records[0]) - len(record)) for record in records]
    return [
        [None if cell in NULL_MARKERS else cell for cell in record] for record in padded
    ]


def read_workbook_cells(content):
    """Return the first worksheet's cells, keyed by zero-based (row, column)."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    if not (sheets := find_elements("xl/workbook.xml", "sheet")):
        return {}
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[sheets[0].getAttribute("r:id")]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "c"
    ):
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") or get_text(cell, "t")
        )
        address = cell.getAttribute("r")
        cells[int(address[1:]) - 1, ord(address[0]) - ord("A")] = value
    return {
        position: value
        for position, value in cells.items()
        if value not in NULL_MARKERS
    }


def number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE ") else None
    )


def integer(text, bits=32):
    is_valid = (
        text
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    )
    return int(text) if is_valid else None


def time(text):
    try:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text or ""
        )
        return datetime.fromisoformat(text) if format_match else None
    except ValueError:
        return None


def is_csv_url(url):
    return re.split("[?#]", url)[0].lower().endswith(".csv")


def clean_rows(cells):
    body = {
        (row - 1, column): value for (row, column), value in cells.items() if row > 0
    }
    populated_columns = sorted({column for _, column in body})
    rows = sorted({row for row, _ in body})
    if len(populated_columns) < 2:
        return []
    if (
        sum((rows[0], column) not in body for column in populated_columns)
        > len(populated_columns) / 2
    ):
        del rows[0]
    records = [
        (
            row,
            body.get((row, populated_columns[0])),
            number(body.get((row, populated_columns[1]))),
        )
        for row in rows
    ]
    return [record for record in records if None not in record]


def downloads(data_dir):
    files = [file for file in load(data_dir, "stat_files") if file.status == 200]
    for file in files:
        file.is_csv, file.answered = file.tier in (1, 2) or is_csv_url(file.url), False
        if file.is_csv:
            try:
                text = (file.content or b"").decode()
            except UnicodeDecodeError:
                text = ""
            records = parse_csv_records(text) or []
            file.answered = len(text) > 100 and len(records) > 1
            file.cells = {
                (r, c): cell
                for r, record in enumerate(records)
                for c, cell in enumerate(record)
                if cell
            }
        else:
            file.cells = read_workbook_cells(file.content or b"")
        file.clean = clean_rows(file.cells)
    return files


def _get_data_cells(files):
    return [
        (file.file_id, row - 1, column, file.cells.get((0, column)), cell)
        for file in files
        for (row, column), cell in file.cells.items()
        if row > 0
    ]


def csv_sheet_scan(data_dir):
    return _get_data_cells(file for file in downloads(data_dir) if file.is_csv)


def workbook_scan(data_dir):
    return _get_data_cells(file for file in downloads(data_dir) if not file.is_csv)


def workbook_named_wages(data_dir):
    rows = []
    for file in downloads(data_dir):
        header = {
            cell: column
            for (row, column), cell in sorted(file.cells.items(), reverse=True)
            if row == 3
        }
        for row in {row for row, _ in file.cells if row > 3 and not file.is_csv}:
            region, wage = (
                file.cells.get((row, header.get(name))) for name in ("Kraj", "2023")
            )
            if region and wage:
                rows.append((file.file_id, row - 4, region, number(wage)))
    return rows


def discover_data_links(data_dir):
    rows = []
    for page in load(data_dir, "landing_pages"):
        hrefs = [
            node.attributes.get("href") or ""
            for node in parse_html(page.html).descendants()
            if node.tag == "a"
        ]
        for position, href in enumerate(
            [href for href in hrefs if re.search(r"\.(xls|csv)", href.lower())], 1
        ):
            url = href if href[:4] == "http" else page.base_url + href
            rows.append(
                (
                    page.run_id,
                    page.dataset,
                    position,
                    href,
                    url,
                    "csv" if is_csv_url(url) else "workbook",
                )
            )
    return rows


def select_winning_files(data_dir):
    links = reversed(discover_data_links(data_dir))
    link_positions = {
        (run_id, dataset, url): position
        for run_id, dataset, position, _, url, _ in links
    }
    files_by_tier = defaultdict(list)
    for file in downloads(data_dir):
        rank = (
            link_positions.get((file.run_id, file.dataset, file.url))
            if file.tier == 3
            else file.ordinal
        )
        if rank is not None or file.tier != 3:
            files_by_tier[file.run_id, file.dataset, file.tier].append(
                (math.inf if rank is None else rank, file.file_id, file)
            )
    selected = {}
    for row in load(data_dir, "landing_pages") + load(data_dir, "stat_files"):
        sorted_tiers = [
            sorted(files_by_tier[row.run_id, row.dataset, tier]) for tier in (1, 2, 3)
        ]
        direct_files, guessed_files, linked_files = (
            [file for *_, file in entries] for entries in sorted_tiers
        )
        candidates = (
            direct_files
            + [file for file in guessed_files if file.answered][:1]
            + linked_files
        )
        selected[row.run_id, row.dataset] = next(
            (file for file in candidates if file.clean), None
        )
    return selected


def first_usable_source(data_dir):
    return [
        (
            (*key, file.file_id, file.tier, len(file.clean))
            if file
            else (*key, None, None, 0)
        )
        for key, file in select_winning_files(data_dir).items()
    ]


def ingest_statistics(data_dir):
    return [
        (*key, file.file_id, *row)
        for key, file in select_winning_files(data_dir).items()
        if file
        for row in file.clean
    ]


def statistics_revisions(data_dir):
    rows, previous_releases = [], {}
    for (run_id, dataset), file in sorted(select_winning_files(data_dir).items()):
        if not file:
            continue
        new = dict(sorted(row[1:] for row in file.clean))
        if dataset in previous_releases:
            previous_run_id, old = previous_releases[dataset]
            for region in old | new:
                change = (
                    "added"
                    if region not in old
                    else "removed" if region not in new else "revised"
                )
                if old.get(region) != new.get(region):
                    rows.append(
                        (
                            run_id,
                            dataset,
                            region,
                            previous_run_id,
                            change,
                            old.get(region),
                            new.get(region),
                        )
                    )
        previous_releases[dataset] = run_id, new
    return rows


def stream_statistics_files(data_dir):
    sorted_files = sorted(
        downloads(data_dir), key=lambda file: (file.fetched_at, file.file_id)
    )
    latest_files = {
        (file.dataset, file.url): file for file in sorted_files if file.clean
    }
    return [
        (*key, file.file_id, *row)
        for key, file in latest_files.items()
        for row in file.clean
    ]


def _get_baselines_by_run(data_dir):
    baselines = {}
    for (run_id, dataset), file in select_winning_files(data_dir).items():
        if file and dataset == "wages_timeseries":
            all_numeric = all(number(label) is not None for _, label, _ in file.clean)
            baselines[run_id] = max(
                (number(label) if all_numeric else label, value)
                for _, label, value in file.clean
            )[1]
    return baselines


def full_refresh(data_dir):
    baselines = _get_baselines_by_run(data_dir)
    salaries_by_region = defaultdict(list)
    baseline_wage = baselines[max(baselines)] if baselines else None
    for _, _, _, region, salary, *_ in ingest_offers(data_dir):
        salaries_by_region[region].append(salary)
    rows = []
    for region, salaries in salaries_by_region.items():
        gap = None if baseline_wage is None else fmean(salaries) - baseline_wage
        gap_pct = round(gap / baseline_wage * 100, 2) if baseline_wage else None
        rows.append(
            (
                region,
                fmean(salaries),
                float(median(salaries)),
                min(salaries),
                max(salaries),
                len(salaries),
                baseline_wage,
                gap,
                gap_pct,
            )
        )
    return rows


def pay_gap_from_raw(data_dir):
    return full_refresh(data_dir)


def refresh_replay(data_dir):
    baselines = _get_baselines_by_run(data_dir)
    salaries_by_run = defaultdict(lambda: defaultdict(list))
    for _, _, run_id, region, salary, *_ in ingest_offers(data_dir):
        salaries_by_run[run_id][region].append(salary)
    run_ids = {
        row.run_id
        for name in ("listing_pages", "landing_pages", "stat_files")
        for row in load(data_dir, name)
    }
    rows, offers_run, baseline_run = [], None, None
    for run_id in sorted(run_ids):
        offers_run = run_id if run_id in salaries_by_run else offers_run
        baseline_run = run_id if run_id in baselines else baseline_run
        baseline_wage = baselines.get(baseline_run)
        for region, salaries in salaries_by_run.get(offers_run, {}).items():
            gap = None if baseline_wage is None else fmean(salaries) - baseline_wage
            rows.append(
                (
                    run_id,
                    region,
                    offers_run,
                    baseline_run,
                    len(salaries),
                    fmean(salaries),
                    baseline_wage,
                    gap,
                )
            )
    return rows


def _records_to_dicts(records):
    return [dict(reversed(list(zip(records[0], record)))) for record in records[1:]]


def csv_scan(data_dir):
    rows = []
    parsers = dict(
        region=str,
        salary_offer=integer,
        job_title=str,
        source=str,
        page=integer,
        scraped_at=time,
    )
    for file in load(data_dir, "handoff_files"):
        if file.file_name == "job_listings.csv":
            for record_no, record in enumerate(
                _records_to_dicts(parse_csv_records(file.content or "") or []), 1
            ):
                parsed = {
                    name: parse(record[name])
                    for name, parse in parsers.items()
                    if record.get(name)
                }
                rows.append(
                    (
                        file.batch_id,
                        record_no,
                        *map(parsed.get, parsers),
                        list(parsed.values()).count(None),
                    )
                )
    return rows


def csv_schema_drift(data_dir):
    rows, previous_schemas = [], {}
    for file in sorted(load(data_dir, "handoff_files"), key=lambda file: file.batch_id):
        records = parse_csv_records(file.content or "") or []
        if len(records) < 2:
            continue
        previous_schema = previous_schemas.get(file.file_name)
        schema = {}
        for index, (name, *cells) in enumerate(zip(*records)):
            values = [cell for cell in cells if cell]
            type_matches = {
                "empty": not values,
                "integer": all(integer(value, 64) is not None for value in values),
                "number": all(number(value) is not None for value in values),
            }
            inferred_type = next(
                (type_name for type_name in type_matches if type_matches[type_name]),
                "text",
            )
            if name:
                schema.setdefault(name, inferred_type)
            if previous_schema is None or name not in previous_schema:
                drift = "first" if previous_schema is None else "new"
            else:
                drift = "same" if previous_schema[name] == inferred_type else "retyped"
            rows.append(
                (
                    file.batch_id,
                    file.file_name,
                    index,
                    name,
                    inferred_type,
                    len(cells) - len(values),
                    drift,
                )
            )
        previous_schemas[file.file_name] = schema
    return rows


def _is_valid_table(table, records):
    regions = [record.get("region") for record in records]
    if table == "job_listings":
        return all(regions) and all(
            integer(record.get("salary_offer")) is not None for record in records
        )
    amounts = [
        number(text)
        for record in records
        if (text := record.get("value", record.get("avg_wage")))
    ]
    amounts_valid = all(
        amount is not None and abs(Decimal(repr(amount))) < Decimal("99999999.995")
        for amount in amounts
    )
    return amounts_valid and (
        table != "csu_wages" or (all(regions) and len(set(regions)) == len(regions))
    )


def validate_handoffs(data_dir):
    """Yield (batch_id, table, status, published records) for each batch and table."""
    files = {
        (file.batch_id, file.file_name): file.content
        for file in load(data_dir, "handoff_files")
    }
    for batch_id in sorted({batch_id for batch_id, _ in files}):
        for table in (
            "csu_wages",
            "csu_wages_by_sector",
            "csu_wages_timeseries",
            "job_listings",
        ):
            records = parse_csv_records(files.get((batch_id, f"{table}.csv")) or "")
            if records is not None and len(records) < 2:
                yield batch_id, table, "skipped", []
            elif records is not None and _is_valid_table(
                table, _records_to_dicts(records)
            ):
                yield batch_id, table, "published", _records_to_dicts(records)
            else:
                yield batch_id, table, "failed", []


def publish_tables(data_dir):
    return [
        (batch_id, table, status, len(records))
        for batch_id, table, status, records in validate_handoffs(data_dir)
    ]

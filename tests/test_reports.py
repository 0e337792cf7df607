"""Reports over the odd tables (nulls, repeated rows and keys), with the
answers worked out from the bronze rows in plain Python."""

import datetime as dt
import json
import math
import re
from calendar import monthrange
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import numpy as np
import pytest

import compare
from loadcurve.plans import layers, reports
from loadcurve.sources import tables

HOUR = dt.timedelta(hours=1)


def rounded(value, places):
    return None if value is None else float(Decimal(repr(float(value))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def hour_of(period):
    if period is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}", period):
        return None
    try:
        return dt.datetime.strptime(period, "%Y-%m-%dT%H")
    except ValueError:
        return None


def number(text):
    text = (text or "").strip(" \t\n\r\f\x0b")
    if text == "NaN":
        return math.inf  # compares above every number, like not-a-number here
    return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


class Expected:
    def __init__(self, rows, series="D"):
        self.bronze = rows
        self.rows = [r for r in rows if r.type == series]
        self.placed = [r for r in self.rows if r.respondent is not None and hour_of(r.period)]
        latest = {}
        for r in self.placed:
            order = [(x is not None, x or "") for x in (r._source_file, r.value, r.respondent_name, r.value_units)]
            key = (r.respondent, hour_of(r.period))
            latest[key] = max(latest.get(key, ((),)), ((r._ingested_at, order), r), key=lambda x: x[0])
        self.kept = {key: r for key, (_, r) in latest.items()}
        positive = defaultdict(list)
        for (code, _), r in self.kept.items():
            if (number(r.value) or 0) > 0:
                positive[code].append(number(r.value))
        self.medians = {code: sorted(values)[(len(values) + 1) // 2 - 1] for code, values in positive.items()}
        self.flags = {key: self.flag(key[0], number(r.value)) for key, r in self.kept.items()}
        self.usable = [(code, r.respondent_name, hour, number(r.value)) for (code, hour), r in self.kept.items()
                       if self.flags[code, hour] == "ok"]

    def flag(self, code, value):
        if value is None:
            return "missing"
        if value <= 0:
            return "non_positive"
        return "spike" if value > 3 * self.medians[code] else "drop" if value < 0.2 * self.medians[code] else "ok"

    def grouped(self, key):
        groups = defaultdict(list)
        for code, name, hour, value in self.usable:
            groups[key(code, name, hour)].append(value)
        return groups

    def hours(self):
        hours = defaultdict(list)
        for code, hour in sorted(self.kept):
            hours[code].append(hour)
        return hours

    def cleaning_audit(self):
        return [(len(self.rows), len(self.rows) - len(self.placed), len(self.kept), len(self.placed) - len(self.kept),
                 sum(r.value is not None and number(r.value) is None for r in self.kept.values()))]

    def flag_counts(self):
        return [(*key, n) for key, n in Counter((code, flag) for (code, _), flag in self.flags.items()).items()]

    def flagged_sample(self):
        return [(code, hour, flag) for (code, hour), flag in sorted(self.flags.items()) if flag != "ok"][:100]

    def build_coverage(self):
        return [(code, hours[0], hours[-1], (hours[-1] - hours[0]) // HOUR + 1, len(hours),
                 sum(self.flags[code, hour] == "ok" for hour in hours)) for code, hours in self.hours().items()]

    def coverage_report(self):
        return [(*row, row[3] - row[4], rounded(100 * row[5] / row[3], 2)) for row in self.build_coverage()]

    def missing_hour_ranges(self):
        return [(code, a + HOUR, b - HOUR, (b - a) // HOUR - 1) for code, hours in self.hours().items()
                for a, b in zip(hours, hours[1:]) if b - a > HOUR]

    def build_daily(self):
        return [(*key, fmean(values), max(values), len(values))
                for key, values in self.grouped(lambda code, name, hour: (code, name, hour.date())).items()]

    def build_monthly(self):
        return [(*key, sum(values), fmean(values), max(values), len(values),
                 rounded(len(values) / (24 * monthrange(key[2].year, key[2].month)[1]), 4))
                for key, values in self.grouped(lambda code, name, hour: (code, name, hour.date().replace(day=1))).items()]

    def load_factor_by_month(self):
        return [(*row[:3], row[4], row[5], rounded(row[4] / row[5], 4)) for row in self.build_monthly()]

    def hour_of_day_profile(self):
        whole = self.grouped(lambda code, name, hour: code)
        return [(*key, fmean(values), len(values), rounded(fmean(values) / fmean(whole[key[0]]), 4))
                for key, values in self.grouped(lambda code, name, hour: (code, hour.hour)).items()]

    def weekday_weekend_load(self):
        result = []
        for key, days in self.grouped_days().items():
            week, end = days[False], days[True]
            means = [fmean(values) if values else None for values in (week, end)]
            result.append((*key, *means, len(week), len(end), rounded(means[1] / means[0], 4) if week and end else None))
        return result

    def grouped_days(self):
        groups = defaultdict(lambda: {False: [], True: []})
        for code, _, hour, value in self.usable:
            groups[code, hour.date().replace(day=1)][hour.weekday() > 4].append(value)
        return groups

    def eligible_days(self):
        return [row for row in self.build_daily() if row[5] >= 20]

    def history_summary(self):
        return [(len(self.eligible_days()), max(row[2] for row in self.eligible_days()))]

    def latest_days(self):
        rows = sorted(self.eligible_days(), key=lambda row: (row[0], row[1] is not None, row[1] or ""))
        return sorted(rows, key=lambda row: row[2], reverse=True)[:5]

    def daily_trend(self):
        return [row[:4] for row in self.build_daily()]

    def rescued_fields_by_file(self):
        counts = Counter()
        for r in self.bronze:
            if r._rescued_data is not None:
                try:
                    fields = json.loads(r._rescued_data)
                except ValueError:
                    fields = None
                counts.update((r._source_file, field) for field in (fields if isinstance(fields, dict) else ["<malformed>"]))
        return [(*key, n) for key, n in counts.items()]

    def closed_hours(self):
        this_month = max(r._ingested_at for r in self.bronze).date().replace(day=1)
        months = self.grouped(lambda code, name, hour: (code, hour.date().replace(day=1)))
        return {key: values for key, values in months.items() if key[1] < this_month}

    def incomplete_months(self):
        hours, result = self.closed_hours(), []
        for code in {code for code, _ in hours}:
            month, last = (pick(m for c, m in hours if c == code) for pick in (min, max))
            while month <= last:
                days = monthrange(month.year, month.month)[1]
                count = len(hours.get((code, month), ()))
                if rounded(count / days / 24, 4) < 0.9:
                    result.append((code, month, count, rounded(count / days / 24, 4)))
                month += dt.timedelta(days=days)
        return result

    def annual_load_growth(self):
        years, months = defaultdict(list), defaultdict(set)
        for (code, month), values in self.closed_hours().items():
            years[code, month.year] += values
            months[code, month.year].add(month)
        means = {key: fmean(values) for key, values in years.items()}
        return [(code, year, len(months[code, year]), len(values), means[code, year],
                 rounded(100 * (means[code, year] / means[code, year - 1] - 1), 2) if (code, year - 1) in means else None)
                for (code, year), values in years.items()]

    def flag_threshold_sweep(self):
        result = []
        for code, hours in self.hours().items():
            for flag, factor in [("spike", 2.0), ("spike", 3.0), ("spike", 5.0), ("drop", 0.1), ("drop", 0.2), ("drop", 0.4)]:
                runs, last = [], None
                for hour in hours:
                    value, bound = number(self.kept[code, hour].value) or 0, factor * self.medians.get(code, math.nan)
                    if value > 0 and (value > bound if flag == "spike" else value < bound):
                        runs = runs[:-1] + [runs[-1] + 1] if last == hour - HOUR else [*runs, 1]
                        last = hour
                result.append((code, flag, factor, sum(runs), runs.count(1), max(runs, default=0)))
        return result

    def restated_months(self):
        cutoff = dt.datetime.combine(min(r._ingested_at for r in self.bronze).date() + dt.timedelta(days=1), dt.time())
        earlier = Expected([r for r in self.bronze if r._ingested_at < cutoff])
        old, new = ({(code, hour): value for code, _, hour, value in x.usable} for x in (earlier, self))
        months = defaultdict(lambda: ([], [], [0, 0, 0]))
        for key in old | new:
            before, after, changes = months[key[0], key[1].date().replace(day=1)]
            before += [old[key]] if key in old else []
            after += [new[key]] if key in new else []
            changes[0] += key not in old
            changes[1] += key not in new
            changes[2] += key in old and key in new and old[key] != new[key]
        means = {key: [fmean(values) if values else None for values in found[:2]] for key, found in months.items()}
        return [(*key, *found[2], *means[key], None if None in means[key] else 100 * (means[key][1] / means[key][0] - 1))
                for key, found in months.items() if sum(found[2])]

    def complete_hourly_series(self):
        loads = defaultdict(dict)
        for code, _, hour, value in self.usable:
            loads[code][hour] = value
        result = []
        for code, known in loads.items():
            hours = sorted(known)
            result += [(code, hour, known[hour], "measured") for hour in hours]
            for a, b in zip(hours, hours[1:]):
                for step in range(1, (b - a) // HOUR):
                    hour, source = a + step * HOUR, "line"
                    load = known[a] + (known[b] - known[a]) * step / ((b - a) // HOUR)
                    if (b - a) // HOUR > 4:
                        near = []
                        for week in (-168 * HOUR, 168 * HOUR):
                            other = hour + week
                            while hours[0] <= other <= hours[-1] and other not in known:
                                other += week
                            near += [known[other]] if other in known else []
                        load, source = (fmean(near), "weeks") if near else (None, "none")
                    result.append((code, hour, load, source))
        return result

    def growth_break_dates(self):
        result, days = [], {key: fmean(values) for key, values in self.grouped(
            lambda code, name, hour: (code, hour.date())).items() if len(values) >= 20}
        year = dt.timedelta(days=364)
        for code in {code for code, _ in days}:
            growth = sorted((day, 100 * (load / days[code, day - year] - 1)) for (c, day), load in days.items()
                            if c == code and (c, day - year) in days)
            if len(growth) >= 180:
                x = np.array([value for _, value in growth])
                loss = [((x[:i] - x[:i].mean()) ** 2).sum() + ((x[i:] - x[i:].mean()) ** 2).sum()
                        for i in range(90, len(x) - 89)]
                i = 90 + int(np.argmin(loss))
                result.append((code, growth[i][0], float(x[:i].mean()), float(x[i:].mean()),
                               float(1 - min(loss) / ((x - x.mean()) ** 2).sum())))
        return result

    def day_ahead_forecast_score(self):
        guesses = {key: number(r.value) for key, r in Expected(self.bronze, "DF").kept.items()}
        both = defaultdict(list)
        for code, _, hour, value in self.usable:
            if 0 < (guesses.get((code, hour)) or 0) < math.inf:
                both[code, hour.date()].append((value, guesses[code, hour]))
        rows, errors = defaultdict(list), defaultdict(list)
        for row in sorted(self.eligible_days(), key=lambda row: (row[0], row[2], row[1] is not None, row[1] or "")):
            rows[row[0]].append(row)
        for code, own in rows.items():
            for i, row in enumerate(own):
                pairs = both.get((code, row[2]), [])
                if i > 6 and len(pairs) >= 20 and sum(other[2] == row[2] for other in own) == 1:
                    actual, guess = (fmean(column) for column in zip(*pairs))
                    naive = own[i - 1][3], own[i - 7][3], fmean(other[3] for other in own[i - 7:i])
                    errors[code].append([abs(guess - actual) / actual, *(abs(row[3] - other) / row[3] for other in naive)])
        means = {code: [100 * fmean(column) for column in zip(*found)] for code, found in errors.items()}
        return [(code, len(errors[code]), *mean, mean[0] < min(mean[1:])) for code, mean in means.items()]


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def expected(spark, odd):
    return Expected(reports.bronze(spark, odd).collect())


@pytest.mark.parametrize("name", [name for name in vars(Expected) if name in vars(reports) and name[0] != "_"])
def test_report(spark, odd, expected, name):
    got = getattr(reports, name)(spark, odd)
    if name == "flagged_sample":
        got = got.select("region_code", "hour_utc", "quality_flag")
    got, want = compare.spark_rows(got), compare.normalise(getattr(expected, name)())
    assert got == want, compare.diff(got, want)


def test_silver_rows(spark, odd, expected):
    got = {(r.region_code, r.hour_utc): (r.region_name, r.demand_raw, r.units, r.quality_flag, r._source_file)
           for r in reports.build_silver(spark, odd).collect()}
    assert got == {key: (r.respondent_name, r.value, r.value_units, expected.flags[key], r._source_file)
                   for key, r in expected.kept.items()}


def test_approximate_median_is_close(spark, odd, expected):
    got = {r.region_code: r.median_mwh for r in reports.approx_positive_median(spark, odd).collect()}
    assert set(got) == set(expected.medians)
    for code, value in got.items():
        values = sorted(number(r.value) for (c, _), r in expected.kept.items() if c == code and (number(r.value) or 0) > 0)
        middle, reach = (len(values) + 1) // 2, math.ceil(len(values) / 10000)
        assert values.index(value) + 1 <= middle + reach and len(values) - values[::-1].index(value) >= middle - reach


def test_built_tables_are_replaced(spark, odd):
    database = reports.database_of(spark, odd)
    for _ in range(2):
        rows = reports.build_daily(spark, odd).count()
        assert spark.table(f"{database}.gold_region_daily").count() == rows
    assert tables.table_comment(spark, database, "gold_region_daily") == dict(
        (table, comment) for _, table, comment in layers.LAYERS)["gold_region_daily"]
    reports.build_silver(spark, odd)
    quarantine = spark.table(f"{database}.{layers.QUARANTINE_TABLE}")
    assert quarantine.count() == reports.invalid_period_rows(spark, odd).count() > 0

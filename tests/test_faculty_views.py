"""Faculty views, directory changes and landing summaries against plain recomputation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import faculty, summaries
from rosterline.schema import LOAD_ORDER
from rosterline.sinks.store import TableStore

FOLDERS = ["sf0.001", "odd"]


def fold(text):
    return " ".join((text or "").lower().split()) or None


def activities(events):
    """member_of -> (sponsor, title, topic, year), folded."""
    return {e["transaction_id"]: tuple(fold(e[c]) for c in ("sponsor", "cme_name", "topic", "year")) for e in events}


def year_of(text):
    return int(text) if re.fullmatch("[0-9]{4}", text or "") else None


def plain_turnover(events, members):
    editions = defaultdict(lambda: defaultdict(set))
    keys = activities(events)
    for sponsor, title, topic, year in keys.values():
        if title and year_of(year):
            editions[sponsor, title, topic][year_of(year)]
    for m, person in members:
        sponsor, title, topic, year = keys[m]
        if title and year_of(year):
            editions[sponsor, title, topic][year_of(year)].add(person)
    out = set()
    for series, years in editions.items():
        earlier, before = set(), set()
        for year in sorted(years) if len(years) > 1 else ():
            people = years[year]
            out.add((*series, year, len(people), len(people & before), len(people - earlier)))
            earlier, before = earlier | people, people
    return out


def plain_experts(events, members, profiles, n):
    served, keys = defaultdict(lambda: defaultdict(set)), activities(events)
    names = {p["source_id"]: (p["hcp_first_name"], p["hcp_last_name"]) for p in profiles}
    for m, person in members:
        if keys[m][2] and names[person] != (None, None):
            served[keys[m][2]][person].add(keys[m])
    out = set()
    for topic, people in served.items():
        ranked = sorted((-len(a), -max((year_of(x[3]) or -1 for x in a)), p) for p, a in people.items())
        out |= {(topic, i, p, *names[p], -k, None if y == 1 else -y) for i, (k, y, p) in enumerate(ranked[:n], 1)}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(map(repr, rows))) == len(rows)
    return set(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_turnover_and_experts(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    events, profiles = jobs.cme_events(spark, data).collect(), jobs.hcp_profile(spark, data).collect()
    members = {(r["member_of"], r["source_id"]) for r in jobs.hcp_membership(spark, data).collect()}
    assert found(jobs.series_faculty_turnover(spark, data)) == plain_turnover(events, members)
    assert found(jobs.topic_experts(spark, data)) == plain_experts(events, members, profiles, 20)


def test_turnover_over_a_gap(spark):
    # Invented activities: a series with a year left out, an edition without faculty, and a single one.
    events = [("a", "S ", "Lung  Forum", "t", "2018"), ("b", "s", "lung forum", "T", "2020"), ("c", "s", "lung forum", "t", "2021"),
              ("d", "s", "lung forum", "t", "2022"), ("e", None, "alone", None, "2020"), ("f", "s", "lung forum", "t", "TBD")]
    members = [("a", "p"), ("a", "q"), ("b", "p"), ("b", "r"), ("d", "q"), ("d", "x"), ("e", "p"), ("f", "z"), ("a", "p")]
    out = found(faculty.series_faculty_turnover(
        spark.createDataFrame(events, "transaction_id string, sponsor string, cme_name string, topic string, year string"),
        spark.createDataFrame(members, "member_of string, source_id string")))
    assert out == {("s", "lung forum", "t", *v) for v in
                   [(2018, 2, 0, 2), (2020, 2, 1, 1), (2021, 0, 0, 0), (2022, 2, 0, 1)]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_contacts_are_the_latest(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    people = defaultdict(list)
    for r in jobs._landed_rows(spark, data).drop("overview").collect():
        people[r["source_id"]].append(r)

    def text(value):
        return (value or "").strip() or None

    names = {p["source_id"]: (p["hcp_first_name"], p["hcp_last_name"]) for p in jobs.hcp_profile(spark, data).collect()}
    expected = set()
    for person, rows in people.items():
        rows.sort(key=lambda r: (r["landed_at"], r["row_id"]), reverse=True)
        place = next((r for r in rows if text(r["affiliation"])), {})
        mail = next((r["contact"] for r in rows if "@" in (r["contact"] or "")), None)
        where = [text(place[c]) if place else None for c in ("affiliation", "city", "state", "country")]
        expected.add((person, *names[person], *where, text(mail), rows[0]["landed_at"]))
    assert found(jobs.current_contact_sheet(spark, data)) == expected and set(people) == set(names)


def listed(directory, members):
    out = {r["source_id"]: [set(r[c]) for c in ("specializations", "credentials", "contacts", "affiliation_ids")] + [set()]
           for r in directory}
    for activity, person in members:
        out[person][4].add(activity)
    return out


def test_feed_is_the_difference_of_two_directories(spark, data_root):
    store, between = jobs._load_in_two_runs(spark, f"{data_root}/sf0.001", "feed")
    before, after = ({n: store.read(n, v) for n in LOAD_ORDER} for v in (between, store.tables()))
    # Half of the people, so that the others are new.
    before |= {n: t.filter(F.col("source_id") < "8") for n, t in before.items() if "source_id" in t.columns}
    old, new = (listed(jobs.reports.hcp_directory(t).collect(), t["hcp_membership"].select("member_of", "source_id").collect())
                for t in (before, after))
    expected = {}
    for person, values in new.items():
        added = [v - o for v, o in zip(values, old.get(person, [set()] * 5))]
        if person not in old or any(added):
            expected[person] = ("changed" if person in old else "new", *map(sorted, added[:4]), len(added[4]))
    feed = {r[0]: tuple(r)[1:] for r in jobs.reports.directory_changes(before, after).collect()}
    assert feed == expected
    assert {v[0] for v in feed.values()} == {"new", "changed"}
    assert jobs.reports.directory_changes(after, after).count() == 0


def test_spans_from_summaries_of_several_loads(spark, data_root, tmp_folder):
    rows = jobs._landed_rows(spark, f"{data_root}/sf0.01")
    store, late = TableStore(spark, tmp_folder), F.col("row_id") % 3 == 0
    for load in (rows.filter(late), rows.filter(~late), rows.filter(late)):
        summaries.add_summaries(store, load)
    keys = rows.withColumns({"k": summaries.recipes.event_key("oncology"), **summaries.recipes.folded_location()}).select(
        F.date_format("landed_at", "yyyy-MM").alias("month"), "source_id", "k", summaries.recipes.affiliation_id())
    months = defaultdict(lambda: [set(), set(), set()])
    for month, *values in keys.distinct().collect():
        for seen, value in zip(months[month], values):
            seen.add(value)
    spans = {(str(r[0])[:7], str(r[1])[:7]): tuple(r)[2:] for r in summaries.span_counts(store.read(summaries.TABLE)).collect()}
    assert set(spans) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), counts in spans.items():
        for i, n in enumerate(counts):
            exact = len(set().union(*(v[i] for m, v in months.items() if first <= m <= last)) - {None})
            assert abs(n - exact) <= 0.05 * exact

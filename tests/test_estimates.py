"""Test sketches against exact counts and text similarity search against brute force."""

import random
from collections import Counter, defaultdict

import pytest

from tests.rows import at, event, frame, incident, records
from tidewatch.operators import sketches
from tidewatch.operators.similar_texts import similar_incident_texts
from tidewatch.schemas import EVENTS, INCIDENTS


@pytest.fixture(scope="module")
def events():
    """Generate enough distinct users on one day to put every sketch in estimation mode."""
    rng = random.Random(6)
    hot_users = ["guest"] * 300 + [""] * 11 + ["rare"] * 4 + [None] * 20
    rows = []
    for n in range(30_000):
        time = at(
            days=rng.choice([0] * 20 + [1, 6, 7, 29, 30]), seconds=rng.randrange(3600)
        )
        user = (
            hot_users[n % 1000]
            if n % 1000 < len(hot_users)
            else f"u{rng.randrange(15_000)}"
        )
        ingested_at = time.replace(
            hour=rng.choice([0, 1, 23]), minute=rng.randrange(60)
        )
        rows.append(event(rng.choice([None, "X"]), user, time, ingested_at=ingested_at))
    return [
        *rows,
        event(None, None, None, ingested_at=at(days=40)),
        event(None, "", at(days=90)),
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_users(spark, events):
    user_events = [
        row for row in events if row["user_id"] is not None and row["event_time"]
    ]
    by_date = group_rows(user_events, lambda row: row["event_time"].date())
    sketches_df = sketches.daily_user_sketches(frame(spark, events, EVENTS))
    estimates = records(sketches.approx_active_users(sketches_df))
    assert sorted(row["date"] for row in estimates) == sorted(by_date)
    for row in estimates:
        for column, window_days in [
            ("daily_users", 1),
            ("weekly_users", 7),
            ("monthly_users", 30),
        ]:
            window = [
                day for day in by_date if 0 <= (row["date"] - day).days < window_days
            ]
            assert is_within_tolerance(
                row[column], len({e["user_id"] for day in window for e in by_date[day]})
            )


def test_ingest_lag(spark, events):
    timestamped_events = [row for row in events if row["event_time"]]
    groups = group_rows(
        timestamped_events, lambda row: (row["ingested_at"].date(), row["event_type"])
    )
    estimates = records(sketches.approx_ingest_lag(frame(spark, events, EVENTS)))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["date"], row["event_type"]]
        lags = [(e["ingested_at"] - e["event_time"]).total_seconds() for e in group]
        assert (row["event_count"], row["max_seconds"]) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            estimate, quantile = row[f"p{percentile}_seconds"], percentile / 100
            assert estimate in lags
            assert (
                sum(lag <= estimate for lag in lags)
                >= (quantile - 0.005) * len(lags) - 1
            )
            assert (
                sum(lag < estimate for lag in lags)
                <= (quantile + 0.005) * len(lags) + 1
            )


def test_hot_users(spark, events):
    hot_users = records(sketches.approx_hot_users(frame(spark, events, EVENTS)))
    user_events = [row for row in events if row["user_id"] is not None]
    for day, rows in group_rows(
        user_events, lambda row: row["ingested_at"].date()
    ).items():
        counts = Counter(row["user_id"] for row in rows)
        reported = {row["user_id"]: row for row in hot_users if row["date"] == day}
        assert {
            user for user, count in counts.items() if count > 0.01 * len(rows)
        } <= set(reported)
        for user, row in reported.items():
            assert row["day_events"] == len(rows)
            assert (
                abs(row["estimated_events"] - counts[user])
                <= 0.005 * len(rows)
                <= counts[user]
            )


def test_column_profile(spark, events):
    by_date = group_rows(events, lambda row: row["ingested_at"].date())
    profiles = records(sketches.approx_column_profile(frame(spark, events, EVENTS)))
    assert len(profiles) == 5 * len(by_date)
    for row in profiles:
        column_values = [e[row["column_name"]] for e in by_date[row["date"]]]
        lengths = [len(value) for value in column_values if value is not None]
        counts = (
            len(column_values),
            column_values.count(None),
            column_values.count(""),
        )
        assert (row["row_count"], row["null_count"], row["empty_count"]) == counts
        assert row["min_length"] == min(lengths, default=None)
        assert row["max_length"] == max(lengths, default=None)
        assert is_within_tolerance(
            row["distinct_estimate"], len(set(column_values) - {None})
        )


@pytest.mark.parametrize("rare_up_to", [0, 4, 1000])
def test_similarity_search_matches_brute_force(spark, rare_up_to):
    rng = random.Random(7)
    templates = [
        [f"w{rng.randrange(12)}" for _ in range(size)] for size in (3, 7, 20, 30, 300)
    ]

    def make_near_duplicate():
        words = list(rng.choice(templates))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randrange(3)] = [f"É{rng.randrange(40)}"]
        return rng.choice([str.lower, str.upper])(rng.choice([" ", "\n\t"]).join(words))

    def get_shingles(row):
        words = (row["root_cause_explanation"] or "").lower().split()
        return set(zip(words, words[1:], words[2:]))

    def jaccard(left, right):
        return len(left & right) / (len(left | right) or 1)

    texts = [None, "", "two words"] * 5 + [make_near_duplicate() for _ in range(300)]
    rows = [
        incident(
            f"i{n}",
            status=rng.choice(["OPEN", "INVESTIGATING", "RESOLVED", "RESOLVED", None]),
            root_cause_explanation=text,
            resolution_notes=f"notes of i{n}",
        )
        for n, text in enumerate(texts)
    ]
    resolved = {
        row["incident_id"]: get_shingles(row)
        for row in rows
        if row["status"] == "RESOLVED"
    }
    unresolved = {
        r["incident_id"]: get_shingles(r)
        for r in rows
        if r["status"] not in (None, "RESOLVED")
    }
    best_scores = {
        key: max(jaccard(query, r) for r in resolved.values())
        for key, query in unresolved.items()
    }

    matches = records(
        similar_incident_texts(frame(spark, rows, INCIDENTS), rare_up_to=rare_up_to)
    )
    expected = sorted(
        (key, score) for key, score in best_scores.items() if score >= 0.6
    )
    assert (
        sorted((row["incident_id"], row["similarity"]) for row in matches) == expected
    )
    for row in matches:
        pair = unresolved[row["incident_id"]], resolved[row["match_id"]]
        assert row["similarity"] == jaccard(*pair)
        assert row["resolution_notes"] == f"notes of {row['match_id']}"


def test_finds_best_match_in_large_cluster_without_rare_shingles(spark):
    rng = random.Random(8)
    template = "a{0} b{0} c{0} d{0} slot{0}={1} e{0} f{0} g{0} h{0}"
    texts = [
        " ".join(template.format(n, rng.randrange(50)) for n in range(12))
        for _ in range(10_100)
    ]
    shingles = [set(map(hash, zip(w, w[1:], w[2:]))) for w in map(str.split, texts)]
    overlaps = [
        max(len(query & candidate) for candidate in shingles[100:])
        for query in shingles[:100]
    ]
    best_scores = {
        f"i{n}": overlap / (2 * len(shingles[n]) - overlap)
        for n, overlap in enumerate(overlaps)
    }
    rows = [
        incident(
            f"i{n}",
            status="OPEN" if n < 100 else "RESOLVED",
            root_cause_explanation=text,
        )
        for n, text in enumerate(texts)
    ]

    matches = records(similar_incident_texts(frame(spark, rows, INCIDENTS)))
    expected = {(key, score) for key, score in best_scores.items() if score >= 0.6}
    missed = expected - {(row["incident_id"], row["similarity"]) for row in matches}
    assert len(expected) > 50
    assert (len(matches), len(missed)) == (len(expected), 0)

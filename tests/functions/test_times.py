from datetime import UTC, datetime, timedelta, timezone

from lakewright.functions import times


def test_parse_iso_normalises_to_utc(check):
    # 02:30 on this date falls in the DST gap of the session time zone.
    expected = datetime(2023, 3, 12, 2, 30)
    suffixes = [
        "12T02:30:00Z",
        "12 02:30:00",
        "12T08:00:00+05:30",
        "11T18:30:00-0800",
        "12T03:30+01",
        "12T02:30Z",
    ]
    check(times.parse_iso("x"), {f"2023-03-{suffix}": expected for suffix in suffixes})
    check(
        times.parse_iso("x"),
        {
            "2023-03-12": datetime(2023, 3, 12),
            "2023-03-12T02:30:00.25Z": expected.replace(microsecond=250_000),
        },
    )


def test_parse_iso_returns_null_for_invalid_input(check):
    invalid = [
        "unknown",
        "",
        None,
        "2023",
        "12:30:00",
        "2023-02-30T00:00:00",
        "2023-01-01T00:00:00+25:00",
        "now",
    ]
    check(times.parse_iso("x"), dict.fromkeys(invalid))


def test_hours_between_is_signed_and_ignores_dst(check):
    start = times.utc_time(
        datetime(2023, 3, 12, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    cases = {
        datetime(2023, 3, 13): 24.0,
        datetime(2023, 3, 11, 23, 59, 59, 100_000): -0.00025,
        None: None,
    }
    check(times.hours_between(start, "x"), cases, "timestamp_ntz")


def test_instants_remain_distinct_during_dst_overlap(check):
    timestamps = [datetime(2023, 11, 5, hour, 30, 0, 7) for hour in (8, 9)]
    check(
        times.instant_to_utc("x"),
        {ts.replace(tzinfo=UTC): ts for ts in timestamps},
        "timestamp",
    )

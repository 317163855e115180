"""Test the date arithmetic of periods and views."""

from datetime import date

import pytest

from shipgauge import ALL_DATES, Period, View


@pytest.mark.parametrize(
    ("period", "year_before"),
    [
        (("2018-08-15", "2018-10-10"), ("2017-08-15", "2017-10-10")),
        (("2017-02-01", "2017-02-28"), ("2016-02-01", "2016-02-29")),
        (("2016-02-29", "2016-02-29"), ("2015-02-28", "2015-02-28")),
    ],
)
def test_shift_preserves_month_ends(period, year_before):
    assert Period.of(*period).shifted(-12) == Period.of(*year_before)


def test_months_includes_partial_months():
    assert Period.of("2017-12-31", "2018-01-01").months() == [
        date(2017, 12, 1),
        date(2018, 1, 1),
    ]
    assert Period.of("2018-01-20", "2018-01-10").months() == []


def test_in_year_intersects_period_and_during_replaces_it():
    assert View().in_year(2018, quarter=3).period == Period.of(
        "2018-07-01", "2018-08-31"
    )
    assert View().in_year(2016).period.days == 0
    assert View().during(Period.of_year(2016)).period.days == 366
    assert View().during(ALL_DATES).in_year(2016, quarter=4).period.days == 92


def test_split_last_returns_train_and_holdout_periods():
    train_period, holdout_period = View().period.split_last(4)
    assert train_period == Period.of("2017-01-01", "2018-04-30")
    assert holdout_period == Period.of("2018-05-01", "2018-08-31")
    with pytest.raises(ValueError, match="more than 3 months"):
        Period.of_year(2018, quarter=1).split_last(3)

from datetime import date, datetime

import pytest

from personyear.functions.fiscal import (flag_name, fy_label, fy_start, label_of, window_years,
                                         year_from_label)


@pytest.mark.parametrize("value,expected", [
    (datetime(2015, 7, 1, 0, 0), 2015),
    (datetime(2015, 6, 30, 23, 59, 59), 2014),
    (datetime(1910, 8, 1), 1910),
    (datetime(1910, 2, 1), 1909),
    (date(2016, 2, 29), 2015),
])
def test_fy_start(spark, value, expected):
    df = spark.createDataFrame([(value,)], ["d"])
    assert df.select(fy_start("d")).first()[0] == expected


@pytest.mark.parametrize("year,label", [(2015, "1516"), (1999, "9900"), (2009, "0910"), (1909, "0910")])
def test_labels(spark, year, label):
    assert label_of(year) == label
    df = spark.createDataFrame([(year,)], "y int")
    assert df.select(fy_label("y")).first()[0] == label


def test_null_year_label_is_null(spark):
    df = spark.createDataFrame([(None,)], "y int")
    assert df.select(fy_label("y")).first()[0] is None


def test_flag_names_and_windows():
    assert flag_name("DV", 2010) == "DV_1011"
    assert window_years(2014, 2018) == [2014, 2015, 2016, 2017, 2018]
    with pytest.raises(ValueError):
        window_years(2018, 2014)
    assert year_from_label("1516") == 2015
    assert year_from_label("9900", century=1900) == 1999
    with pytest.raises(ValueError):
        year_from_label("1517")


def test_window_from_labels():
    from personyear.functions.fiscal import window_from_labels
    assert window_from_labels("1011", "1819") == (2010, 2018)
    assert window_from_labels("9596", "0001", century=1900) == (1995, 2000)
    with pytest.raises(ValueError):
        window_from_labels("1011", "1213x")
    with pytest.raises(ValueError):
        window_from_labels("1819", "1011")

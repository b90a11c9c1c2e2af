"""Small invented tables with the edge cases the jobs must handle."""

from __future__ import annotations

import datetime as dt

from tableworks.sources.schemas import COMMENTS, POSTS, USERS


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def users(spark):
    rows = [
        (1, 6000, "Portland, OR", "2010-01-15T10:00:00.000"),
        (2, 1500, "Pierre SD", "2011-02-01T00:00:00.000"),
        (3, 1501, "somewhere in Spain", "2013-12-31T23:59:59.999"),
        (4, 6000, "", "2014-03-01T08:00:00.000"),
        (5, 10, "Paris", None),
    ]
    data = [
        (i, r, ts("2009-01-01T00:00:00.000"), f"user{i}", ts(d), None, loc, None, 0, 0, 0, None, None, None)
        for i, r, loc, d in rows
    ]
    return spark.createDataFrame(data, USERS)


def comments(spark):
    rows = [
        (10, 100, 1, "2012-05-01T09:00:00.000", "red bike is fast"),
        (11, 100, 1, "2012-05-02T09:30:00.000", "the red bike is old"),
        (12, 101, 3, "2012-05-03T09:45:00.000", "Can't stop"),
        (13, 999, 9, "2012-05-04T09:59:59.999", "Q&A"),
        (14, 100, None, "2012-05-05T23:00:00.000", "ok"),
    ]
    return spark.createDataFrame([(i, p, None, t, ts(d), u, None) for i, p, u, d, t in rows], COMMENTS)


def posts(spark):
    link = "http://xx.wiki.example.org/wiki/Chain"
    rows = [
        (100, 1, None, 1, "<chain><wheels>", "My Bike squeaks"),
        (101, 2, 100, 1, None, f"bike: {link}#Wear {link}"),
        (102, 1, None, 1, "<tires>", "http://xx.wiki.example.org/wiki/Tire"),
        (103, 2, 777, 3, None, "orphan"),
        (104, 2, 100, 9, None, "oil it"),
        (105, 2, 100, None, None, "me too"),
    ]
    created = ts("2012-01-01T00:00:00.000")
    data = [
        (i, t, p, None, created, 0, None, b, o, None, None, None, None, created, f"title{i}", tags, None, None, None, None, None)
        for i, t, p, o, tags, b in rows
    ]
    return spark.createDataFrame(data, POSTS)

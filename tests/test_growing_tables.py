"""Deliveries to the prepared flight table, and cross-validation of the dense lines."""

import os

import numpy as np
import pytest

from arbor.operators.encoding import FLIGHT_CATEGORIES
from arbor.plans import deliveries
from arbor.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_deliveries_number_on(spark, tables, scratch):
    found = {r["flight_id"]: r for r in deliveries.extend_prepared_flights(spark, tables, scratch).collect()}
    flights = read_table(spark, tables, "flights").collect()
    assert len(found) == len(flights)
    ids = {}
    names = sorted({r["source_file"] for r in flights}, key=lambda n: (not n.startswith("train-"), n))
    for name in names:
        own = [r for r in flights if r["source_file"] == name]
        new = {(i, r[c]) for r in own for i, c in enumerate(FLIGHT_CATEGORIES) if r[c] is not None} - ids.keys()
        ids |= {entry: len(ids) + k for k, entry in enumerate(sorted(new, key=lambda e: (e[0], e[1].encode())))}
        for r in own:
            assert found[r["flight_id"]]["indicator_ids"] == sorted(ids[i, r[c]] for i, c in enumerate(FLIGHT_CATEGORIES) if r[c] is not None)
            assert found[r["flight_id"]]["label"] == int(r["dep_delayed_15min"] == "Y")
    assert len(names) > 1


def test_killed_delivery_is_made_again(spark, tables, scratch, monkeypatch):
    flights = read_table(spark, tables, "flights").limit(200)
    encode = deliveries.E.one_hot_ids
    monkeypatch.setattr(deliveries.E, "one_hot_ids", lambda *a: 1 / 0)  # dies after the vocabulary is written
    with pytest.raises(ZeroDivisionError):
        deliveries.deliver_flights(spark, flights, "train-0.csv", scratch)
    monkeypatch.setattr(deliveries.E, "one_hot_ids", encode)
    vocabulary = deliveries.delivered_vocabulary(spark, scratch).count()
    assert vocabulary > 0 and deliveries.delivered_flights(spark, scratch).count() == 0
    assert deliveries.deliver_flights(spark, flights, "train-0.csv", scratch)
    assert not deliveries.deliver_flights(spark, flights, "train-0.csv", scratch)
    assert deliveries.delivered_vocabulary(spark, scratch).count() == vocabulary
    assert deliveries.delivered_flights(spark, scratch).count() == 200

"""Every query with reference SQL returns what its SQL states, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import duck, mismatches
from fleetlife.plans import queries
from fleetlife.plans.reference_sql import REFERENCE_SQL

ORDERED = {"list_units": 1, "unit_history": 2, "sensor_series": 2, "preview": 1}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cursor = duck(folder).execute(REFERENCE_SQL[name])
    expected = cursor.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cursor.description]
    assert mismatches(got, expected, ordered_by=ORDERED.get(name, 0)) == []

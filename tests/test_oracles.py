"""Every report that has reference SQL matches it on the sf0.01 and odd tables."""

import os

import pytest

from netsift import queries
from netsift.oracles import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    df = getattr(queries, name)(spark, base)
    assert_same(df, duck(base), SQL[name])

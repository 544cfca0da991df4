"""Every query with reference SQL gives the same multiset of rows as DuckDB."""

import pytest

from tallyguard.plans import batch, batch_sql, deliveries, deliveries_sql
from tests.conftest import duck, multiset, rows_of


def _cases():
    for module, sql_module in ((batch, batch_sql), (deliveries, deliveries_sql)):
        for name in dir(sql_module):
            if name.isupper() and not name.endswith("_CTE") and hasattr(module, name.lower()):
                yield pytest.param(getattr(module, name.lower()), getattr(sql_module, name), id=name.lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", list(_cases()))
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    got = multiset(rows_of(query(spark, folder)))
    want = multiset(duck(folder).execute(sql).fetchall())
    assert got == want

"""Every report that has an independent SQL statement returns the same rows as it.

The statements run in DuckDB straight over the stored files, so they share no
code with the Spark reports. The odd tables hold nulls, repeated rows and
repeated keys; the sf0.01 tables are the regular sample.
"""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    cols, want = rows_of_duck(duck(tables), reference_sql(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), want)

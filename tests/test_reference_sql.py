"""Each job that has reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from support import assert_same_rows, duck, duck_rows, spark_rows
from tidewater.plans import sql
from tidewater.plans.catalog import JOBS

# Jobs whose figures come from a different (but equivalent) computation path
# are compared with fewer significant digits.
LOOSE = {"train_order_total_model": 7}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, name, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(data)
    cols, expected = duck_rows(con, sql.load(name))
    df = JOBS[name](spark, data)
    assert df.columns == cols, (df.columns, cols)
    digits = LOOSE.get(name, 9)
    assert_same_rows(spark_rows(df), expected, digits)

"""Every job that has a reference statement returns exactly its rows."""

import pytest

from rosterline import jobs
from rosterline.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck

# The odd tables carry nulls, repeated rows and repeated keys.
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), REFERENCE_SQL[name])

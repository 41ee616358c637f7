"""Test duplicate-delivery reports on reissued files that duplicate stored trips and each other."""

import shutil

import pytest

from curbflow.plans import files, files_sql
from curbflow.sources.dataset import table_path
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def city_after_a_reissue(city, tmp_path_factory):
    reissue_dir = tmp_path_factory.mktemp("reissue")
    shutil.copy(table_path(city, "yellow_trip"), reissue_dir)
    shutil.copy(table_path(city, "reissue_csv"), table_path(reissue_dir, "yellow_csv"))
    return str(reissue_dir)


def test_only_identical_files_are_reported_as_duplicates(spark, city_after_a_reissue):
    duplicates = files.copied_files(spark, city_after_a_reissue)
    assert_matches_sql(duplicates, files_sql.COPIED_FILES, city_after_a_reissue)
    assert not duplicates.isEmpty()

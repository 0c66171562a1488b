"""Test preparation, training and scoring as separate calls that share state only through the filesystem."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from flowprep.plans import preparation
from flowprep.schema import FEATURES
from flowprep.sources.folders import Folder
from flowprep.sources.model_sets import ModelSet
from tests.support import setting, summary


@pytest.fixture(scope="module")
def binary_folder(spark, plain_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("prepared")
    preparation.prepare_binary_set(spark, plain_tables, folder)
    return folder


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def test_row_ids_are_independent_of_input_partitioning(spark, binary_folder):
    model_set = ModelSet.open(Folder(spark, str(binary_folder / "sets")))
    expected = sorted(model_set.read("train").collect())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200k"):
        assert sorted(model_set.read("train").collect()) == expected
    assert (
        model_set.features == list(FEATURES)
        and len({row.row_id for row in expected}) == model_set.n_train
    )

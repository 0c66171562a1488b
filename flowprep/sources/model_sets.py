"""Preprocessed train and test datasets, stored as CSV folders with a layout metadata file."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    xxhash64,
)

from flowprep.functions.names import quoted
from flowprep.functions.vectors import assemble_features, expand_features
from flowprep.operators.classes import LabelEncoder
from flowprep.operators.splitting import Split, stratified_split
from flowprep.runtime import checkpoint_dataframe, run_concurrently
from flowprep.sources.csv_sets import read_csv_set_header, read_csv_set, write_csv_set
from flowprep.sources.folders import Folder

# Label column name for each dataset type.
LABEL_COLUMNS = {
    "binary": "Binary_Label",
    "attacks": "Label",
    "multiclass": "Multiclass_Label",
}

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ModelSet:
    """The ``train``, ``test`` and optional ``combined`` CSV datasets: feature columns, then the encoded label.

    ``version`` changes on every write, so downstream steps can detect stale results.
    """

    folder: Folder
    features: Sequence[str]
    label: str
    class_names: Sequence[str]
    has_ids: bool
    n_train: int
    n_test: int
    version: str

    @classmethod
    def write(
        cls,
        folder: Folder,
        split: Split,
        features: Sequence[str],
        label_col: str,
        label_encoder: LabelEncoder,
        *,
        has_ids: bool = False,
        combined: bool = True,
    ) -> ModelSet:
        """Write ``(row_id, label, split, features)`` rows in order, renaming the label column to ``label_col``."""
        columns = [
            *(["row_id"] if has_ids else []),
            "features",
            F.col("label").alias(label_col),
        ]

        def write_split(name: str) -> None:
            df = (
                split.rows
                if name == "combined"
                else split.rows.where(F.col("split") == name)
            )
            write_csv_set(folder, name, expand_features(df.select(columns), features))

        layout = {
            "features": list(features),
            "label": label_col,
            "class_names": list(label_encoder.names),
            "has_ids": has_ids,
            "n_train": split.count("train"),
            "n_test": split.count("test"),
            "version": uuid.uuid4().hex,
        }
        split_names = ("train", "test", "combined") if combined else ("train", "test")
        # The layout file is the commit marker: clear it first and write it last, so partial writes are never loaded.
        folder.write_json(_LAYOUT_FILE, None)
        run_concurrently(
            folder.spark, *(partial(write_split, name) for name in split_names)
        )
        folder.write_json(_LAYOUT_FILE, layout)
        return cls(folder, **layout)

    @classmethod
    def find(cls, folder: Folder) -> ModelSet | None:
        """Return the datasets in a folder, or None if they are missing or incomplete."""
        layout = folder.find_json(_LAYOUT_FILE)
        return cls(folder, **layout) if layout else None

    @classmethod
    def open(cls, folder: Folder) -> ModelSet:
        """Open the datasets, refreshing the feature names from the CSV header and recounting the rows."""
        if (model_set := cls.find(folder)) is None:
            raise FileNotFoundError(
                f"{folder.location} holds no finished train and test sets"
            )
        header = read_csv_set_header(folder, "train")
        model_set = replace(
            model_set,
            features=[
                col for col in header[model_set.has_ids :] if col != model_set.label
            ],
        )
        n_train, n_test = run_concurrently(
            folder.spark, model_set.read("train").count, model_set.read("test").count
        )
        return replace(model_set, n_train=n_train, n_test=n_test)

    def split_anew(
        self, folder: Folder, test_fraction: Fraction, seed: int
    ) -> ModelSet:
        """Union both splits and write a new stratified split to ``folder``, holding out ``test_fraction``."""
        combined_df = (
            self.read("train")
            .union(self.read("test"))
            .withColumn("row_id", xxhash64("split", "row_id"))
        )
        split = stratified_split(
            checkpoint_dataframe(combined_df.drop("split")),
            "label",
            test_fraction,
            seed=seed,
        )
        return self.write(
            folder,
            split,
            self.features,
            self.label,
            self.classes,
            has_ids=True,
            combined=False,
        )

    @property
    def classes(self) -> LabelEncoder:
        return LabelEncoder(tuple(self.class_names))

    def read(self, split: str) -> DataFrame:
        """Read one split as ``(row_id, label, split, features)``, deriving IDs from row position if none are stored."""
        fields = [
            *(f"{quoted(name)} double" for name in self.features),
            f"{quoted(self.label)} int",
        ]
        df = read_csv_set(
            self.folder,
            split,
            ", ".join(["row_id bigint", *fields] if self.has_ids else fields),
        )
        row_id = F.col("row_id") if self.has_ids else _build_stable_row_id()
        return df.select(
            row_id.alias("row_id"),
            F.col(self.label).alias("label"),
            lit(split).alias("split"),
            assemble_features(self.features),
        )

    def read_both(self) -> DataFrame:
        """Return the union of the train and test splits as ``(label, split, features)``."""
        return self.read("train").union(self.read("test")).drop("row_id")


def _build_stable_row_id() -> Column:
    """Hash the file name and row number into an ID that is stable across input partitionings and reruns.

    The files are small, so a single task can number the rows of each.
    """
    file_key = regexp_replace(
        "_metadata.file_name", "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", ""
    )
    file_window = Window.partitionBy(file_key).orderBy(
        "_metadata.file_block_start", monotonically_increasing_id()
    )
    return xxhash64(file_key, row_number().over(file_window))

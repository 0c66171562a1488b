"""Save and load model artifacts as small Parquet tables.

Training writes the same ``saved_*`` tables that batch and streaming scoring read, so a training job's ``models``
folder can be deployed as is. Unlike pickles, the tables are safe to load and readable by any SQL engine.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from flowprep.functions.vectors import as_matrix
from flowprep.models.trees import TreeEnsemble
from flowprep.operators.classes import LabelEncoder
from flowprep.operators.clustering import ClusteringModel
from flowprep.operators.embedding import Embedding
from flowprep.operators.lookups import collect_if_small, create_local_df
from flowprep.operators.projection import Projection
from flowprep.operators.scaling import Scaler
from flowprep.runtime import run_concurrently
from flowprep.schema import TABLE_SCHEMAS
from flowprep.sources.folders import Folder
from flowprep.sources.tables import read_table

FEATURE_NAMES_FILE = "feature_names.txt"
CLASS_MAPPING_FILE = "class_mapping.txt"

# Models are sent to every executor, so artifacts that exceed these limits are rejected on load.
MAX_ROWS = 1_000_000
MAX_BYTES = 2**30


def save_scaler(folder: Folder, scaler: Scaler) -> None:
    """Save a scaler together with its ordered feature names."""
    feature_numbers = range(1, len(scaler.features) + 1)
    _save_artifact(
        folder,
        "saved_scaler",
        zip(scaler.features, feature_numbers, scaler.mean, scaler.scale, strict=True),
    )
    folder.write_lines(FEATURE_NAMES_FILE, scaler.features)


def load_scaler(folder: Folder) -> Scaler:
    """Load the saved scaler. Its input columns are identified by feature name, not by position."""
    table = _load_artifact(folder, "saved_scaler", "feature_no")
    return Scaler(
        tuple(table["feature"].to_pylist()),
        table["mean"].to_numpy(),
        table["scale"].to_numpy(),
    )


def save_classes(folder: Folder, encoder: LabelEncoder) -> None:
    """Save a label encoder as a table and as human-readable ``index : name`` lines."""
    _save_artifact(
        folder,
        "saved_classes",
        ((name, index) for index, name in enumerate(encoder.names)),
    )
    folder.write_lines(
        CLASS_MAPPING_FILE,
        (f"{index} : {name}" for index, name in enumerate(encoder.names)),
    )


def load_classes(folder: Folder) -> LabelEncoder:
    """Load the saved label encoder."""
    return LabelEncoder(
        tuple(
            _load_artifact(folder, "saved_classes", "class_index")[
                "class_name"
            ].to_pylist()
        )
    )


def save_clusterings(
    folder: Folder, clusterings: Mapping[str, ClusteringModel]
) -> None:
    """Save one row per model and cluster centre."""
    rows = [
        (model, *centre)
        for model, clustering in clusterings.items()
        for centre in enumerate(clustering.centres)
    ]
    _save_artifact(folder, "saved_centres", rows)


def load_clusterings(folder: Folder) -> dict[str, ClusteringModel]:
    """Load the saved clusterings, keyed by model name."""
    tables = _group_by_model(_load_artifact(folder, "saved_centres", "cluster_no"))
    return {
        model: ClusteringModel(as_matrix(table["centre"]))
        for model, table in tables.items()
    }


def save_projections(folder: Folder, projections: Mapping[str, Projection]) -> None:
    """Save one row per model and component."""
    rows = [
        (model, component_no, *vectors)
        for model, projection in projections.items()
        for component_no, vectors in enumerate(
            zip(projection.origins, projection.weights, strict=True), start=1
        )
    ]
    _save_artifact(folder, "saved_components", rows)


def load_projections(folder: Folder) -> dict[str, Projection]:
    """Load the saved projections, keyed by model name."""
    tables = _group_by_model(_load_artifact(folder, "saved_components", "component"))
    return {
        model: Projection(as_matrix(rows["origin"]), as_matrix(rows["weights"]))
        for model, rows in tables.items()
    }


def save_embeddings(folder: Folder, embeddings: Mapping[str, Embedding]) -> None:
    """Save the embeddings of several models that share one scaler."""
    run_concurrently(
        folder.spark,
        lambda: save_scaler(folder, next(iter(embeddings.values())).scaler),
        lambda: save_clusterings(
            folder,
            {model: embedding.clustering for model, embedding in embeddings.items()},
        ),
        lambda: save_projections(
            folder,
            {model: embedding.projection for model, embedding in embeddings.items()},
        ),
    )


def load_embeddings(folder: Folder) -> dict[str, Embedding]:
    """Load the saved embeddings (scaler, clustering and projection), keyed by model name."""
    scaler, clusterings, projections = run_concurrently(
        folder.spark,
        lambda: load_scaler(folder),
        lambda: load_clusterings(folder),
        lambda: load_projections(folder),
    )
    return {
        model: Embedding(scaler, clusterings[model], projection)
        for model, projection in projections.items()
    }


def save_trees(folder: Folder, model: str, trees: TreeEnsemble) -> None:
    """Save one row per tree. Feature indices are 1-based, and child indices point to later nodes of the same tree."""
    order = np.argsort(trees.tree_of, kind="stable")
    offsets = np.searchsorted(trees.tree_of[order], np.arange(len(trees.roots) + 1))
    left_children, right_children = (np.argsort(order) - offsets[trees.tree_of])[
        trees.children
    ].T

    def build_field(
        values: np.ndarray, dtype: type, for_leaves: bool = False
    ) -> pa.Array:
        return pa.array(
            values[order].astype(dtype), mask=trees.is_leaf[order] != for_leaves
        )

    fields = {
        "component": build_field(trees.feature + 1, np.int32),
        "threshold": build_field(trees.threshold, float),
        "below": build_field(left_children, np.int32),
        "above": build_field(right_children, np.int32),
        "gain": build_field(trees.gain, float),
        "leaf": build_field(trees.value, float, for_leaves=True),
    }
    columns = {
        "tree_id": np.arange(len(trees.roots)),
        "model": [model] * len(trees.roots),
        "class_index": trees.classes.astype(np.int32),
        "nodes": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        ),
    }
    folder.write_table(
        "saved_trees.parquet", folder.spark.createDataFrame(pa.table(columns))
    )


def load_trees(folder: Folder, model: str) -> TreeEnsemble:
    """Load a model's saved trees. Raise ``ValueError`` if a traversal might not terminate."""
    table = _load_artifact(folder, "saved_trees", "tree_id", model)
    nodes = table["nodes"].flatten()
    sizes = table["nodes"].value_lengths().to_numpy().astype(int)
    roots = np.cumsum(sizes) - sizes
    node_indices = np.arange(len(nodes))[:, None]

    def read_field(name: str, dtype: type, default: int = 0) -> np.ndarray:
        return nodes.field(name).fill_null(default).to_numpy().astype(dtype)

    is_internal = nodes.field("leaf").is_null().to_numpy(zero_copy_only=False)
    children = (
        np.column_stack([read_field("below", int), read_field("above", int)])
        + roots.repeat(sizes)[:, None]
    )
    if (
        (children <= node_indices)
        | (children >= (roots + sizes).repeat(sizes)[:, None])
    )[is_internal].any():
        raise ValueError(
            f"A tree of model {model!r} has a node that doesn't lead to a later node of that tree"
        )
    return TreeEnsemble(
        roots=roots,
        classes=table["class_index"].to_numpy(),
        feature=read_field("component", int, default=1) - 1,
        threshold=read_field("threshold", float),
        children=np.where(is_internal[:, None], children, node_indices),
        gain=read_field("gain", float),
        value=read_field("leaf", float),
    )


def _save_artifact(folder: Folder, name: str, rows: Iterable[Sequence]) -> None:
    folder.write_table(
        f"{name}.parquet",
        create_local_df(folder.spark, rows, TABLE_SCHEMAS[name]).coalesce(1),
    )


def _load_artifact(
    folder: Folder, name: str, sort_column: str, model: str | None = None
) -> pa.RecordBatch:
    df = read_table(folder.spark, folder.location, name)
    table = collect_if_small(
        df.where(col("model") == model) if model else df, MAX_ROWS, MAX_BYTES
    )
    if table is None:
        raise ValueError(f"{folder.path(name)} is too large to be part of a model")
    if not table.num_rows:
        raise ValueError(
            f"{folder.path(name)} holds nothing"
            + (f" for model {model!r}" if model else "")
        )
    return table.sort_by(sort_column).combine_chunks().to_batches()[0]


def _group_by_model(table: pa.RecordBatch) -> dict[str, pa.RecordBatch]:
    models = np.array(table["model"].to_pylist(), dtype=object)
    return {model: table.filter(models == model) for model in sorted(set(models))}

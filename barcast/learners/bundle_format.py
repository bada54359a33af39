"""Conversion between fitted models and the Arrow form of a bundle row."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barcast.learners.neighbours import KnnModel
from barcast.learners.support_vectors import KernelModel
from barcast.learners.trees import LEAF, BoostedTreesModel, RandomForestModel, Trees
from barcast.schemas import FEATURES


class LinearModel(NamedTuple):
    """Predicts the intercept plus a weighted sum of the scores."""

    intercept: float
    weights: np.ndarray

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.intercept + (points * self.weights).sum(axis=1)


Model = BoostedTreesModel | KnnModel | RandomForestModel | KernelModel | LinearModel

# Each class has the same fields as its bundle column.
MODEL_CLASSES = {
    "boosted_depthwise": BoostedTreesModel,
    "boosted_leafwise": BoostedTreesModel,
    "knn": KnnModel,
    "random_forest": RandomForestModel,
    "svr": KernelModel,
    "ridge": LinearModel,
}
NODE_TYPE = pa.struct(
    {
        "axis": "int32",
        "threshold": "double",
        "le_node": "int32",
        "gt_node": "int32",
        "leaf": "double",
    }
)


def _to_list_array(offsets: np.ndarray, items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _to_single_row_list(items: pa.Array) -> pa.Array:
    return _to_list_array(np.array([0, len(items)]), items)


def trees_to_arrow(trees: Trees) -> pa.Array:
    """A column of one row that lists the trees, each with an array per field of its nodes."""
    offsets = np.append(trees.roots, len(trees.axis))
    is_leaf = trees.axis == LEAF
    own_root = trees.roots.repeat(np.diff(offsets))
    fields = {
        "axis": pa.array(trees.axis, pa.int32(), mask=is_leaf),
        "threshold": pa.array(trees.threshold, pa.float64(), mask=is_leaf),
        "le_node": pa.array(trees.le_node - own_root, pa.int32(), mask=is_leaf),
        "gt_node": pa.array(trees.gt_node - own_root, pa.int32(), mask=is_leaf),
        "leaf": pa.array(trees.value, pa.float64(), mask=~is_leaf),
    }
    listed = pa.StructArray.from_arrays(
        [_to_list_array(offsets, field) for field in fields.values()], list(fields)
    )
    return _to_single_row_list(listed)


def _serialise_trees(trees: Trees) -> bytes:
    """A compressed Arrow stream of one row. It has each child's number as the step from that of the split before."""
    splits = trees.axis != LEAF
    leaves = pa.array(trees.value[~splits]).dictionary_encode()
    fields = {
        "roots": pa.array(trees.roots),
        "axis": pa.array(trees.axis, pa.int8()),
        "thresholds": pa.array(trees.threshold[splits]),
        "le_steps": pa.array(np.diff(trees.le_node[splits], prepend=0), pa.int32()),
        "gt_steps": pa.array(np.diff(trees.gt_node[splits], prepend=0), pa.int32()),
        "values": leaves.dictionary,
        "value_nos": leaves.indices.cast(
            pa.from_numpy_dtype(np.min_scalar_type(len(leaves.dictionary)))
        ),
    }
    row = pa.record_batch(
        {name: _to_single_row_list(items) for name, items in fields.items()}
    )
    sink = pa.BufferOutputStream()
    # A task has one core, so further threads would only wait for those of other tasks.
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialise_trees(packed: pa.Buffer) -> Trees:
    row = pa.ipc.open_stream(packed).read_next_batch()
    roots, axis, thresholds, le_steps, gt_steps, values, value_nos = (
        items.values.to_numpy() for items in row.columns
    )
    (threshold, value), (le_node, gt_node) = np.zeros((2, len(axis))), np.zeros(
        (2, len(axis)), np.intp
    )
    splits = np.flatnonzero(axis != LEAF)
    threshold[splits], le_node[splits], gt_node[splits] = (
        thresholds,
        le_steps.cumsum(),
        gt_steps.cumsum(),
    )
    value[axis == LEAF] = values[value_nos]
    return Trees(roots, axis, threshold, le_node, gt_node, value)


def _trees_from_arrow(trees: pa.Array) -> Trees:
    nodes = trees.flatten()
    sizes = trees.value_lengths().to_numpy()
    roots = sizes.cumsum() - sizes
    axis, threshold, le_node, gt_node, leaf = (
        field.fill_null(0).to_numpy() for field in nodes.flatten()
    )
    axis = np.where(nodes.field("leaf").is_valid(), LEAF, axis)
    return Trees(
        roots,
        axis,
        threshold,
        le_node + roots.repeat(sizes),
        gt_node + roots.repeat(sizes),
        leaf,
    )


def load_trees(model: pa.StructScalar) -> Trees:
    """The trees of a bundle's model, whether they are `packed` or listed node by node."""
    if "packed" in model.keys() and model["packed"].is_valid:
        return _deserialise_trees(model["packed"].as_buffer())
    return _trees_from_arrow(model["trees"].values)


def model_to_arrow(model: Model) -> pa.Array:
    """A model as a bundle column of one row."""
    fields = {}
    for name, value in model._asdict().items():
        if isinstance(value, Trees):
            fields |= {
                name: pa.nulls(1, pa.list_(pa.list_(NODE_TYPE))),
                "packed": pa.array([_serialise_trees(value)]),
            }
        elif np.ndim(value) == 2:
            fields[name] = _to_single_row_list(
                _to_list_array(
                    np.arange(len(value) + 1) * value.shape[1], pa.array(value.ravel())
                )
            )
        elif np.ndim(value) == 1:
            fields[name] = _to_single_row_list(pa.array(value))
        else:
            fields[name] = pa.array([value], pa.float64())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def load_models(bundle: pa.Table) -> dict[str, Model]:
    """The models that a one-row bundle table holds, by name."""
    components = len(bundle["pca"][0]["components"])

    def field(name: str, model: pa.StructScalar):
        if name == "trees":
            return load_trees(model)
        value = model[name]
        if name == "points":
            return value.values.flatten().to_numpy().reshape(len(value), components)
        return (
            value.values.to_numpy() if pa.types.is_list(value.type) else value.as_py()
        )

    return {
        model: kind(*(field(name, bundle[model][0]) for name in kind._fields))
        for model, kind in MODEL_CLASSES.items()
        if model in bundle.column_names and bundle[model][0].is_valid
    }


def component_scores(rows: pa.Table, bundle: pa.Table) -> np.ndarray:
    """Scale the rows' features and project them as the bundle prescribes. A missing feature gives NaN."""
    scaler = bundle["scaler"][0]
    pca = bundle["pca"][0]
    features = np.column_stack([rows[name].to_numpy() for name in FEATURES])
    scaled = (features - scaler["means"].values.to_numpy()) / scaler[
        "scales"
    ].values.to_numpy()
    return np.einsum(
        "rf,cf->rc",
        scaled,
        pca["components"].values.flatten().to_numpy().reshape(-1, len(FEATURES)),
    )

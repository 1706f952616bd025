"""Build feature vectors for scoring without a shuffle.

Fitted trees read only the features they split on. That set is bounded by the model size, so the feature
names are shipped in the task closure, which avoids joining postings to the full feature table.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.skills import FEATURE_PREFIX
from wagelens.models.features import NUMERIC_COLUMNS, ACTIVE_CATEGORY_FEATURES, Encoder
from wagelens.sources.tables import create_local_dataframe

register_pickle_by_value(__name__)


def build_feature_vector(encoder: Encoder, slots: Iterable[int]) -> Column:
    """Build a vector like ``Encoder.encode``, with all numeric features but only the binary features in ``slots``."""
    selected_slots = create_local_dataframe(
        encoder.slots.sparkSession,
        ((slot,) for slot in slots if slot >= len(NUMERIC_COLUMNS)),
        "slot int",
    )
    slot_lookup = encoder.slots.join(
        F.broadcast(selected_slots), "slot", "left_semi"
    ).toArrow()
    vector_size = encoder.size

    def assemble_vectors(
        numeric_features: pa.Array, categories: pa.Array, skills: pa.Array
    ) -> pa.Array:
        return _vectors(slot_lookup, vector_size, numeric_features, categories, skills)

    inputs = (
        encoder.numbers(),
        F.expr(ACTIVE_CATEGORY_FEATURES),
        F.col("skills").cast("array<string>"),
    )
    return F.arrow_udf(assemble_vectors, VectorUDT())(*inputs)


def _vectors(
    slot_lookup: pa.Table,
    vector_size: int,
    numeric_features: pa.ListArray,
    categories: pa.ListArray,
    skills: pa.ListArray,
) -> pa.StructArray:
    num_rows = len(numeric_features)
    num_numeric = len(NUMERIC_COLUMNS)
    row_offsets = vector_size * np.arange(num_rows)

    def lookup_slots(names: pa.Array) -> pa.ChunkedArray:
        return slot_lookup["slot"].take(
            pc.index_in(names, slot_lookup["feature"].combine_chunks())
        )

    def to_flat_indices(lists: pa.ListArray, slots: pa.ChunkedArray) -> np.ndarray:
        base_offsets = row_offsets.repeat(lists.value_lengths().fill_null(0))
        return base_offsets[slots.is_valid().to_numpy()] + slots.drop_null().to_numpy()

    # Dictionary-encode skills so that each feature name is built once per batch, not once per posting.
    encoded_skills = skills.flatten().dictionary_encode()
    skill_names = pc.replace_substring(encoded_skills.dictionary, " ", "_")
    skill_slots = lookup_slots(
        pc.binary_replace_slice(skill_names, 0, 0, FEATURE_PREFIX)
    ).take(encoded_skills.indices)
    flag_indices = to_flat_indices(
        categories, lookup_slots(categories.flatten())
    ), to_flat_indices(skills, skill_slots)
    flat_indices = np.sort(
        np.concatenate(
            [np.add.outer(row_offsets, np.arange(num_numeric)).ravel(), *flag_indices]
        )
    )
    rows, slots = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], vector_size
    )
    values = np.ones(len(slots))
    list_offsets = np.append(0, np.bincount(rows).cumsum())
    values[slots < num_numeric] = numeric_features.flatten().to_numpy()
    lists = (
        pa.ListArray.from_arrays(list_offsets, elements)
        for elements in (slots.astype(np.int32), values)
    )
    fields = (
        np.zeros(num_rows, np.int8),
        np.full(num_rows, vector_size, np.int32),
        *lists,
    )
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

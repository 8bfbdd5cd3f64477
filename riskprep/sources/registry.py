"""Model tables, with one row per model. A higher id means a newer model.

Each row of ``saved_models`` stores a forest: the specs that derive its inputs from raw features, and the nodes of
every tree. A registry stores these rows too, plus models of any other type as a JSON ``definition``. Models are
loaded one at a time, so memory usage is bounded by the largest model rather than by the size of the registry.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskprep.errors import ValidationError
from riskprep.frames import collect_aggregates, project, create_small_dataframe
from riskprep.functions.categories import encode_gender, extract_start_year
from riskprep.functions.literals import number, text
from riskprep.functions.numbers import finite_or_default, rescale
from riskprep.learners.model import RiskModel
from riskprep.learners.trees import Forest
from riskprep.schema import FEATURES
from riskprep.sources.tables import SCHEMAS, Tables
from riskprep.sources.workspace import Workspace


def list_model_ids(models: DataFrame) -> list[int]:
    """Return all model ids, oldest first."""
    return sorted(row.model_id for row in project(models, "model_id").collect())


def get_latest_model_id(models: DataFrame) -> int:
    if (latest_id := collect_aggregates(models, newest="max(model_id)").newest) is None:
        raise ValidationError("The registry holds no model.")
    return latest_id


def load_model(models: DataFrame, model_id: int | None = None) -> RiskModel:
    """Load the model with the given id, defaulting to the latest."""
    model_id = get_latest_model_id(models) if model_id is None else model_id
    model_table = _with_definition(models).where(f"model_id = {model_id:d}L").toArrow()
    if not len(model_table):
        raise ValidationError(f"The registry holds no model {model_id}.")
    if definition := model_table["definition"][0].as_py():
        return RiskModel.from_dict(json.loads(definition))

    specs = sorted(
        model_table["model_inputs"][0].as_py(), key=itemgetter("column_name")
    )
    nodes = pa.Table.from_struct_array(model_table["tree_nodes"][0].values).to_pandas()
    nodes["input_no"] = nodes["input_no"].map(
        {spec["input_no"]: index for index, spec in enumerate(specs)}
    )
    forest = Forest.from_nodes(nodes.rename(columns={"leaf_share": "value"}))
    inputs_expr = (
        f"CAST(array({', '.join(map(_input_expression, specs))}) AS ARRAY<DOUBLE>)"
    )
    return RiskModel(
        {},
        inputs_expr,
        forest,
        input_widths=dict(Counter(spec["column_name"] for spec in specs)),
    )


def build_model_row(spark: SparkSession, model_id: int, model: RiskModel) -> DataFrame:
    """Serialize a model of any type, including its preprocessing, to a registry row."""
    row = (
        model_id,
        datetime.now(UTC).replace(tzinfo=None),
        None,
        None,
        json.dumps(model.to_dict()),
    )
    return create_small_dataframe(
        spark, [row], f"{SCHEMAS['saved_models']}, definition string"
    )


@dataclass(frozen=True)
class Registry:
    """A registry of approved models, stored in a workspace. The latest one is the live model."""

    workspace: Workspace
    name: str = "registry"

    def exists(self) -> bool:
        return self.workspace.has(self.name)

    def published_ids(self) -> list[int]:
        return list_model_ids(self.models()) if self.exists() else []

    def models(self) -> DataFrame:
        return self.workspace.read_appended(self.name)

    def publish(self, models: DataFrame, model_ids: Sequence[int]) -> None:
        """Atomically publish the given models, skipping any that are not newer than the live model."""
        live_id = get_latest_model_id(self.models()) if self.exists() else None
        if new_ids := [
            str(model_id)
            for model_id in model_ids
            if live_id is None or model_id > live_id
        ]:
            self.workspace.write(
                self.name,
                _with_definition(models).where(f"model_id IN ({', '.join(new_ids)})"),
            )


def load_live_model(tables: Tables, registry_dir: str | None) -> tuple[int, RiskModel]:
    """Return the latest ``(model_id, model)`` from the registry in ``registry_dir`` if given, else ``saved_models``."""
    models = (
        Registry(Workspace.open(tables.spark, registry_dir)).models()
        if registry_dir
        else tables["saved_models"]
    )
    model_id = get_latest_model_id(models)
    return model_id, load_model(models, model_id)


def _with_definition(models: DataFrame) -> DataFrame:
    return (
        models
        if "definition" in models.columns
        else project(models, "*", definition=text(None))
    )


def _input_expression(spec: Mapping[str, Any]) -> str:
    column = spec["column_name"]
    fill_number = number(spec["fill_number"])
    if column not in FEATURES:
        raise ValidationError(f"A saved model reads the unknown feature {column!r}.")
    imputed_text = f"coalesce({column}, {text(spec['fill_text'])})"
    match spec["input_kind"]:
        case "scaled":
            return rescale(
                finite_or_default(column, fill_number),
                spec["scale_min"],
                spec["scale_max"] - spec["scale_min"],
            )
        case "gender":
            return encode_gender(imputed_text)
        case "year":
            return f"coalesce({extract_start_year(imputed_text)}, {fill_number})"
        case "dummy":
            return f"IF({imputed_text} = {text(spec['category'])}, 1, 0)"
        case kind:
            raise ValidationError(
                f"A saved model has an input of the unknown kind {kind!r}."
            )

"""Baseline outlier fences and models for streams. They are pinned on the first run so restarts don't change results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from riskprep.learners.model import RiskModel
from riskprep.operators.outliers import Fence, fit_independent_fences
from riskprep.sources.registry import load_live_model
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace


def load_or_fit_fences(
    workspace: Workspace, name: str, tables: Tables, columns: Sequence[str]
) -> dict[str, Fence]:
    """Load the saved outlier fences, fitting them on the curated records on the stream's first run."""
    records_df = tables["curated_records"]
    saved_fences = workspace.json_once(
        name, lambda: list(map(asdict, fit_independent_fences(records_df, columns)))
    )
    return {fields["column"]: Fence(**fields) for fields in saved_fences}


def load_pinned_model(
    workspace: Workspace,
    name: str,
    tables: Tables,
    registry_dir: str | None,
    upgrade: bool = False,
) -> tuple[int, RiskModel]:
    """Return the pinned ``(model_id, model)``, pinning the live model on the first run or when ``upgrade`` is set."""
    if upgrade or not workspace.has(name):
        model_id, model = load_live_model(tables, registry_dir)
        workspace.write_json(name, {"model_id": model_id, "model": model.to_dict()})
    pinned = workspace.read_json(name)
    return pinned["model_id"], RiskModel.from_dict(pinned["model"])

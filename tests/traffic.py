"""Builders for synthetic requests, prediction log rows, feedback calls and telemetry events."""

import json
from datetime import datetime

from shortlist.domain import APPLICANT, JOB, PairSide
from tests.helpers import NOON


def members(side: PairSide, code: str, **overrides: object) -> dict:
    """Build a job or applicant payload whose required fields default to empty strings."""
    return dict.fromkeys(side.members, "") | {side.code: code} | overrides


def request(request_id: int, *cvs: object, ts: datetime = NOON) -> tuple:
    """Build a request row for job J with one applicant per CV."""
    applicants = [
        members(APPLICANT, f"A{index}", cv_completo=cv) for index, cv in enumerate(cvs)
    ]
    job = members(JOB, "J", titulo_vaga="Gestão de dados com Python", extra=1)
    return request_id, ts, json.dumps({"job": job, "applicants": applicants})


def prediction(
    row_id: int,
    ts: datetime,
    probability: float = 0.5,
    outcome: bool | None = None,
    applicant: str = "A",
    **payload: str,
) -> tuple:
    """Build a prediction log row for job J. Extra keyword arguments form the applicant payload."""
    return row_id, ts, "J", applicant, probability, outcome, json.dumps(payload), "{}"


def call(
    feedback_id: int, ts: datetime, hired: bool | None, applicant: str = "A"
) -> tuple:
    """Build a feedback row for job J."""
    return feedback_id, ts, "J", applicant, hired


def event(
    event_id: int, ts: datetime, metric: str, value: float | None = None, **labels: str
) -> dict:
    """Build a telemetry event for the scoring service."""
    kind = "gauge" if metric == "model_version" else "counter"
    base_fields = {
        "service": "api",
        "instance_name": "a",
        "kind": kind,
        "metric": metric,
    }
    return {"event_id": event_id, "ts": ts, "value": value, **base_fields, **labels}

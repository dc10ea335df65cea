"""DuckDB SQL that states the expected result of jobs, used to test them.

Each ``<job>.sql`` file holds one query over the project tables, registered as
views under their names. Bodies may refer to shared common table expressions:
``canonical`` (canonical history rows), ``latest`` (current merchant record),
``silver`` (scored history), ``canonical_holdout`` / ``silver_holdout`` for
the held-out export, and ``topic_parsed`` / ``silver_topic`` for the topic. :func:`oracle_query` prepends the ones a body uses.
"""

from __future__ import annotations

import re
from importlib import resources

# Six-hour event-time batches of the history exports; one-hour broker-arrival slots of the topic.
_EVENT_BATCH = (
    "CAST(floor(epoch(CASE WHEN regexp_full_match(event_timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END) / 21600) AS BIGINT)"
)
_ARRIVAL_BATCH = 'CAST(floor(epoch("timestamp") / 3600) AS BIGINT)'

# name -> (template file, substitutions, dependencies)
_CTES = {
    "canonical": ("_canonical", {"history": "txn_history"}, []),
    "canonical_holdout": ("_canonical", {"history": "txn_holdout"}, []),
    "topic_parsed": ("_topic_parsed", {}, []),
    "latest": ("_latest", {}, []),
    "silver": ("_silver", {"canonical": "canonical", "batch_id": _EVENT_BATCH}, ["canonical", "latest"]),
    "silver_holdout": (
        "_silver", {"canonical": "canonical_holdout", "batch_id": _EVENT_BATCH}, ["canonical_holdout", "latest"]
    ),
    "silver_topic": ("_silver", {"canonical": "topic_parsed", "batch_id": _ARRIVAL_BATCH}, ["topic_parsed", "latest"]),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def oracle_query(name: str) -> str:
    """Self-contained SQL for job ``name``; shared CTEs are prepended as needed."""
    body = _read(name).strip().rstrip(";")
    needed: list[str] = []

    def need(cte: str) -> None:
        for dep in _CTES[cte][2]:
            need(dep)
        if cte not in needed:
            needed.append(cte)

    for cte in _CTES:
        if re.search(rf"\b{cte}\b", body):
            need(cte)
    if not needed:
        return body
    parts = []
    for cte in needed:
        template, subs, _ = _CTES[cte]
        text = _read(template).strip().rstrip(";")
        for key, value in subs.items():
            text = text.replace("{" + key + "}", value)
        parts.append(f"{cte} AS (\n{text}\n)")
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Every job that has an oracle, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: oracle_query(n) for n in names}

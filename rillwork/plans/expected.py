"""Independent DuckDB reference queries that define each job's expected output with default parameters.

Queries are stored in each domain's ``sql`` directory and named after the job. They read the logs as views.
A ``{{name}}`` placeholder expands to another query, or to a log with ``record_ts`` as a naive UTC timestamp.
"""

import re
from pathlib import Path

from rillwork.sources.schemas import SCHEMAS

_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")
_LOG_IN_UTC = (
    "SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts) FROM {log}\n"
)


def expected_sql() -> dict[str, str]:
    """Return all reference queries by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        if name in SCHEMAS:
            return _LOG_IN_UTC.format(log=name)
        return _SUBQUERY_PLACEHOLDER.sub(
            lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
